"""Load rules of nested documents, compared with a plain walk over parsed documents.
Ids, names and amounts are made up for the tests."""

import copy
import json
import random
from decimal import ROUND_HALF_UP, Decimal

from ledgerflow.plans import assets, checks, liabilities, recurring
from tests.builders import listing, when
from tests.test_document_feeds import credit, report, stream


def expected(shape, found, place="$"):
    """The broken rules of one parsed document."""
    if shape.fields:
        if not isinstance(found, dict):
            return {(place, "null")}
        out = set()
        for name, child in shape.fields.items():
            at = f"{place}.{name}"
            if name not in found:
                out |= {(at, "missing")} if child.required else set()
            elif found[name] is None:
                out |= set() if child.nullable else {(at, "null")}
            else:
                out |= expected(child, found[name], at)
        return out
    if shape.each:
        out = set()
        for i, one in enumerate(found):
            at = f"{place}[{i}]"
            out |= expected(shape.each, one, at) if one is not None else set() if shape.each.nullable else {(at, "null")}
        return out
    if shape.fits:
        digits, scale = shape.fits
        cents = Decimal(repr(found)).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
        return {(place, "range")} if abs(cents) >= 10 ** (digits - scale) else set()
    return set()


def spoil(doc, rng):
    """Deletes, nulls or enlarges a few values anywhere in a document."""
    doc = copy.deepcopy(doc)
    for _ in range(rng.randint(0, 3)):
        places, stack = [], [doc]
        while stack:
            now = stack.pop()
            for key in (now if isinstance(now, dict) else range(len(now))):
                places.append((now, key))
                if isinstance(now[key], (dict, list)):
                    stack.append(now[key])
        holder, key = rng.choice(places)
        kind = rng.choice(["missing", "null", "large"])
        if kind == "missing" and isinstance(holder, dict):
            del holder[key]
        elif kind == "large" and isinstance(holder[key], float):
            holder[key] = rng.choice([99999999.994, 99999999.995, 999.995, -1e9])
        else:
            holder[key] = None
    return doc


def test_every_broken_rule_is_listed_and_decides_the_load(spark):
    rng = random.Random(6)
    sound = {
        "liabilities_B_X_": (liabilities, {"credit": [credit("c1"), credit("c2", aprs=[credit("x")["aprs"][0]] * 2)], "student": None}),
        "recurring_transactions_B_X_": (recurring, {"inflow_streams": [stream("s1", ["t1", "t2"])],
                                                    "outflow_streams": [stream("s2", ["t3"]), stream("s3", [])]}),
        "asset_report_": (assets, json.loads(report("r1", 1, 5.0)))}
    files, wanted = [], {}
    for prefix, (feed, doc) in sound.items():
        for i in range(150):
            path = f"{prefix}{20250101000000 + i}.json"
            own = spoil(doc, rng) if i else doc
            files.append((path, when(1), json.dumps(own)))
            wanted[path] = expected(feed.RULES, own)
        for i, text in enumerate(["[]", '{"a": 1', '{} {}', None, "{}"]):
            path = f"{prefix}{20260101000000 + i}.json"
            files.append((path, when(1), text))
            wanted[path] = expected(feed.RULES, {}) if text == "{}" else {("$", "unreadable")}
    landed = listing(spark, files)
    refused, found = set(), {path: set() for path in wanted}
    for feed in checks.RULES:
        for r in checks.broken_rules(landed, feed).collect():
            assert (r.place, r.reason) not in found[r.path]
            found[r.path].add((r.place, r.reason))
    assert found == wanted
    assert {reason for each in found.values() for _, reason in each} == {"missing", "null", "range", "unreadable"}
    for load in (liabilities.load_liabilities, recurring.load_recurring, assets.load_assets):
        refused |= {r.path for r in load(landed).files.where("status <> 'accepted'").collect()}
    assert refused == {path for path, each in wanted.items() if each}
