"""Load rules of nested JSON documents, declared once and compiled to expressions.

A shape says what a document holds: which keys an object must have, which values may
be null and which numbers must fit a column.  ``breaches`` turns it into one built-in
expression that lists every broken rule with its place, such as
``$.credit[2].aprs[0].apr_type``; a document loads exactly when that list is empty.

Values are parsed level by level from their raw text, since a missing key and a
null can only be told apart there.  A value of another kind than its shape counts as null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.columns import out_of_range
from ledgerflow.functions.json_text import object_keys

BREACH = "struct<place: string, reason: string>"


@dataclass(frozen=True)
class Shape:
    """A plain value of type ``kind``, an object with ``fields``, or an array of ``each``."""

    kind: str = "string"
    nullable: bool = True
    required: bool = True
    fits: tuple[int, int] | None = None
    fields: Mapping[str, Shape] | None = None
    each: Shape | None = None

    @property
    def parsed_as(self) -> str:
        """The type its parent is parsed with; nested objects stay raw text."""
        return "array<string>" if self.each else "string" if self.fields else self.kind


def value(kind: str = "string", **rules) -> Shape:
    return Shape(kind, **rules)


def record(fields: Mapping[str, Shape], **rules) -> Shape:
    return Shape(fields=fields, **{"nullable": False, **rules})


def array_of(each: Shape, **rules) -> Shape:
    return Shape(each=each, **{"nullable": False, **rules})


def plain_keys(*names: str, kind: str = "string") -> dict[str, Shape]:
    """Keys that must be there and may be null."""
    return {name: value(kind) for name in names}


def breaches(shape: Shape, text: Column, place: Column | None = None) -> Column:
    """Every rule that the JSON ``text`` of this shape breaks: an array of ``(place, reason)``.

    The reasons are 'missing' (an absent required key), 'null' and 'range'.  Nothing
    is reported below a missing or null value.
    """
    return _within(shape, text, F.lit("$") if place is None else place)


def _breach(place: Column, reason: str) -> Column:
    return F.struct(place.alias("place"), F.lit(reason).alias("reason"))


def _none() -> Column:
    return F.array().cast(f"array<{BREACH}>")


def _given(bound: Column, use: Callable[[Column], Column]) -> Column:
    """``use(bound)``, an array, with ``bound`` computed once however often it is used."""
    return F.flatten(F.transform(F.array(bound), use))


def _within(shape: Shape, found: Column, place: Column) -> Column:
    if shape.fields:
        ddl = ", ".join(f"`{name}` {child.parsed_as}" for name, child in shape.fields.items())
        parts = F.struct(object_keys(found).alias("keys"), F.from_json(found, ddl).alias("of"))
        return _given(parts, lambda own: F.when(own["keys"].isNull(), F.array(_breach(place, "null")))
                      .otherwise(_of_fields(shape.fields, own["keys"], own["of"], place)))
    if shape.each:
        def element(one: Column, i: Column) -> Column:
            at = F.concat(place, F.lit("["), i.cast("string"), F.lit("]"))
            absent = _none() if shape.each.nullable else F.array(_breach(at, "null"))
            return F.when(one.isNull(), absent).otherwise(_within(shape.each, one, at))
        return F.flatten(F.transform(found, element))
    if shape.fits:
        return F.when(out_of_range(found, shape.fits), F.array(_breach(place, "range"))).otherwise(_none())
    return _none()


def _of_fields(fields: Mapping[str, Shape], keys: Column, of: Column, place: Column) -> Column:
    def at(name: Column | str) -> Column:
        return F.concat(place, F.lit("."), F.lit(name) if isinstance(name, str) else name)

    required = F.array(*[F.lit(name) for name, child in fields.items() if child.required])
    found = [F.transform(F.array_except(required, keys), lambda name: _breach(at(name), "missing"))]
    single = []
    for name, child in fields.items():
        if not child.nullable:
            single.append(F.when(F.array_contains(keys, name) & of[name].isNull(), _breach(at(name), "null")))
        if child.fits:
            single.append(F.when(out_of_range(of[name], child.fits), _breach(at(name), "range")))
        if child.fields or child.each:
            found.append(F.when(of[name].isNull(), _none()).otherwise(_within(child, of[name], at(name))))
    if single:
        found.append(F.filter(F.array(*single), lambda broken: broken.isNotNull()))
    return F.concat(*found)


def breaks_a_rule(shape: Shape, text: Column) -> Column:
    """True when a document of this shape must not load."""
    return F.size(breaches(shape, text)) > 0
