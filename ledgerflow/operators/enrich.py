"""Enrichment requests and batched calls to a remote enrichment service.

Statement lines become requests with a string id, a description, an absolute
amount, a currency and a direction (negative amounts are outflows; zero is an
inflow).  ``enrich_batched`` sends them in batches of at most ``batch_size``
through a caller-supplied function, inside ``mapInPandas`` tasks, so batches
of different partitions run in parallel; a failed batch comes back as rows
with an ``error`` instead of stopping the others.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import amount_direction
from ledgerflow.functions.json_text import raw_array

RESULT_DDL = ("id string, enrichments struct<merchant_name: string, "
              "personal_finance_category: struct<`primary`: string, detailed: string>>")
ENRICHED_SCHEMA = "id string, enriched string, error string"


def signed_requests(lines: DataFrame, currency: str = "CAD") -> DataFrame:
    """Requests from signed lines (``transaction_id``, ``payeee``, ``amount``)."""
    return lines.select(F.col("transaction_id").cast("string").alias("id"),
                        F.col("payeee").alias("description"),
                        F.abs("amount").alias("amount"),
                        F.lit(currency).alias("iso_currency_code"),
                        amount_direction("amount").alias("direction"))


def located_requests(lines: DataFrame) -> DataFrame:
    """Requests from exported lines that state their own direction; a
    location is attached only when both city and region are present."""
    located = F.col("city").isNotNull() & F.col("region").isNotNull()
    ok = F.col("direction").isin("INFLOW", "OUTFLOW") & F.col("amount").isNotNull()
    return lines.where(ok).select(
        "id", "description", F.abs("amount").alias("amount"), "iso_currency_code", "direction",
        F.when(located, F.col("city")).alias("location_city"),
        F.when(located, F.col("region")).alias("location_region"))


def landed_results(docs: DataFrame) -> DataFrame:
    """One row per result in landed enrichment documents.  A document is an array of
    results or of whole batch responses, which hold theirs under ``transactions``."""
    entries = docs.select("stamp", "fetched_at", F.posexplode(raw_array("body")).alias("entry_pos", "_entry"))
    inner = F.coalesce(raw_array("_entry", "transactions"), F.array("_entry"))
    texts = entries.select("stamp", "fetched_at", "entry_pos", F.posexplode(inner).alias("pos", "_text"))
    return texts.withColumn("_r", F.from_json("_text", RESULT_DDL)).select(
        F.col("_r.id").alias("id"), F.col("_r.enrichments").alias("enrichments"),
        "stamp", "fetched_at", "entry_pos", "pos")


def with_results(lines: DataFrame, results: DataFrame) -> DataFrame:
    """Each statement line (``id``) with its latest result: later files win over
    earlier ones and later places in a file over earlier ones."""
    latest = (results.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max_by(F.struct("enrichments", "fetched_at"), F.struct("stamp", "entry_pos", "pos")).alias("_last")))
    category = F.col("_last.enrichments.personal_finance_category")
    return lines.join(latest, "id", "left").select(
        "id", F.col("_last").isNotNull().alias("enriched"),
        F.col("_last.enrichments.merchant_name").alias("merchant_name"),
        category["primary"].alias("category_primary"), category["detailed"].alias("category_detailed"),
        F.col("_last.fetched_at").alias("enriched_at"))


def enrich_batched(requests: DataFrame, call: Callable[[list[dict]], list[dict]],
                   batch_size: int = 100, account_type: str = "credit",
                   partitions: int | None = None) -> DataFrame:
    """Send requests in batches of at most ``batch_size`` through ``call``.

    ``call`` takes a list of request dicts (each with ``account_type`` added)
    and returns one result dict per request with an ``id`` key.  Results come
    back as JSON text; a batch whose call raises comes back as one row per
    request with the error message.  ``partitions`` bounds how many tasks call
    the service at once.
    """
    if partitions:
        requests = requests.repartition(partitions)
    cols = requests.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[dict] = []

        def flush(items: list[dict]) -> pd.DataFrame:
            payload = [dict(r, account_type=account_type) for r in items]
            try:
                results = call(payload)
                return pd.DataFrame({"id": [str(r.get("id")) for r in results],
                                     "enriched": [json.dumps(r, default=str) for r in results],
                                     "error": [None] * len(results)})
            except Exception as err:  # one failed batch must not stop the rest
                return pd.DataFrame({"id": [str(r.get("id")) for r in items],
                                     "enriched": [None] * len(items),
                                     "error": [f"{type(err).__name__}: {err}"] * len(items)})

        for pdf in batches:
            pending.extend(pdf[cols].astype(object).where(pdf[cols].notna(), None).to_dict("records"))
            while len(pending) >= batch_size:
                chunk, pending = pending[:batch_size], pending[batch_size:]
                yield flush(chunk)
        if pending:
            yield flush(pending)

    return requests.mapInPandas(run, ENRICHED_SCHEMA)
