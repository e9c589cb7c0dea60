"""Landed JSON documents of the snapshot feeds: selection, checks, ids.

A document is accepted or rejected whole.  The checks run on the document row
itself with higher-order functions over its raw elements (``exists``), so
deciding a file's fate needs no explode, aggregate or join; only accepted
documents are exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import ledger as L
from ledgerflow.sources.landing import feed_listing

FETCH_ORDER = ["stamp", "path"]


def readable_documents(listing: DataFrame, feed: str) -> DataFrame:
    """Distinct readable files of ``feed`` that carry a body."""
    return (feed_listing(listing, feed)
            .where(F.col("readable") & F.col("body").isNotNull()))


def any_of(array: Column, predicate) -> Column:
    """True when some element of ``array`` satisfies ``predicate`` (false for
    a null or empty array)."""
    return F.coalesce(F.exists(array, lambda x: F.coalesce(predicate(x), F.lit(False))),
                      F.lit(False))


def classify_files(files: DataFrame, bad: Column) -> DataFrame:
    """Add ``status`` ('unreadable', 'rejected' or 'accepted') to the distinct
    files of one feed; ``bad`` is evaluated on readable documents.  A file
    without a body is unreadable."""
    return files.withColumn(
        "status",
        F.when(~F.col("readable") | F.col("body").isNull(), F.lit("unreadable"))
         .when(F.coalesce(bad, F.lit(True)), F.lit("rejected"))
         .otherwise(F.lit("accepted")))


def register_accepted(classified: DataFrame, kind: str, order: list[str] | None = None,
                      start: int | Column = 1, ids: DataFrame | None = None) -> DataFrame:
    """Import ids for accepted files in ``order``; returns the accepted rows
    (body included) with ``import_id`` and ``description``.  With ``ids``
    (``path``, ``import_id``, ``description``) the ids were assigned by the
    caller, as when several feeds share one ledger."""
    order = order or FETCH_ORDER
    accepted = classified.where(F.col("status") == "accepted")
    if ids is None:
        keys = accepted.select("path", "stamp", "modified_at", "bank_name", "fetched_at")
        ids = L.register(keys, order, L.fetch_description(kind), start)
    return accepted.join(ids.select("path", "import_id", "description"), "path")


def explode_elements(df: DataFrame, array: Column, pos: str, out: str,
                     keep: list) -> DataFrame:
    """One row per element of ``array`` with its 0-based position."""
    return df.select(*keep, F.posexplode(array).alias(pos, out)).withColumn(pos, F.col(pos).cast("int"))
