"""The landing folder: file selection, name parsing, readability, and writing.

A landing listing is a DataFrame ``(path, modified_at, body)``: ``path`` is the
file name relative to the landing root, ``modified_at`` the instant it landed
and ``body`` its raw text.  Transaction files may instead keep their records in
a relational table, in which case ``body`` is null.  ``read_landing_dir`` builds
the listing from a real folder; the same shape can come from any table.

File names follow ``<feed>_<bank>_<yyyyMMddHHmmss>.json`` for per-connection
feeds and ``<feed>_<yyyyMMddHHmmss>.json`` for asset reports and category
lists.  Matching is case-sensitive and anchored at both ends, so partial
downloads and notes beside the feeds are never picked up.  The bank is
everything between the feed prefix and the stamp, underscores included.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import stamp_time
from ledgerflow.functions.json_text import is_single_document

# Per-connection feeds, whose file names carry the bank between feed and stamp.
BANK_FEEDS = ("transactions", "accounts", "liabilities", "recurring_transactions",
              "investments_holdings")
# Feeds fetched once for all connections, whose names carry no bank.
BANKLESS_FEEDS = ("asset_report", "categories")
ALL_FEEDS = BANK_FEEDS + BANKLESS_FEEDS
# Results of the enrichment service, landed for all banks together.
ENRICHED = "enriched"

_STAMP = r"([0-9]{14})\.json$"


def feed_pattern(feed: str) -> str:
    """Anchored file-name pattern of one feed; group 1 is the bank (if any),
    the last group the stamp."""
    if feed in (*BANKLESS_FEEDS, ENRICHED):
        return rf"^{feed}_{_STAMP}"
    return rf"^{feed}_(.+)_{_STAMP}"


def _any_feed() -> Column:
    path = F.col("path")
    feed = None
    for name in ALL_FEEDS:
        cond = path.rlike(feed_pattern(name))
        feed = F.when(cond, F.lit(name)) if feed is None else feed.when(cond, F.lit(name))
    return feed


def name_parts(df: DataFrame, feed: str | None = None) -> DataFrame:
    """Add ``feed``, ``bank_name``, ``stamp`` and ``fetched_at`` parsed from
    ``path``; rows whose name matches no feed (or not ``feed``) are dropped."""
    path = F.col("path")
    if feed is not None:
        # A prefix test reaches the Parquet reader as a pushed filter.
        df = df.where(path.startswith(f"{feed}_")).where(path.rlike(feed_pattern(feed)))
        feed_col = F.lit(feed)
    else:
        feed_col = _any_feed()
        df = df.withColumn("feed", feed_col).where(F.col("feed").isNotNull())
        feed_col = F.col("feed")
    bank = F.when(~feed_col.isin(*BANKLESS_FEEDS, ENRICHED),
                  F.regexp_extract(path, r"^(?:" + (feed or "|".join(BANK_FEEDS)) + r")_(.+)_" + _STAMP, 1))
    stamp = F.regexp_extract(path, r"_" + _STAMP, 1)
    return (df.withColumn("feed", feed_col)
              .withColumn("bank_name", bank)
              .withColumn("stamp", stamp)
              .withColumn("fetched_at", stamp_time(F.col("stamp"))))


def feed_listing(listing: DataFrame, feed: str | None = None, with_body: bool = True) -> DataFrame:
    """Distinct files of one feed (or of all feeds) with parsed name parts and
    a ``readable`` flag.  A path listed twice is one file: copies are identical.

    ``readable`` is true when the body is null (records kept elsewhere) or is
    exactly one JSON array or object.
    """
    cols = ["path", "modified_at"] + (["body"] if with_body else [])
    if not with_body:
        listing = listing.withColumn("readable", F.coalesce(is_single_document("body"), F.lit(True)))
        cols.append("readable")
    files = name_parts(listing.select(*cols), feed).dropDuplicates(["path"])
    if with_body:
        files = files.withColumn("readable", F.coalesce(is_single_document("body"), F.lit(True)))
    return files


def landing_scan(listing: DataFrame) -> DataFrame:
    """Every landed feed file with its feed and whether it parses as a single
    JSON document."""
    return feed_listing(listing, with_body=False).select("path", "feed", "readable")


def landing_file_meta(listing: DataFrame) -> DataFrame:
    """Feed, bank and fetch time recovered from each landed file name."""
    return (name_parts(listing.select("path"), None).dropDuplicates(["path"])
            .select("path", "feed", "bank_name", "fetched_at"))


def unreadable_files(listing: DataFrame) -> DataFrame:
    """Landed feed files whose text is not exactly one JSON value; loads skip
    them and carry on with the rest."""
    return (feed_listing(listing, with_body=False)
            .where(~F.col("readable")).select("path", "feed"))


def read_landing_dir(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """List a landing folder as ``(path, modified_at, body)``.

    Each file is read whole; ``path`` is the location relative to ``root`` with
    percent-encoding undone, so flat names and the partitioned layout written
    by ``write_landing`` both work.  Zero-byte files produce no row.
    """
    raw = (spark.read.option("recursiveFileLookup", "true")
           .option("pathGlobFilter", glob)
           .text(root, wholetext=True)
           .select(F.col("value").alias("body"),
                   F.col("_metadata.file_path").alias("_uri"),
                   F.col("_metadata.file_modification_time").alias("modified_at")))
    decoded = F.url_decode(F.replace(F.col("_uri"), F.lit("+"), F.lit("%2B")))
    rel = F.regexp_replace(decoded, r"^.*?" + _escape_root(root) + "/", "")
    return raw.select(rel.alias("path"), "modified_at", "body")


def _escape_root(root: str) -> str:
    return re.escape(root.rstrip("/").split("://", 1)[-1])


def write_landing(records: DataFrame, root: str, feed: str = "transactions",
                  record_cols: list[str] | None = None) -> None:
    """Write each delivery back as one JSON array document, records in ``pos``
    order and null fields kept, under ``feed=/bank=/fetched=`` folders.

    ``records`` has ``path`` (the delivery's landed name), ``pos`` and the
    record fields; rows equal in ``path`` and ``pos`` are copies and written once.
    Rows of one delivery go to one task and stream into its document line by line
    ('[' before the first record, ']' after the last), so no delivery is ever
    gathered into memory.  That is the only time whole records are shuffled.
    """
    record_cols = record_cols or [c for c in records.columns if c not in ("path", "pos")]
    named = name_parts(records, feed)
    bounds = named.groupBy("path").agg(F.min("pos").alias("_first"), F.max("pos").alias("_last"))
    as_json = F.to_json(F.struct(*record_cols),
                        {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd",
                         "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"})
    line = F.concat(F.when(F.col("pos") == F.col("_first"), F.lit("[")).otherwise(F.lit(",")),
                    as_json,
                    F.when(F.col("pos") == F.col("_last"), F.lit("]")).otherwise(F.lit("")))
    (named.repartition("path").dropDuplicates(["path", "pos"])
          .join(F.broadcast(bounds), "path")
          .select(F.col("feed"), F.col("bank_name").alias("bank"), F.col("stamp").alias("fetched"),
                  "path", "pos", line.alias("value"))
          # Sorting by the folder columns first satisfies the writer's own
          # ordering, so it keeps this order instead of re-sorting the rows.
          .sortWithinPartitions("feed", "bank", "fetched", "pos")
          .select("feed", "bank", "fetched", "value")
          .write.mode("errorifexists")
          .partitionBy("feed", "bank", "fetched")
          .text(root))


def read_landing_layout(spark: SparkSession, root: str) -> DataFrame:
    """Read the partitioned layout of ``write_landing`` back:
    ``(feed, bank_name, stamp, fetched_at, body)``, one row per document."""
    docs = (spark.read.schema("value string, feed string, bank string, fetched string")
            .text(root, wholetext=True))
    return docs.select("feed", F.col("bank").alias("bank_name"), F.col("fetched").alias("stamp"),
                       stamp_time(F.col("fetched")).alias("fetched_at"), F.col("value").alias("body"))

