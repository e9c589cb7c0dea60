"""Checks of landed documents before they load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import documents as D
from ledgerflow.operators.rules import BREACH, breaches
from ledgerflow.plans import assets, liabilities, recurring
from ledgerflow.session import use_job_settings
from ledgerflow.tables import read_table

RULES = {liabilities.FEED: liabilities.RULES, recurring.FEED: recurring.RULES, assets.FEED: assets.RULES}


def broken_rules(listing: DataFrame, feed: str) -> DataFrame:
    """``(path, place, reason)``: every rule that keeps a file of ``feed`` from loading.

    The loads take their verdict from the same rules, so a file has rows here exactly
    when it is refused.  A text that is not a single JSON object is 'unreadable'.
    """
    files = D.feed_listing(listing, feed)
    is_object = F.coalesce(F.col("readable") & F.col("body").rlike(r"^[ \t\r\n]*\{"), F.lit(False))
    unreadable = F.array(F.struct(F.lit("$"), F.lit("unreadable"))).cast(f"array<{BREACH}>")
    found = F.when(is_object, breaches(RULES[feed], F.col("body"))).otherwise(unreadable)
    return files.select("path", F.explode(found).alias("_b")).select("path", "_b.place", "_b.reason")


def feed_documents_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broken load rule of the liabilities, recurring and asset-report files,
    with its place in the document, so that a refused file can be mended and sent again."""
    use_job_settings(spark)
    listing = read_table(spark, tables_dir, "feed_files")
    found = [broken_rules(listing, feed) for feed in RULES]
    return found[0].unionByName(found[1]).unionByName(found[2])
