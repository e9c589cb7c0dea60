"""The import ledger: which files load, in which order, under which id.

Each accepted file gets an import id; loaded rows carry it as lineage.  A file
is accepted only as a whole: one bad record rejects every record of the file,
and the file stays out of the ledger so a later run retries it.  File identity
is the path, never the content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.sequence import with_sequence

def file_verdicts(files: DataFrame, bad_paths: DataFrame) -> DataFrame:
    """Add ``status`` to a per-file frame: 'unreadable', 'rejected' (a record
    breaks a rule) or 'accepted'.  ``bad_paths`` lists paths with a bad record.
    """
    flagged = bad_paths.select("path").distinct().withColumn("_bad", F.lit(True))
    return (files.join(flagged, "path", "left")
                 .withColumn("status",
                             F.when(~F.col("readable"), F.lit("unreadable"))
                              .when(F.col("_bad"), F.lit("rejected"))
                              .otherwise(F.lit("accepted")))
                 .drop("_bad"))


def bad_paths_from(rows: DataFrame, problems: str = "problems") -> DataFrame:
    """Paths with at least one row whose ``problems`` array is non-empty.

    Aggregated by path with a map-side partial aggregate, so only one small
    row per file and map task crosses the shuffle however large a file is."""
    return (rows.groupBy("path").agg(F.max(F.size(problems) > 0).alias("_any_bad"))
                .where("_any_bad").select("path"))



def register(accepted: DataFrame, order: list[str], description: Column,
             start: int | Column = 1) -> DataFrame:
    """Number accepted files ``start, start+1, ...`` in ``order`` and describe
    them; returns the per-file frame with ``import_id`` and ``description``."""
    return with_sequence(accepted, order, "import_id", start).withColumn("description", description)


def fetch_description(kind: str) -> Column:
    """'<kind> data for <bank> fetched at <yyyy-MM-dd HH:mm:ss>' from the name."""
    return F.format_string(f"{kind} data for %s fetched at %s", F.col("bank_name"),
                           F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss"))
