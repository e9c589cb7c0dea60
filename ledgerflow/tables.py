"""Access to the input tables a deployment provides.

``feed_files`` is the listing of the landing folder (path, modified_at, body);
``txn_records`` holds the records of transaction files stored relationally;
``bank_links`` lists the connections; ``card_statement`` and
``statement_export`` are the two statement sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``.

    A table held in few row groups is read by as few tasks; ``partitions`` deals
    its rows out to more.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.repartition(partitions) if partitions else df
