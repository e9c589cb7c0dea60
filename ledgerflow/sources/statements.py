"""Statement lines: the signed card statement table and the CSV export.

The CSV export keeps every cell as text; ``typed_statement_lines`` applies the
fixed schema: texts stay exactly as given and the amount becomes a decimal
rounded half-up to cents, or null when the cell is not a plain decimal number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import MONEY, fixed_point_text

STATEMENT_CSV_SCHEMA = ("id string, description string, amount string, iso_currency_code string, "
                        "direction string, city string, region string")


def read_statement_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed statement CSV export with a fixed schema, cells as text;
    empty cells are null."""
    raw = (spark.read.schema(STATEMENT_CSV_SCHEMA)
           .option("header", True).option("escape", '"').option("multiLine", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return typed_statement_lines(raw)


def typed_statement_lines(raw: DataFrame) -> DataFrame:
    """Statement lines with the amount as decimal(10,2); texts unchanged."""
    return raw.select("id", "description", fixed_point_text("amount", MONEY).alias("amount"),
                      "iso_currency_code", "direction", "city", "region")


def read_statement_table(spark: SparkSession, path: str, fmt: str = "parquet",
                         options: dict | None = None) -> DataFrame:
    """Read the whole signed statement table (``transaction_id``, ``payeee``,
    ``amount``) from Parquet, or from a database with ``fmt='jdbc'`` and
    partitioned-read options (partitionColumn, lowerBound, upperBound,
    numPartitions)."""
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(path) if fmt != "jdbc" else reader.load()
    return df.select(F.col("transaction_id").cast("bigint"), "payeee",
                     F.col("amount").cast("decimal(10,2)"))
