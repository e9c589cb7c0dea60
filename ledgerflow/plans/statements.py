"""Statement sources and enrichment requests built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import documents as D
from ledgerflow.operators import enrich as E
from ledgerflow.session import use_job_settings
from ledgerflow.sources.landing import ENRICHED
from ledgerflow.sources.statements import typed_statement_lines
from ledgerflow.tables import read_table


def statement_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported statement lines with the fixed schema applied."""
    use_job_settings(spark)
    return typed_statement_lines(read_table(spark, tables_dir, "statement_export"))


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole signed card statement table."""
    return read_table(spark, tables_dir, "card_statement").select(
        "transaction_id", "payeee", "amount")


def enrich_request_signed(spark: SparkSession, tables_dir: str, currency: str = "CAD") -> DataFrame:
    """Signed statement lines as enrichment requests."""
    return E.signed_requests(table_scan(spark, tables_dir), currency)


def enrich_request_located(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported statement lines as enrichment requests with optional location."""
    return E.located_requests(statement_csv_scan(spark, tables_dir))


def enriched_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement line with its latest landed enrichment result, if any; lines
    without one, such as those of a failed batch, can be sent again."""
    use_job_settings(spark)
    ids = (read_table(spark, tables_dir, "card_statement").select(F.col("transaction_id").cast("string").alias("id"))
           .unionByName(read_table(spark, tables_dir, "statement_export").select("id")).distinct())
    results = E.landed_results(D.readable_documents(read_table(spark, tables_dir, "inbox_files"), ENRICHED))
    return E.with_results(ids, results)
