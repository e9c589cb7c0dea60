"""Credit liabilities: the latest snapshot per account replaces the row.

A liabilities document is an object whose ``credit`` array holds one element
per credit account; mortgages and student loans are ignored.  Every credit
element needs all eight credit keys and ``aprs``, each APR tier its four keys;
``credit``, ``account_id``, ``is_overdue`` and ``aprs`` must not be null, and
money must fit decimal(10,2) and percentages decimal(5,2) after half-up rounding.  One bad element rejects
the file.  Accepted files are numbered in fetch order; per account the element
latest in (import id, position) order is current, and every earlier one is
archived under the import that replaced it, APR tiers travelling with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import APR, MONEY, fixed_point, iso_date
from ledgerflow.functions.json_text import raw_array
from ledgerflow.operators import documents as D
from ledgerflow.operators.merge import with_successor
from ledgerflow.operators.rules import array_of, breaks_a_rule, plain_keys, record, value
from ledgerflow.session import use_job_settings
from ledgerflow.tables import read_table

FEED = "liabilities"
CREDIT_DDL = ("account_id string, is_overdue boolean, last_payment_amount double, "
              "last_payment_date string, last_statement_issue_date string, "
              "last_statement_balance double, minimum_payment_amount double, "
              "next_payment_due_date string, aprs array<string>")
APR_DDL = ("apr_percentage double, apr_type string, balance_subject_to_apr double, "
           "interest_charge_amount double")
CREDIT_MONEY = ("last_payment_amount", "last_statement_balance", "minimum_payment_amount")
CREDIT_COLUMNS = ("account_id", "is_overdue", "last_payment_amount", "last_payment_date",
                  "last_statement_issue_date", "last_statement_balance",
                  "minimum_payment_amount", "next_payment_due_date")
APR_COLUMNS = ("apr_percentage", "apr_type", "balance_subject_to_apr", "interest_charge_amount")


_TIER = record({"apr_percentage": value("double", fits=APR), "apr_type": value(),
                "balance_subject_to_apr": value("double", fits=MONEY),
                "interest_charge_amount": value("double", fits=MONEY)})
_CREDIT = record({"account_id": value(nullable=False), "is_overdue": value("boolean", nullable=False),
                  **{name: value("double", fits=MONEY) for name in CREDIT_MONEY},
                  **plain_keys("last_payment_date", "last_statement_issue_date", "next_payment_due_date"),
                  "aprs": array_of(_TIER)})
#: What a liabilities document must hold to load.
RULES = record({"credit": array_of(_CREDIT)})


def document_bad() -> Column:
    """True when a liabilities document breaks a load rule."""
    return breaks_a_rule(RULES, F.col("body"))


def credit_rows(docs: DataFrame, keep: list) -> DataFrame:
    """One typed row per credit element of each document: ``pos`` and the
    credit columns, with the raw ``aprs`` kept for the tiers."""
    el = D.explode_elements(docs, raw_array("body", "credit"), "pos", "_el", keep)
    el = el.withColumn("_c", F.from_json("_el", CREDIT_DDL))
    c = F.col("_c")
    typed = [c["account_id"].alias("account_id"), c["is_overdue"].alias("is_overdue"),
             fixed_point(c["last_payment_amount"], MONEY).alias("last_payment_amount"),
             iso_date(c["last_payment_date"]).alias("last_payment_date"),
             iso_date(c["last_statement_issue_date"]).alias("last_statement_issue_date"),
             fixed_point(c["last_statement_balance"], MONEY).alias("last_statement_balance"),
             fixed_point(c["minimum_payment_amount"], MONEY).alias("minimum_payment_amount"),
             iso_date(c["next_payment_due_date"]).alias("next_payment_due_date")]
    return el.select(*keep, "pos", *typed, c["aprs"].alias("aprs"))


def tier_rows(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One typed row per APR tier (``apr_pos``) of each credit row."""
    el = D.explode_elements(rows, F.col("aprs"), "apr_pos", "_t", keep)
    t = F.from_json("_t", APR_DDL)
    return el.select(*keep, "apr_pos",
                     fixed_point(t["apr_percentage"], APR).alias("apr_percentage"),
                     t["apr_type"].alias("apr_type"),
                     fixed_point(t["balance_subject_to_apr"], MONEY).alias("balance_subject_to_apr"),
                     fixed_point(t["interest_charge_amount"], MONEY).alias("interest_charge_amount"))


@dataclass
class LiabilityLoad:
    files: DataFrame
    ledger: DataFrame
    versions: DataFrame

    @property
    def current(self) -> DataFrame:
        return (self.versions.where(F.col("next_import_id").isNull())
                .select(*CREDIT_COLUMNS, F.col("import_id").alias("file_import_id")))

    @property
    def history(self) -> DataFrame:
        return (self.versions.where(F.col("next_import_id").isNotNull())
                .select(*CREDIT_COLUMNS, F.col("next_import_id").alias("file_import_id"),
                        F.col("import_id").alias("written_import_id"),
                        F.col("pos").alias("written_pos")))

    @property
    def aprs_current(self) -> DataFrame:
        cur = self.versions.where(F.col("next_import_id").isNull()).withColumn(
            "file_import_id", F.col("import_id"))
        return tier_rows(cur, ["account_id", "file_import_id"]).select(
            "account_id", *APR_COLUMNS, "apr_pos", "file_import_id")

    @property
    def aprs_history(self) -> DataFrame:
        old = (self.versions.where(F.col("next_import_id").isNotNull())
               .withColumn("written_import_id", F.col("import_id"))
               .withColumn("written_pos", F.col("pos"))
               .withColumn("file_import_id", F.col("next_import_id")))
        return tier_rows(old, ["account_id", "written_import_id", "written_pos", "file_import_id"]).select(
            "account_id", *APR_COLUMNS, "written_import_id", "written_pos", "apr_pos", "file_import_id")


def load_liabilities(listing: DataFrame, order: list[str] | None = None,
                     start: int | Column = 1, ids: DataFrame | None = None) -> LiabilityLoad:
    """Plan a load of every liabilities file of ``listing`` (with ``ids``,
    import ids assigned by the caller)."""
    files = D.classify_files(D.feed_listing(listing, FEED), document_bad())
    accepted = D.register_accepted(files, "Liabilities", order, start, ids)
    rows = credit_rows(accepted, ["path", "import_id"])
    versions = with_successor(rows, ["account_id"], ["import_id", "pos"])
    return LiabilityLoad(files=files.drop("body"), ledger=accepted.drop("body"), versions=versions)


def _load(spark: SparkSession, tables_dir: str) -> LiabilityLoad:
    use_job_settings(spark)
    return load_liabilities(read_table(spark, tables_dir, "feed_files"))


def liabilities_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Superseded credit rows under the snapshot that replaced them."""
    return _load(spark, tables_dir).history


def aprs_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """APR tiers of each account's current credit row, replaced as a set."""
    return _load(spark, tables_dir).aprs_current


def aprs_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """APR tiers of superseded credit rows."""
    return _load(spark, tables_dir).aprs_history


def credit_liabilities_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credit element of every readable liabilities document, typed."""
    use_job_settings(spark)
    docs = D.readable_documents(read_table(spark, tables_dir, "feed_files"), FEED)
    return credit_rows(docs, ["path"]).select(*CREDIT_COLUMNS, "path", "pos")


def credit_aprs_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every APR tier of every credit element of readable liabilities documents."""
    use_job_settings(spark)
    docs = D.readable_documents(read_table(spark, tables_dir, "feed_files"), FEED)
    rows = credit_rows(docs, ["path"])
    return tier_rows(rows, ["account_id", "path", "pos"]).select(
        "account_id", *APR_COLUMNS, "path", "pos", "apr_pos")
