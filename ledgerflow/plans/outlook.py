"""Accounts over time: reporting rows, daily balances and payments to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.plans import accounts as AC
from ledgerflow.plans import liabilities as LI
from ledgerflow.plans import recurring as RC
from ledgerflow.plans import transactions as TX
from ledgerflow.session import use_job_settings
from ledgerflow.tables import read_table

#: Days or months between two payments of a recurring stream.
PERIOD_DAYS = {"WEEKLY": 7, "BIWEEKLY": 14, "SEMI_MONTHLY": 15}
PERIOD_MONTHS = {"MONTHLY": 1, "ANNUALLY": 12}
DEBT_TYPES = ("credit", "loan")
REPORT_COLUMNS = ("transaction_id", "date", "amount", "iso_currency_code", "name", "merchant_name", "pending", "bank_name",
                  "account_id", "account_name", "account_type", "category_level1", "category_level2", "category_level3",
                  "inflow_stream_id", "outflow_stream_id")


def without_posted(current: DataFrame) -> DataFrame:
    """Current transactions less the pending ones that another one has replaced."""
    replaced = (current.where(F.col("pending_transaction_id") != F.col("transaction_id"))
                .select(F.col("pending_transaction_id").alias("transaction_id")))
    return current.join(replaced, "transaction_id", "left_anti")


def described_transactions(current: DataFrame, accounts: DataFrame, categories: DataFrame, members: DataFrame) -> DataFrame:
    """Transactions (with ``bank_name``) with their account, category levels and recurring streams.
    What has no match is null."""
    named = accounts.select("account_id", F.col("name").alias("account_name"), F.col("type").alias("account_type"))
    levels = categories.select("category_id", *[F.col(f"hierarchy_level{i}").alias(f"category_level{i}") for i in (1, 2, 3)])
    streams = members.groupBy("transaction_id").agg(*[
        F.max(F.when(F.col("direction") == d, F.col("stream_id"))).alias(f"{d}_stream_id") for d in RC.DIRECTIONS])
    return (without_posted(current).join(named, "account_id", "left").join(levels, "category_id", "left")
            .join(streams, "transaction_id", "left").select(*REPORT_COLUMNS))


def transactions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting table: every current transaction once, with what is known about it."""
    load = TX.load_from_tables(spark, tables_dir)
    listing = read_table(spark, tables_dir, "feed_files")
    current = (load.versions.where("next_import_id IS NULL")
               .join(load.ledger.select("import_id", "bank_name"), "import_id"))
    return described_transactions(current, AC.refresh_accounts(listing), AC.refresh_categories(listing),
                                  RC.load_recurring(listing).members)


def daily_balances(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """``(account_id, date, moved, balance)``: the balance of each account at the end of every
    day from its first movement to the day of its last known balance.

    Movements are summed up per day before anything is put in order, so an account
    with very many transactions is only as long as its days.
    """
    anchored = accounts.where("current_balance IS NOT NULL").select(
        "account_id", "current_balance", F.col("iso_currency_code").alias("_currency"),
        F.to_date("updated_at").alias("_anchor"), F.coalesce(F.col("type").isin(*DEBT_TYPES), F.lit(False)).alias("_debt"))
    per_day = (transactions.where("NOT pending AND amount IS NOT NULL AND date IS NOT NULL")
               .groupBy("account_id", "iso_currency_code", "date").agg(F.sum("amount").alias("moved")))
    moved = (per_day.join(anchored, "account_id")
             .where(F.col("iso_currency_code").eqNullSafe(F.col("_currency")) & (F.col("date") <= F.col("_anchor")))
             .select(*anchored.columns, "date", "moved"))
    last_days = anchored.select("*", F.col("_anchor").alias("date"), F.lit(0).cast("decimal(20,2)").alias("moved"))
    days = moved.unionByName(last_days).groupBy(*anchored.columns, "date").agg(F.sum("moved").alias("moved"))
    backwards = Window.partitionBy("account_id").orderBy(F.col("date").desc())
    later = F.coalesce(F.sum("moved").over(backwards.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = days.select("*", F.when(F.col("_debt"), -later).otherwise(later).alias("_later"),
                         F.lag("date").over(backwards).alias("_next"))
    # Nothing moves between two days with movements, so those days share the balance of the first.
    upto = F.coalesce(F.date_sub("_next", 1), F.col("date"))
    return placed.select("*", F.explode(F.sequence("date", upto)).alias("_day")).select(
        "account_id", F.col("_day").alias("date"),
        F.when(F.col("_day") == F.col("date"), F.col("moved")).otherwise(0).cast("decimal(20,2)").alias("moved"),
        (F.col("current_balance") + F.col("_later")).cast("decimal(20,2)").alias("balance"))


def account_balance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day balances of every account with a known balance."""
    current = TX.load_from_tables(spark, tables_dir).current
    return daily_balances(AC.refresh_accounts(read_table(spark, tables_dir, "feed_files")), current)


def _due_dates(as_of: Column, end: Column) -> Column:
    """The payments of a stream expected after ``as_of`` up to ``end``, from its last one."""
    last = F.col("last_date")

    def periods(first: Column, final: Column, due) -> Column:
        """The due dates of some whole periods that surely include those wanted."""
        first = F.greatest(first, F.lit(1)).cast("int")
        return F.transform(F.sequence(first, F.greatest(final.cast("int"), first)), due)

    dates = None
    for name, days in PERIOD_DAYS.items():
        own = periods(F.floor(F.datediff(as_of, last) / days), F.ceil(F.datediff(end, last) / days),
                      lambda k: F.date_add(last, k * days))
        dates = F.when(F.col("frequency") == name, own) if dates is None else dates.when(F.col("frequency") == name, own)
    for name, months in PERIOD_MONTHS.items():
        own = periods(F.floor(F.months_between(as_of, last) / months), F.ceil(F.months_between(end, last) / months),
                      lambda k: F.add_months(last, k * months))
        dates = dates.when(F.col("frequency") == name, own)
    return F.filter(dates, lambda d: (d > as_of) & (d <= end))


def expected_payments(streams: DataFrame, credit: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """``(kind, id, due_date, account_id, amount)``: payments due within ``days`` after ``as_of``."""
    start, end = F.lit(as_of), F.date_add(F.lit(as_of), days)
    repeated = (streams.where("direction = 'outflow' AND is_active AND last_date IS NOT NULL")
                .select(F.lit("stream").alias("kind"), F.col("stream_id").alias("id"), F.explode(_due_dates(start, end)).alias("due_date"),
                        "account_id", F.col("average_amount").alias("amount")))
    minimum = (credit.where((F.col("next_payment_due_date") > start) & (F.col("next_payment_due_date") <= end))
               .select(F.lit("credit").alias("kind"), F.col("account_id").alias("id"), F.col("next_payment_due_date").alias("due_date"),
                       "account_id", F.col("minimum_payment_amount").alias("amount")))
    return repeated.unionByName(minimum)


def upcoming_payments(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 12, 31),
                      days: int = 30) -> DataFrame:
    """Recurring outflows and minimum credit payments expected in the coming days."""
    use_job_settings(spark)
    listing = read_table(spark, tables_dir, "feed_files")
    return expected_payments(RC.load_recurring(listing).stream_table, LI.load_liabilities(listing).current, as_of, days)
