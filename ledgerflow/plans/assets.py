"""Asset reports: report, item, account, transaction and balance tables.

An asset report nests items (one per institution login), their accounts, and
each account's transactions and dated historical balances.  A file is rejected
whole when a required key is missing (``client_report_id``, ``limit``,
``margin_loan_amount`` and ``unofficial_currency_code`` are optional) or when
the report, a timestamp, a day count, balances or any array is null.

Reports, items, accounts and transactions are each kept as first written on
their own id, so a later report never refreshes an account, yet every balance
of every loaded file is appended.  File order is (stamp, path); within a file,
positions in each nested list.  Each nested list is exploded from its own
parent row, never two sibling lists in one chain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import MONEY, fixed_point, iso_date, utc_wall_time, whole_number
from ledgerflow.functions.json_text import raw_field
from ledgerflow.operators import documents as D
from ledgerflow.operators.merge import first_per_key
from ledgerflow.operators.rules import array_of, breaks_a_rule, plain_keys, record, value
from ledgerflow.session import use_job_settings
from ledgerflow.tables import read_table

FEED = "asset_report"
REPORT_DDL = ("asset_report_id string, client_report_id string, date_generated string, "
              "days_requested double, items array<string>")
ITEM_DDL = ("item_id string, institution_name string, institution_id string, "
            "date_last_updated string, accounts array<string>")
ACCOUNT_DDL = ("account_id string, mask string, name string, official_name string, type string, "
               "subtype string, days_available double, balances string, "
               "transactions array<string>, historical_balances array<string>")
BALANCES_DDL = ("available double, current double, `limit` double, margin_loan_amount double, "
                "iso_currency_code string, unofficial_currency_code string")
TX_DDL = ("transaction_id string, account_id string, amount double, iso_currency_code string, "
          "unofficial_currency_code string, original_description string, date string, "
          "pending boolean")
HISTORY_DDL = "date string, current double, iso_currency_code string, unofficial_currency_code string"

ITEM_COLUMNS = ("item_id", "institution_name", "institution_id", "date_last_updated",
                "asset_report_id")
ACCOUNT_COLUMNS = ("account_id", "name", "official_name", "mask", "available", "current",
                   "limit", "margin_loan_amount", "iso_currency_code",
                   "unofficial_currency_code", "type", "subtype", "days_available", "item_id",
                   "asset_report_id")
TX_COLUMNS = ("transaction_id", "account_id", "amount", "iso_currency_code",
              "unofficial_currency_code", "original_description", "date", "pending",
              "asset_report_id")
BALANCE_COLUMNS = ("account_id", "date", "current", "iso_currency_code",
                   "unofficial_currency_code", "asset_report_id")


_ACCOUNT = record({
    **plain_keys("account_id", "mask", "name", "official_name", "type", "subtype"),
    "days_available": value("double", nullable=False),
    "balances": record(plain_keys("available", "current", "iso_currency_code")),
    "transactions": array_of(record(plain_keys("transaction_id", "account_id", "amount", "iso_currency_code",
                                               "original_description", "date", "pending"))),
    "historical_balances": array_of(record(plain_keys("date", "current", "iso_currency_code")))})
_ITEM = record({**plain_keys("item_id", "institution_name", "institution_id"),
                "date_last_updated": value(nullable=False), "accounts": array_of(_ACCOUNT)})
#: What an asset-report document must hold to load.
RULES = record({"report": record({
    "asset_report_id": value(), "date_generated": value(nullable=False),
    "days_requested": value("double", nullable=False), "items": array_of(_ITEM)})})


def document_bad() -> Column:
    """True when an asset-report document breaks a load rule."""
    return breaks_a_rule(RULES, F.col("body"))


@dataclass
class AssetRows:
    """The five exploded levels of a set of asset documents."""
    reports: DataFrame
    items: DataFrame
    accounts: DataFrame
    transactions: DataFrame
    balances: DataFrame


def explode_reports(docs: DataFrame, keep: list[str], share=None) -> AssetRows:
    """Typed rows of every level of each document; ``keep`` columns (such as
    path and stamp) are carried to every level.

    ``share``, when given, is applied to the item and account levels, from
    which several tables are derived; a job writing all of them passes a
    checkpoint so the documents are parsed once rather than once per table.
    """
    share = share or (lambda df: df)
    r = F.from_json(raw_field("body", "report"), REPORT_DDL)
    reports = docs.select(*keep, r["asset_report_id"].alias("asset_report_id"),
                          r["client_report_id"].alias("client_report_id"),
                          utc_wall_time(r["date_generated"]).alias("date_generated"),
                          whole_number(r["days_requested"]).alias("days_requested"),
                          r["items"].alias("_items"))
    carry = keep + ["asset_report_id", "date_generated"]
    it = D.explode_elements(reports, F.col("_items"), "item_pos", "_i", carry)
    i = F.from_json("_i", ITEM_DDL)
    items = it.select(*carry, "item_pos", i["item_id"].alias("item_id"),
                      i["institution_name"].alias("institution_name"),
                      i["institution_id"].alias("institution_id"),
                      utc_wall_time(i["date_last_updated"]).alias("date_last_updated"),
                      i["accounts"].alias("_accounts"))
    items = share(items)
    carry_i = carry + ["item_pos", "item_id"]
    ac = D.explode_elements(items, F.col("_accounts"), "account_pos", "_a", carry_i)
    a = F.from_json("_a", ACCOUNT_DDL)
    b = F.from_json(a["balances"], BALANCES_DDL)
    accounts = ac.select(*carry_i, "account_pos", a["account_id"].alias("account_id"),
                         a["name"].alias("name"), a["official_name"].alias("official_name"),
                         a["mask"].alias("mask"),
                         fixed_point(b["available"], MONEY).alias("available"),
                         fixed_point(b["current"], MONEY).alias("current"),
                         fixed_point(b["limit"], MONEY).alias("limit"),
                         fixed_point(b["margin_loan_amount"], MONEY).alias("margin_loan_amount"),
                         b["iso_currency_code"].alias("iso_currency_code"),
                         b["unofficial_currency_code"].alias("unofficial_currency_code"),
                         a["type"].alias("type"), a["subtype"].alias("subtype"),
                         whole_number(a["days_available"]).alias("days_available"),
                         a["transactions"].alias("_transactions"),
                         a["historical_balances"].alias("_history"))
    accounts = share(accounts)
    carry_a = carry + ["item_pos", "account_pos"]
    tx = D.explode_elements(accounts, F.col("_transactions"), "tx_pos", "_t", carry_a)
    t = F.from_json("_t", TX_DDL)
    transactions = tx.select(*carry_a, "tx_pos", t["transaction_id"].alias("transaction_id"),
                             t["account_id"].alias("account_id"),
                             fixed_point(t["amount"], MONEY).alias("amount"),
                             t["iso_currency_code"].alias("iso_currency_code"),
                             t["unofficial_currency_code"].alias("unofficial_currency_code"),
                             t["original_description"].alias("original_description"),
                             iso_date(t["date"]).alias("date"), t["pending"].alias("pending"))
    bl = D.explode_elements(accounts, F.col("_history"), "bal_pos", "_h",
                            carry_a + ["account_id"])
    h = F.from_json("_h", HISTORY_DDL)
    balances = bl.select(*carry_a, "bal_pos", "account_id", iso_date(h["date"]).alias("date"),
                         fixed_point(h["current"], MONEY).alias("current"),
                         h["iso_currency_code"].alias("iso_currency_code"),
                         h["unofficial_currency_code"].alias("unofficial_currency_code"))
    return AssetRows(reports=reports.drop("_items"), items=items.drop("_accounts"),
                     accounts=accounts.drop("_transactions", "_history"),
                     transactions=transactions, balances=balances)


@dataclass
class AssetLoad:
    files: DataFrame
    rows: AssetRows

    @property
    def report_table(self) -> DataFrame:
        first = first_per_key(self.rows.reports.where(F.col("asset_report_id").isNotNull()),
                              ["asset_report_id"], ["stamp", "path"])
        return first.select("asset_report_id", "client_report_id", "date_generated",
                            "days_requested", F.col("path").alias("file_path"))

    @property
    def item_table(self) -> DataFrame:
        return first_per_key(self.rows.items.where(F.col("item_id").isNotNull()),
                             ["item_id"], ["stamp", "path", "item_pos"]).select(*ITEM_COLUMNS)

    @property
    def account_table(self) -> DataFrame:
        return first_per_key(self.rows.accounts.where(F.col("account_id").isNotNull()),
                             ["account_id"], ["stamp", "path", "item_pos", "account_pos"]
                             ).select(*ACCOUNT_COLUMNS)

    @property
    def transaction_table(self) -> DataFrame:
        return first_per_key(self.rows.transactions.where(F.col("transaction_id").isNotNull()),
                             ["transaction_id"],
                             ["stamp", "path", "item_pos", "account_pos", "tx_pos"]).select(*TX_COLUMNS)

    @property
    def balance_table(self) -> DataFrame:
        return self.rows.balances.select(*BALANCE_COLUMNS)


def load_assets(listing: DataFrame, share=None) -> AssetLoad:
    """Plan a load of every asset-report file of ``listing`` (``share`` as in
    ``explode_reports``)."""
    files = D.classify_files(D.feed_listing(listing, FEED), document_bad())
    accepted = files.where(F.col("status") == "accepted")
    return AssetLoad(files=files.drop("body"),
                     rows=explode_reports(accepted, ["path", "stamp"], share))


def _load(spark: SparkSession, tables_dir: str) -> AssetLoad:
    use_job_settings(spark)
    return load_assets(read_table(spark, tables_dir, "feed_files"))


def _readable(spark: SparkSession, tables_dir: str) -> AssetRows:
    use_job_settings(spark)
    docs = D.readable_documents(read_table(spark, tables_dir, "feed_files"), FEED)
    return explode_reports(docs, ["path"])


def asset_report_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One header row per readable asset report."""
    return _readable(spark, tables_dir).reports.select(
        "path", "asset_report_id", "client_report_id", "date_generated", "days_requested")


def asset_items_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every institution item of every readable asset report."""
    return _readable(spark, tables_dir).items.select(*ITEM_COLUMNS, "path", "item_pos")


def asset_accounts_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account of every item of every readable asset report."""
    return _readable(spark, tables_dir).accounts.select(*ACCOUNT_COLUMNS, "path", "item_pos",
                                                        "account_pos")


def asset_transactions_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction of every account of every readable asset report."""
    return _readable(spark, tables_dir).transactions.select(*TX_COLUMNS, "path", "item_pos",
                                                            "account_pos", "tx_pos")


def asset_balances_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dated balance of every account of every readable asset report."""
    return _readable(spark, tables_dir).balances.select(*BALANCE_COLUMNS, "path", "item_pos",
                                                        "account_pos", "bal_pos")


def asset_items_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item table: each item as first written."""
    return _load(spark, tables_dir).item_table


def asset_accounts_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account table: each account as first written."""
    return _load(spark, tables_dir).account_table


def asset_transactions_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report-transaction table: each transaction as first written."""
    return _load(spark, tables_dir).transaction_table


def asset_balances_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balance table: every dated balance of every accepted file."""
    return _load(spark, tables_dir).balance_table


def latest_balances(balances: DataFrame) -> DataFrame:
    """Per account, the balance on its latest date; overlapping reports are
    settled by the latest generation time, then the greatest report id."""
    best = balances.groupBy("account_id").agg(
        F.max_by(F.struct("date", "current", "asset_report_id"),
                 F.struct("date", "date_generated", "asset_report_id")).alias("_b"))
    return best.select("account_id", F.col("_b")["date"].alias("date"),
                       F.col("_b")["current"].alias("current"),
                       F.col("_b")["asset_report_id"].alias("asset_report_id"))


def asset_balance_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's latest known balance from the appended balances."""
    return latest_balances(_load(spark, tables_dir).rows.balances)


def daily_net_worth(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assets, debts and net worth of each currency on every calendar day from its
    first to its last balance, each account counting with its latest balance.

    Accounts are reduced to the days on which their balance changes, and these to
    one change a day and currency; only such daily sums are then added up in order.
    """
    key = ["iso_currency_code", "account_id"]
    settled = (balances.where(F.col("account_id").isNotNull() & F.col("date").isNotNull() & F.col("current").isNotNull())
               .groupBy(*key, "date")
               .agg(F.max(F.struct("date_generated", "asset_report_id", "current")).alias("_b")))
    earlier = F.lag("_b.current").over(Window.partitionBy(*key).orderBy("date"))
    steps = settled.select(*key, "date", (F.col("_b.current") - F.coalesce(earlier, F.lit(0))).alias("step"),
                           earlier.isNull().cast("int").alias("opened"))
    debt = F.coalesce(F.col("type").isin("credit", "loan"), F.lit(False))
    daily = (steps.join(accounts.select("account_id", "type"), "account_id", "left")
             .groupBy("iso_currency_code", "date")
             .agg(F.sum("opened").alias("accounts"), F.sum(F.when(~debt, F.col("step"))).alias("assets"),
                  F.sum(F.when(debt, F.col("step"))).alias("debts")))
    # Each day brings its changes and is followed by the days without any.
    in_order = Window.partitionBy("iso_currency_code").orderBy("date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    sums = daily.select(
        "iso_currency_code", "date", F.lead("date").over(in_order).alias("_next"),
        F.sum("accounts").over(so_far).cast("bigint").alias("accounts"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("decimal(20,2)").alias(c) for c in ("assets", "debts")])
    days = F.sequence("date", F.coalesce(F.date_sub("_next", 1), "date"))
    return sums.select(F.explode(days).alias("date"), "iso_currency_code", "accounts", "assets", "debts",
                       (F.col("assets") - F.col("debts")).cast("decimal(20,2)").alias("net_worth"))


def net_worth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net worth per day and currency from the balances of all accepted reports."""
    load = _load(spark, tables_dir)
    return daily_net_worth(load.rows.balances, load.account_table)
