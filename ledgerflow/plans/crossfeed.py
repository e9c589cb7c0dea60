"""Queries joining several loaded feeds, and audits of the loaded tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.json_text import raw_array, raw_field
from ledgerflow.operators import documents as D
from ledgerflow.plans import accounts as AC
from ledgerflow.plans import assets as AS
from ledgerflow.plans import liabilities as LI
from ledgerflow.plans import recurring as RC
from ledgerflow.plans import transactions as TX
from ledgerflow.plans import warehouse as W
from ledgerflow.session import new_scratch_dir, use_job_settings
from ledgerflow.sources import connections as C
from ledgerflow.sources import landing as S
from ledgerflow.store import Warehouse
from ledgerflow.tables import read_table

log = logging.getLogger(__name__)


def connections_filter(spark: SparkSession, tables_dir: str, bank_pattern: str = "") -> DataFrame:
    """Connections to refresh: name matches the pattern, credential present.
    The number skipped for an empty credential is logged; the skipped rows
    themselves come from ``skipped_connections``."""
    links = read_table(spark, tables_dir, "bank_links")
    skipped = C.skipped_connections(links, bank_pattern).count()
    if skipped:
        log.warning("skipping %d connection(s) without a credential", skipped)
    return C.usable_connections(links, bank_pattern)


def overdue_credit_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overdue current credit rows with the account's bank and balance."""
    use_job_settings(spark)
    listing = read_table(spark, tables_dir, "feed_files")
    credit = LI.load_liabilities(listing).current.where(F.col("is_overdue"))
    accounts = AC.refresh_accounts(listing).select("account_id", "bank_name", "current_balance")
    return (credit.join(accounts, "account_id", "left")
            .select("account_id", "bank_name", "current_balance", "minimum_payment_amount",
                    "next_payment_due_date"))


def recurring_members_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recurring-stream member with its current transaction, if any."""
    use_job_settings(spark)
    members = RC.load_recurring(read_table(spark, tables_dir, "feed_files")).members
    cur = TX.load_from_tables(spark, tables_dir).current.select(
        "transaction_id", "amount", "date", F.lit(True).alias("found"))
    return (members.join(cur, "transaction_id", "left")
            .select("direction", "transaction_id", "stream_id",
                    F.coalesce("found", F.lit(False)).alias("found"), "amount", "date"))


def asset_feed_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset-report transactions compared with the transaction feed."""
    use_job_settings(spark)
    assets = AS.load_assets(read_table(spark, tables_dir, "feed_files")).transaction_table
    cur = TX.load_from_tables(spark, tables_dir).current.select(
        "transaction_id", F.col("amount").alias("_amount"), F.col("account_id").alias("_account"),
        F.lit(True).alias("_found"))
    j = assets.select("transaction_id", "amount", "account_id").join(cur, "transaction_id", "left")
    found = F.coalesce("_found", F.lit(False))
    return j.select("transaction_id", found.alias("in_feed"),
                    F.when(found, F.col("amount").eqNullSafe(F.col("_amount"))).alias("same_amount"),
                    F.when(found, F.col("account_id").eqNullSafe(F.col("_account"))).alias("same_account"))


def _duplicates(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    key = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return (df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
            .where("rows > 1")
            .select(F.lit(table).alias("table_name"), F.lit("duplicate").alias("check"),
                    "key_value", "rows"))


def _orphans(child: DataFrame, parent: DataFrame, table: str, keys: list[str]) -> DataFrame:
    present = child.where(F.coalesce(*[F.col(k).isNotNull() for k in keys]))
    missing = present.join(parent.select(*keys).distinct(), keys, "left_anti")
    key = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return (missing.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit("orphan").alias("check"),
                    "key_value", "rows"))


def audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate keys and orphaned children in a set of loaded tables."""
    checks = [
        _duplicates(tables["transactions"], "transactions", ["transaction_id"]),
        _duplicates(tables["liabilities_credit"], "liabilities_credit", ["account_id"]),
        _duplicates(tables["recurring_streams"], "recurring_streams", ["direction", "stream_id"]),
        _duplicates(tables["recurring_members"], "recurring_members", ["direction", "transaction_id"]),
        _duplicates(tables["asset_report"], "asset_report", ["asset_report_id"]),
        _duplicates(tables["asset_item"], "asset_item", ["item_id"]),
        _duplicates(tables["asset_account"], "asset_account", ["account_id"]),
        _duplicates(tables["asset_transaction"], "asset_transaction", ["transaction_id"]),
        _orphans(tables["transaction_counterparties"], tables["transactions"],
                 "transaction_counterparties", ["transaction_id"]),
        _orphans(tables["liabilities_credit_apr"], tables["liabilities_credit"],
                 "liabilities_credit_apr", ["account_id"]),
        _orphans(tables["recurring_members"], tables["recurring_streams"],
                 "recurring_members", ["direction", "stream_id"]),
    ]
    for name in ("asset_item", "asset_account", "asset_transaction", "asset_historical_balance"):
        checks.append(_orphans(tables[name], tables["asset_report"], name, ["asset_report_id"]))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


#: The audited tables and the names they have in the warehouse.
AUDITED = {
    "transactions": "transactions", "transaction_counterparties": "counterparties",
    "liabilities_credit": "credit", "liabilities_credit_apr": "credit_apr",
    "recurring_streams": "streams", "recurring_members": "stream_members",
    **{name: name for name in ("asset_report", "asset_item", "asset_account", "asset_transaction",
                               "asset_historical_balance")},
}


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Duplicate keys and orphaned children in the tables as they are stored."""
    tables = W.stored_tables(warehouse)
    return audit({name: tables[stored] for name, stored in AUDITED.items()})


def constraint_audit(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Duplicate keys and orphans in the tables that the transaction, liability,
    recurring and asset loads have written (none after correct loads)."""
    use_job_settings(spark)
    warehouse = Warehouse(spark, root or new_scratch_dir(spark, "warehouse"))
    status = W.run_loads(warehouse, read_table(spark, tables_dir, "feed_files"), read_table(spark, tables_dir, "txn_records"),
                         {feed: W.LOADS[feed] for feed in (TX.FEED, LI.FEED, RC.FEED, AS.FEED)})
    if failed := status.where("NOT loaded").first():
        raise RuntimeError(f"the {failed.feed} load failed: {failed.error}")
    return audit_warehouse(warehouse)


STATUS_FEEDS = (AC.ACCOUNTS, TX.FEED, LI.FEED)


def load_status(links: DataFrame, files: DataFrame) -> DataFrame:
    """Per connection and feed: how many files it delivered, what became of the
    latest, when one last loaded and how many have failed since.  ``files`` has the
    ``feed, bank_name, stamp, fetched_at, status`` of each delivered file."""
    outcome = F.when(F.col("status") == "accepted", "loaded").otherwise(F.col("status"))
    loaded_stamp = F.max(F.when(F.col("status") == "accepted", F.col("stamp"))).over(
        Window.partitionBy("feed", "bank_name"))
    later = F.col("_loaded").isNull() | (F.col("stamp") > F.col("_loaded"))
    per_bank = (files.withColumn("_loaded", loaded_stamp).groupBy("feed", "bank_name")
                .agg(F.count(F.lit(1)).alias("files"), F.max_by(outcome, "stamp").alias("last_outcome"),
                     F.max(F.when(F.col("status") == "accepted", F.col("fetched_at"))).alias("last_loaded_at"),
                     F.count(F.when((F.col("status") != "accepted") & later, 1)).alias("failed_since")))
    wanted = links.select("token_id", "bank_name", (F.col("credential_ref") != "").alias("has_credential"),
                          F.explode(F.array(*[F.lit(f) for f in STATUS_FEEDS])).alias("feed"))
    return (wanted.join(per_bank, ["feed", "bank_name"], "left").na.fill(0, ["files", "failed_since"])
            .select("token_id", "feed", "bank_name", "has_credential", "files", "last_outcome", "last_loaded_at",
                    "failed_since"))


def delivered_files(listing: DataFrame, records: DataFrame | None) -> DataFrame:
    """Every accounts, transactions and liabilities file with its status under the
    rules of its load."""
    parts = {AC.ACCOUNTS: AC.account_files(listing), TX.FEED: TX.load_transactions(listing, records).files,
             LI.FEED: D.classify_files(D.feed_listing(listing, LI.FEED), LI.document_bad())}
    accounts, transactions, liabilities = (
        files.select(F.lit(feed).alias("feed"), "bank_name", "stamp", "fetched_at", "status")
        for feed, files in parts.items())
    return accounts.unionByName(transactions).unionByName(liabilities)


def connection_load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the latest file of each connection and feed loaded, and failures since."""
    use_job_settings(spark)
    files = delivered_files(read_table(spark, tables_dir, "feed_files"), read_table(spark, tables_dir, "txn_records"))
    return load_status(read_table(spark, tables_dir, "bank_links"), files)


def ledger_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: files landed, unreadable, rejected by the feed's rules,
    accepted, and accepted files with no records."""
    use_job_settings(spark)
    listing = read_table(spark, tables_dir, "feed_files")
    tx = TX.load_from_tables(spark, tables_dir)
    has_records = tx.records.select("path").distinct().withColumn("_n", F.lit(1))
    tx_files = (tx.files.join(has_records, "path", "left")
                .select("path", "status", F.col("_n").isNull().alias("empty")))
    parts = [tx_files.withColumn("feed", F.lit("transactions"))]

    def doc_files(feed: str, bad, records) -> DataFrame:
        classified = D.classify_files(D.feed_listing(listing, feed), bad)
        return classified.select("path", "status", F.coalesce(F.size(records) == 0, F.lit(True)).alias("empty"),
                             F.lit(feed).alias("feed"))

    parts.append(doc_files("liabilities", LI.document_bad(), raw_array("body", "credit")))
    parts.append(doc_files("recurring_transactions", RC.document_bad(),
                           F.concat(F.coalesce(raw_array("body", "inflow_streams"), F.array().cast("array<string>")),
                                    F.coalesce(raw_array("body", "outflow_streams"), F.array().cast("array<string>")))))
    # A readable accounts document that is not an array is refused by the load's rules.
    accounts = D.feed_listing(listing, AC.ACCOUNTS).select("path", "readable")
    parts.append(AC.account_files(listing).drop("readable").join(accounts, "path").select(
        "path", F.when((F.col("status") == "unreadable") & F.col("readable") & F.col("body").isNotNull(), "rejected")
        .otherwise(F.col("status")).alias("status"),
        F.coalesce(F.size(raw_array("body")) == 0, F.lit(True)).alias("empty"), F.lit(AC.ACCOUNTS).alias("feed")))
    cats = raw_array("body", "categories")
    parts.append(doc_files("categories", cats.isNull() | D.any_of(cats, AC._category_bad), cats))
    parts.append(doc_files("asset_report", AS.document_bad(),
                           F.from_json(raw_field("body", "report"), AS.REPORT_DDL)["items"]))
    parts.append(doc_files("investments_holdings", F.lit(False), raw_array("body", "holdings")))
    allf = parts[0].select("feed", "path", "status", "empty")
    for p in parts[1:]:
        allf = allf.unionByName(p.select("feed", "path", "status", "empty"))
    feeds = spark.createDataFrame([(f,) for f in S.ALL_FEEDS], "feed string")
    counts = allf.groupBy("feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("status") == "unreadable", 1)).alias("unreadable"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
        F.count(F.when(F.col("status") == "accepted", 1)).alias("accepted"),
        F.count(F.when((F.col("status") == "accepted") & F.col("empty"), 1)).alias("empty"))
    return (feeds.join(counts, "feed", "left").na.fill(0)
            .select("feed", "files", "unreadable", "rejected", "accepted", "empty"))
