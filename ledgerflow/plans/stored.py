"""Loads of the snapshot feeds into stored tables, one run at a time.

Each run reads the shared import ledger, skips files already registered,
plans the batch with import ids continuing the ledger, merges it with the
stored tables under the feed's write policy and publishes every changed
table, the ledger included, in one manifest entry.  Rejected files are
recorded and stay out of the ledger, so the next run tries them again.
Running the same files twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import ledger as L
from ledgerflow.operators.merge import split_stored, upsert
from ledgerflow.plans import accounts as AC
from ledgerflow.plans import assets as AS
from ledgerflow.plans import liabilities as LI
from ledgerflow.plans import recurring as RC
from ledgerflow.plans import transactions as TX
from ledgerflow.session import new_scratch_dir, use_job_settings
from ledgerflow.store import Warehouse
from ledgerflow.tables import read_table

CREDIT = "liabilities_credit"
CREDIT_HISTORY = "liabilities_credit_history"
APR = "liabilities_credit_apr"
APR_HISTORY = "liabilities_credit_apr_history"
STREAMS = "recurring_streams"
MEMBERS = "recurring_members"
ACCOUNTS = "accounts"
CATEGORIES = "categories"
ASSET_TABLES = ("asset_report", "asset_item", "asset_account", "asset_transaction",
                "asset_historical_balance")


def _known(warehouse: Warehouse) -> tuple[DataFrame, int]:
    ledger, start = TX.stored_ledger_state(warehouse)
    return ledger.select(F.col("file_name").alias("path")), start


def _unseen(listing: DataFrame, known: DataFrame) -> DataFrame:
    return listing.join(known, "path", "left_anti")


def _ledger_rows(ledger: DataFrame, feed: str) -> DataFrame:
    return ledger.select("import_id", F.col("path").alias("file_name"), F.lit(feed).alias("feed"),
                         "description")


def _reject_rows(files: DataFrame, feed: str) -> DataFrame:
    return files.where(F.col("status") != "accepted").select(
        "path", F.lit(feed).alias("feed"),
        F.when(F.col("status") == "unreadable", "unreadable").otherwise("bad_record").alias("reason"))


def liabilities_tables(warehouse: Warehouse, batch: LI.LiabilityLoad) -> dict[str, tuple]:
    """The tables a planned liabilities batch changes: latest credit element
    per account is current, superseded rows and their APR tiers are archived
    under the import that replaced them."""
    # Four tables come from the versions: compute them once.
    batch.versions = batch.versions.checkpoint()
    cur_cols = [*LI.CREDIT_COLUMNS, "file_import_id", "pos"]
    batch_current = (batch.versions.where(F.col("next_import_id").isNull())
                     .select(*LI.CREDIT_COLUMNS, F.col("import_id").alias("file_import_id"), "pos"))
    stored = warehouse.read(CREDIT, batch_current.schema)
    stored_aprs = warehouse.read(APR, batch.aprs_current.schema)
    kept, superseded = split_stored(stored, batch.versions, ["account_id"])
    archived = superseded.select(*LI.CREDIT_COLUMNS, F.col("replaced_by").alias("file_import_id"),
                                 F.col("file_import_id").alias("written_import_id"),
                                 F.col("pos").alias("written_pos"))
    old_aprs = stored_aprs.join(superseded.select("account_id", "file_import_id", "pos", "replaced_by"),
                                ["account_id", "file_import_id"])
    aprs_archived = old_aprs.select("account_id", *LI.APR_COLUMNS,
                                    F.col("file_import_id").alias("written_import_id"),
                                    F.col("pos").alias("written_pos"), "apr_pos",
                                    F.col("replaced_by").alias("file_import_id"))
    touched = batch.versions.select("account_id").distinct()
    return {
        CREDIT: (kept.select(*cur_cols).unionByName(batch_current), "replace"),
        APR: (stored_aprs.join(touched, "account_id", "left_anti").unionByName(batch.aprs_current),
              "replace"),
        CREDIT_HISTORY: (batch.history.unionByName(archived), "append"),
        APR_HISTORY: (batch.aprs_history.unionByName(aprs_archived), "append"),
    }


def run_liabilities(warehouse: Warehouse, listing: DataFrame) -> int:
    """Load new liabilities files and publish the changed tables."""
    known, start = _known(warehouse)
    batch = LI.load_liabilities(_unseen(listing, known), start=start)
    tables = liabilities_tables(warehouse, batch)
    tables[TX.LEDGER_TABLE] = (_ledger_rows(batch.ledger, LI.FEED), "append")
    tables[TX.REJECTS_TABLE] = (TX.new_rejects(warehouse, _reject_rows(batch.files, LI.FEED)), "append")
    return warehouse.publish(tables)


def recurring_tables(warehouse: Warehouse, batch: RC.RecurringLoad) -> dict[str, tuple]:
    """The rows a planned recurring batch adds: streams not stored in their
    direction, and members only for those streams and only for transaction
    ids not yet claimed in that direction."""
    stored_streams = warehouse.read(STREAMS, batch.stream_table.schema)
    stored_members = warehouse.read(MEMBERS, batch.members.schema)
    new_occurrences = batch.occurrences.join(stored_streams.select("direction", "stream_id"),
                                             ["direction", "stream_id"], "left_anti")
    fresh = RC.RecurringLoad(files=batch.files, ledger=batch.ledger, occurrences=new_occurrences)
    new_members = fresh.members.join(stored_members.select("direction", "transaction_id"),
                                     ["direction", "transaction_id"], "left_anti")
    return {STREAMS: (fresh.stream_table, "append"), MEMBERS: (new_members, "append")}


def stored_credit(warehouse: Warehouse) -> DataFrame:
    """The published current credit rows, in table columns also if there are none."""
    documents = warehouse.spark.createDataFrame([], "import_id bigint, body string")
    columns = LI.credit_rows(documents, ["import_id"]).select(*LI.CREDIT_COLUMNS, F.col("import_id").alias("file_import_id"))
    return warehouse.read(CREDIT, columns.schema).select(*columns.columns)


def stored_streams(warehouse: Warehouse) -> DataFrame:
    """The published recurring streams, in table columns also if there are none."""
    documents = warehouse.spark.createDataFrame([], "import_id bigint, body string")
    columns = RC.stream_rows(documents, ["import_id"]).select("direction", *RC.STREAM_COLUMNS,
                                                              F.col("import_id").alias("file_import_id"))
    return warehouse.read(STREAMS, columns.schema).select(*columns.columns)


def run_recurring(warehouse: Warehouse, listing: DataFrame) -> int:
    """Load new recurring files and publish the added rows."""
    known, start = _known(warehouse)
    batch = RC.load_recurring(_unseen(listing, known), start=start)
    tables = recurring_tables(warehouse, batch)
    tables[TX.LEDGER_TABLE] = (_ledger_rows(batch.ledger, RC.FEED), "append")
    tables[TX.REJECTS_TABLE] = (TX.new_rejects(warehouse, _reject_rows(batch.files, RC.FEED)), "append")
    return warehouse.publish(tables)


def run_accounts(warehouse: Warehouse, listing: DataFrame) -> int:
    """Upsert the accounts of the landed account files into the stored table."""
    batch = AC.refresh_accounts(listing)
    stored = warehouse.read(ACCOUNTS, batch.schema)
    merged = upsert(stored, batch, ["account_id"], list(AC.ACCOUNT_COLUMNS[1:]),
                    created="created_at", updated="updated_at")
    return warehouse.publish({ACCOUNTS: (merged, "replace")})


def run_categories(warehouse: Warehouse, listing: DataFrame) -> int:
    """Upsert the landed category lists into the stored table."""
    batch = AC.refresh_categories(listing)
    stored = warehouse.read(CATEGORIES, batch.schema)
    attrs = ["category_group", "hierarchy_level1", "hierarchy_level2", "hierarchy_level3"]
    return warehouse.publish({CATEGORIES: (upsert(stored, batch, ["category_id"], attrs), "replace")})


def run_assets(warehouse: Warehouse, listing: DataFrame) -> int:
    """Load new asset-report files, each path once: first write wins for
    reports, items, accounts and transactions on their own ids; every balance
    of each new file is appended.  Files are registered by path."""
    known, start = _known(warehouse)
    recorded = warehouse.read("asset_report", "file_path string").select(F.col("file_path").alias("path"))
    fresh = _unseen(_unseen(listing, known), recorded)
    # Five tables derive from the item and account levels: compute them once.
    batch = AS.load_assets(fresh, share=lambda df: df.checkpoint())
    accepted = batch.files.where(F.col("status") == "accepted")
    described = F.format_string("Asset report fetched at %s",
                                F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss"))
    ledger = L.register(accepted.select("path", "stamp", "modified_at", "fetched_at"),
                        ["stamp", "path"], described, start)
    new = {"asset_report": (batch.report_table, ["asset_report_id"]),
           "asset_item": (batch.item_table, ["item_id"]),
           "asset_account": (batch.account_table, ["account_id"]),
           "asset_transaction": (batch.transaction_table, ["transaction_id"])}
    tables = {}
    for name, (df, key) in new.items():
        stored = warehouse.read(name, df.schema)
        tables[name] = (df.join(stored.select(*key), key, "left_anti"), "append")
    tables["asset_historical_balance"] = (batch.balance_table, "append")
    tables[TX.LEDGER_TABLE] = (_ledger_rows(ledger, AS.FEED), "append")
    tables[TX.REJECTS_TABLE] = (TX.new_rejects(warehouse, _reject_rows(batch.files, AS.FEED)), "append")
    return warehouse.publish(tables)


def purge_reports(warehouse: Warehouse, report_ids: list[str]) -> int:
    """Delete asset reports with everything stored under their ids.

    Rows that a later report repeated go too, since the purged report had written
    them first.  The files stay registered, so the next run does not load them again."""
    return warehouse.purge({name: ("asset_report_id", report_ids)
                            for name in ASSET_TABLES if name in warehouse.tables()})


# Loads of a folder of tables ------------------------------------------------------
# Each loads what ``root`` has not loaded yet (a new warehouse in the shared folder
# by default), publishes every table of the feed and returns the stored main table.

def _open(spark: SparkSession, root: str | None) -> Warehouse:
    use_job_settings(spark)
    return Warehouse(spark, root or new_scratch_dir(spark, "warehouse"))


def transactions_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The current transactions table after loading every landed file once."""
    warehouse = _open(spark, root)
    TX.run_load(warehouse, read_table(spark, tables_dir, "feed_files"), read_table(spark, tables_dir, "txn_records"))
    return TX.stored_current(warehouse)


def inbox_transactions_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The current transactions after a further run over the raw documents of the
    inbox, on top of everything loaded before."""
    warehouse = _open(spark, root)
    TX.run_load(warehouse, read_table(spark, tables_dir, "feed_files"), read_table(spark, tables_dir, "txn_records"))
    TX.run_load(warehouse, read_table(spark, tables_dir, "inbox_files"), None, arrays_only=True)
    return TX.stored_current(warehouse)


def liabilities_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current credit rows: the latest accepted snapshot element per account."""
    warehouse = _open(spark, root)
    run_liabilities(warehouse, read_table(spark, tables_dir, "feed_files"))
    return stored_credit(warehouse)


def recurring_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The streams table: each (direction, stream_id) as first delivered."""
    warehouse = _open(spark, root)
    run_recurring(warehouse, read_table(spark, tables_dir, "feed_files"))
    return stored_streams(warehouse)


def asset_reports_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The report table: each report id from its first accepted file."""
    warehouse = _open(spark, root)
    run_assets(warehouse, read_table(spark, tables_dir, "feed_files"))
    return warehouse.read("asset_report", "asset_report_id string")


def accounts_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The accounts table: newest attributes per account, creation time kept."""
    warehouse = _open(spark, root)
    run_accounts(warehouse, read_table(spark, tables_dir, "feed_files"))
    return warehouse.read(ACCOUNTS, "account_id string")


def categories_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The categories table: last delivered group and levels per id."""
    warehouse = _open(spark, root)
    run_categories(warehouse, read_table(spark, tables_dir, "feed_files"))
    return warehouse.read(CATEGORIES, "category_id string")


# Offering the same files again ------------------------------------------------------

def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows two states of a table have, and how many are found
    only in the later or only in the earlier one.  Rows are compared in all
    columns and counted as often as they occur."""
    both = before.withColumn("_after", F.lit(0)).unionByName(after.withColumn("_after", F.lit(1)),
                                                             allowMissingColumns=True)
    more = (both.groupBy(*[c for c in both.columns if c != "_after"])
            .agg(F.sum(1 - F.col("_after")).alias("_old"), F.sum("_after").alias("_new")))
    total = {"rows_before": F.col("_old"), "rows_after": F.col("_new"),
             "added": F.greatest(F.col("_new") - F.col("_old"), F.lit(0)),
             "removed": F.greatest(F.col("_old") - F.col("_new"), F.lit(0))}
    return more.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in total.items()])


def liabilities_reload_diff(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """How each liabilities table changes when all its files are offered a second
    time: not at all, since known files are skipped and refused ones refused again."""
    warehouse = _open(spark, root)
    listing = read_table(spark, tables_dir, "feed_files")
    tables = {"credit": CREDIT, "credit_apr": APR, "credit_history": CREDIT_HISTORY,
              "credit_apr_history": APR_HISTORY, "ledger": TX.LEDGER_TABLE}
    states = []
    for _ in range(2):
        run_liabilities(warehouse, listing)
        # Published files are never rewritten, so a state stays readable after the next run.
        states.append({name: warehouse.read(table, "file_import_id bigint") for name, table in tables.items()})
    out = None
    for name in tables:
        part = changes_between(states[0][name], states[1][name]).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out
