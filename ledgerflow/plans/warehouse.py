"""One warehouse for all feeds: loading them together and reading tables by name.

Each feed is loaded and published on its own.  A load that fails is named in the
status of the run and leaves its tables as they were; the others go on, and the next
run takes up what is missing, since files already in the ledger are skipped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.plans import accounts as AC
from ledgerflow.plans import assets as AS
from ledgerflow.plans import liabilities as LI
from ledgerflow.plans import recurring as RC
from ledgerflow.plans import stored as ST
from ledgerflow.plans import transactions as TX
from ledgerflow.schemas import TRANSACTION_RECORD
from ledgerflow.session import new_scratch_dir
from ledgerflow.store import Warehouse

log = logging.getLogger(__name__)

#: Tables whose superseded rows are kept in a table ``<name>_history``.
VERSIONED = ("transactions", "counterparties", "credit", "credit_apr")

Load = Callable[[Warehouse, DataFrame, DataFrame | None], int]

#: The load of each feed, in the order in which they share the import ledger.
LOADS: dict[str, Load] = {
    TX.FEED: TX.run_load,
    LI.FEED: lambda warehouse, listing, records: ST.run_liabilities(warehouse, listing),
    RC.FEED: lambda warehouse, listing, records: ST.run_recurring(warehouse, listing),
    AS.FEED: lambda warehouse, listing, records: ST.run_assets(warehouse, listing),
    AC.ACCOUNTS: lambda warehouse, listing, records: ST.run_accounts(warehouse, listing),
    AC.CATEGORIES: lambda warehouse, listing, records: ST.run_categories(warehouse, listing),
}
STATUS_SCHEMA = "feed string, loaded boolean, run int, error string"


class Table(NamedTuple):
    """Where a table is stored, and the columns that order it."""

    stored: str
    key: tuple[str, ...]


TABLES = {
    "ledger": Table(TX.LEDGER_TABLE, ("import_id",)),
    "accounts": Table(ST.ACCOUNTS, ("account_id",)),
    "categories": Table(ST.CATEGORIES, ("category_id",)),
    "transactions": Table(TX.CURRENT_TABLE, ("transaction_id",)),
    "transactions_history": Table(TX.HISTORY_TABLE, ("transaction_id", "written_import_id", "written_pos")),
    "counterparties": Table(TX.CP_TABLE, ("transaction_id", "cp_pos")),
    "counterparties_history": Table(TX.CP_HISTORY_TABLE, ("transaction_id", "written_import_id", "written_pos", "cp_pos")),
    "credit": Table(ST.CREDIT, ("account_id",)),
    "credit_history": Table(ST.CREDIT_HISTORY, ("account_id", "written_import_id", "written_pos")),
    "credit_apr": Table(ST.APR, ("account_id", "apr_pos")),
    "credit_apr_history": Table(ST.APR_HISTORY, ("account_id", "written_import_id", "written_pos", "apr_pos")),
    "streams": Table(ST.STREAMS, ("direction", "stream_id")),
    "stream_members": Table(ST.MEMBERS, ("direction", "transaction_id")),
    "asset_report": Table("asset_report", ("asset_report_id",)),
    "asset_item": Table("asset_item", ("item_id",)),
    "asset_account": Table("asset_account", ("account_id",)),
    "asset_transaction": Table("asset_transaction", ("transaction_id",)),
    "asset_historical_balance": Table("asset_historical_balance", ("account_id", "date", "asset_report_id")),
}


def run_loads(warehouse: Warehouse, listing: DataFrame, records: DataFrame | None,
              loads: Mapping[str, Load] = LOADS) -> DataFrame:
    """Load every feed of ``listing`` and return what became of each: ``feed, loaded, run, error``."""
    status = []
    for feed, load in loads.items():
        try:
            status.append((feed, True, load(warehouse, listing, records), None))
        except Exception as err:  # the other feeds must still load
            log.exception("the %s load failed", feed)
            status.append((feed, False, None, f"{type(err).__name__}: {err}"))
    return warehouse.spark.createDataFrame(status, STATUS_SCHEMA)


def table_schemas(spark: SparkSession) -> dict[str, StructType]:
    """The columns of each table, from the plans of loads without files; nothing runs."""
    listing = spark.createDataFrame([], "path string, modified_at timestamp, body string")
    records = spark.createDataFrame([], f"path string, pos int, {TRANSACTION_RECORD}")
    ids = spark.createDataFrame([], "path string, import_id bigint, description string")
    tx = TX.load_transactions(listing, records)
    tx.ledger = tx.files.join(ids, "path")
    credit, recurring = LI.load_liabilities(listing, ids=ids), RC.load_recurring(listing, ids=ids)
    assets = AS.load_assets(listing)
    frames = {
        "ledger": spark.createDataFrame([], TX.LEDGER_SCHEMA),
        "accounts": AC.refresh_accounts(listing), "categories": AC.refresh_categories(listing),
        "transactions": tx.current, "transactions_history": tx.history,
        "counterparties": tx.counterparties_current, "counterparties_history": tx.counterparties_history,
        "credit": credit.current, "credit_history": credit.history,
        "credit_apr": credit.aprs_current, "credit_apr_history": credit.aprs_history,
        "streams": recurring.stream_table, "stream_members": recurring.members,
        "asset_report": assets.report_table, "asset_item": assets.item_table, "asset_account": assets.account_table,
        "asset_transaction": assets.transaction_table, "asset_historical_balance": assets.balance_table,
    }
    return {name: frame.schema for name, frame in frames.items()}


def stored_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Every table of the warehouse by its name, those never written empty.

    The ledger shows the files of the feeds that stamp rows with import ids; asset
    reports are registered there too, but their rows carry the report's own id.
    """
    found = {}
    for name, schema in table_schemas(warehouse.spark).items():
        rows = warehouse.read(TABLES[name].stored, schema)
        found[name] = rows.where(F.col("feed") != AS.FEED) if name == "ledger" else rows.select(*schema.names)
    return found


def create_views(warehouse: Warehouse) -> list[str]:
    """Make every table a temporary view of its name, for SQL, as it stands now."""
    for name, rows in stored_tables(warehouse).items():
        rows.createOrReplaceTempView(name)
    return list(TABLES)


def preview(warehouse: Warehouse, name: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table in the order of its key."""
    return stored_tables(warehouse)[name].orderBy(*TABLES[name].key).limit(n)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, rows)`` of each table, empty ones included."""
    out = None
    for name, rows in tables.items():
        one = rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


def as_of(warehouse: Warehouse, name: str, import_id: int) -> DataFrame:
    """A table of ``VERSIONED`` as it stood after an import, with the ids of the imports that wrote its rows.

    A stored row was valid from the import that wrote it up to the one that replaced
    it, so two filters on the stored tables suffice and no file is read again.
    Purged imports are missing from every earlier state too.
    """
    if name not in VERSIONED:
        raise ValueError(f"no history is kept for {name}")
    tables = stored_tables(warehouse)
    written, replaced = F.col("written_import_id"), F.col("file_import_id")
    current = tables[name].where(replaced <= import_id)
    replaced_later = (tables[f"{name}_history"].where((written <= import_id) & (replaced > import_id))
                      .withColumn("file_import_id", written))
    return current.unionByName(replaced_later.select(*current.columns))


def credit_as_of_import(spark: SparkSession, tables_dir: str, import_id: int | None = None,
                        root: str | None = None) -> DataFrame:
    """Credit accounts as they stood after an import (by default the middle one), from the stored tables."""
    ST.liabilities_load(spark, tables_dir, root := root or new_scratch_dir(spark, "warehouse"))
    warehouse = Warehouse(spark, root)
    if import_id is None:
        import_id = max((TX.stored_ledger_state(warehouse)[1] - 1) // 2, 1)
    return as_of(warehouse, "credit", import_id)


def purge_asset_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rows left in each stored asset table after purging the earliest report (by generation time, then id)."""
    ST.asset_reports_load(spark, tables_dir, root := root or new_scratch_dir(spark, "warehouse"))
    warehouse = Warehouse(spark, root)
    reports = warehouse.read("asset_report", "date_generated timestamp, asset_report_id string")
    first = reports.agg(F.min(F.struct("date_generated", "asset_report_id")).alias("report")).first().report
    if first:
        ST.purge_reports(warehouse, [first.asset_report_id])
    return row_counts({name: warehouse.read(name, "asset_report_id string") for name in ST.ASSET_TABLES})
