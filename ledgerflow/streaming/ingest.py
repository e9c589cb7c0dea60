"""Loading files as they land, with Structured Streaming.

The landing listing is read as a file stream; each micro-batch runs the same
set-based load as the batch job through ``foreachBatch`` and publishes the
changed tables together.  Progress is kept twice over: the stream checkpoint
remembers which listing files were seen, and the import ledger remembers which
landed files were loaded, so a replayed or restarted batch skips files already
registered.  Rejected files are recorded and stay out of the ledger, so the
next batch run retries them.

There is no watermark: the last delivery wins whatever the event date, so
old-dated records are never dropped.  Import ids follow landing order
(modified_at, stamp, path).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import documents as D
from ledgerflow.operators import ledger as L
from ledgerflow.plans import liabilities as LI
from ledgerflow.plans import recurring as RC
from ledgerflow.plans import stored as ST
from ledgerflow.plans import transactions as TX
from ledgerflow.session import new_scratch_dir, use_job_settings
from ledgerflow.store import Warehouse
from ledgerflow.tables import read_table

LISTING_SCHEMA = "path string, modified_at timestamp, body string"


def listing_stream(spark: SparkSession, folder: str, glob: str = "feed_files*.parquet",
                   files_per_trigger: int | None = None) -> DataFrame:
    """The landing listing ``(path, modified_at, body)`` as a file stream over what
    matches ``glob`` in ``folder``: Parquet files, or folders of such files."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{glob}")


def records_of(listing: DataFrame, records: DataFrame | None) -> DataFrame | None:
    """The records of the listed files.  The first and last path bound the scan,
    so row groups outside that range are skipped."""
    if records is None:
        return None
    first, last = listing.agg(F.min("path"), F.max("path")).first()
    return (records.where(F.col("path").between(F.lit(first), F.lit(last)))
            .join(listing.select("path").distinct(), "path", "left_semi"))


def ingest_transactions(listing: DataFrame, records: DataFrame | None, warehouse: Warehouse,
                        checkpoint: str) -> None:
    """Run the transaction load on every micro-batch of ``listing`` until the
    stream has no more input, then stop."""
    def load(batch: DataFrame, epoch_id: int) -> None:
        TX.run_load(warehouse, batch, records_of(batch, records), order=TX.LANDING_ORDER)

    query = (listing.writeStream.foreachBatch(load)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def incremental_ingest(spark: SparkSession, tables_dir: str, root: str | None = None,
                       restarts: int = 1) -> DataFrame:
    """Stream the landing listing into the transaction tables, stop, restart
    ``restarts`` times on the same checkpoint, and return the current table."""
    use_job_settings(spark)
    root = root or new_scratch_dir(spark, "ingest")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    records = read_table(spark, tables_dir, "txn_records")
    for _ in range(1 + restarts):
        ingest_transactions(listing_stream(spark, tables_dir), records, warehouse,
                            f"{root}/checkpoint")
    return TX.stored_current(warehouse)


# Registering the files of several feeds in one ledger --------------------------------

def feed_verdicts(listing: DataFrame, records: DataFrame | None) -> DataFrame:
    """Per landed transaction, liabilities and recurring file: feed, status
    under that feed's load rules, and the name parts used for ordering."""
    cols = ["path", "feed", "status", "modified_at", "stamp", "bank_name", "fetched_at"]
    tx = TX.load_transactions(listing, records).files.withColumn("feed", F.lit(TX.FEED))
    li = D.classify_files(D.feed_listing(listing, LI.FEED), LI.document_bad())
    rc = D.classify_files(D.feed_listing(listing, RC.FEED), RC.document_bad())
    return tx.select(*cols).unionByName(li.select(*cols)).unionByName(rc.select(*cols))


def load_feeds(warehouse: Warehouse, listing: DataFrame, records: DataFrame | None) -> int:
    """Register every newly accepted file of the three feeds in the shared
    ledger, in landing order, load each feed's tables with those import ids,
    record the rejected files, and publish it all as one run."""
    ledger, start = TX.stored_ledger_state(warehouse)
    fresh = listing.join(ledger.select(F.col("file_name").alias("path")), "path", "left_anti")
    records = records_of(fresh, records)
    verdicts = feed_verdicts(fresh, records)
    accepted = verdicts.where(F.col("status") == "accepted")
    description = F.format_string("%s data for %s fetched at %s", F.initcap(F.replace(
        F.col("feed"), F.lit("_"), F.lit(" "))), F.col("bank_name"),
        F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss"))
    registered = L.register(accepted, TX.LANDING_ORDER, description, start)
    ids = registered.select("path", "import_id", "description")

    tx = TX.load_transactions(fresh, records, order=TX.LANDING_ORDER)
    tx.ledger = registered.where(F.col("feed") == TX.FEED).select(
        "path", "bank_name", "stamp", "fetched_at", "modified_at", "import_id", "description")
    tables = TX.stored_tables(warehouse, tx)
    tables.update(ST.liabilities_tables(warehouse, LI.load_liabilities(fresh, ids=ids)))
    tables.update(ST.recurring_tables(warehouse, RC.load_recurring(fresh, ids=ids)))
    rejects = verdicts.where(F.col("status") != "accepted").select(
        "path", "feed", F.when(F.col("status") == "unreadable", "unreadable")
                         .otherwise("bad_record").alias("reason"))
    tables[TX.LEDGER_TABLE] = (registered.select("import_id", F.col("path").alias("file_name"),
                                                 "feed", "description"), "append")
    tables[TX.REJECTS_TABLE] = (TX.new_rejects(warehouse, rejects), "append")
    return warehouse.publish(tables)


def stream_feeds(spark: SparkSession, tables_dir: str, root: str | None = None, restarts: int = 1) -> Warehouse:
    """Register landed transaction, liabilities and recurring files as they
    arrive and keep each feed's tables, across a stop and restart."""
    use_job_settings(spark)
    root = root or new_scratch_dir(spark, "feeds")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    records = read_table(spark, tables_dir, "txn_records")

    def register(batch: DataFrame, epoch_id: int) -> None:
        load_feeds(warehouse, batch, records)

    for _ in range(1 + restarts):
        query = (listing_stream(spark, tables_dir).writeStream.foreachBatch(register)
                 .option("checkpointLocation", f"{root}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return warehouse


def all_feeds_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                     restarts: int = 1) -> DataFrame:
    """The ledger shared by the feeds that ``stream_feeds`` loads."""
    ledger = stream_feeds(spark, tables_dir, root, restarts).read(TX.LEDGER_TABLE, TX.LEDGER_SCHEMA)
    return ledger.select("file_name", "feed", "import_id")


def all_feeds_tables(spark: SparkSession, tables_dir: str, root: str | None = None,
                     restarts: int = 1) -> DataFrame:
    """The credit and recurring-stream rows kept by ``stream_feeds`` in one frame, with
    the import ids of the shared ledger.  Columns of the other kind are null."""
    warehouse = stream_feeds(spark, tables_dir, root, restarts)
    credit = ST.stored_credit(warehouse).select(
        F.lit("credit").alias("table_name"), F.col("account_id").alias("row_id"), *LI.CREDIT_COLUMNS, "file_import_id")
    streams = ST.stored_streams(warehouse).select(
        F.concat("direction", F.lit("_streams")).alias("table_name"), F.col("stream_id").alias("row_id"),
        *[c for c in RC.STREAM_COLUMNS if c != "stream_id"], "file_import_id")
    rows = credit.unionByName(streams, allowMissingColumns=True)
    return rows.select(*[c for c in rows.columns if c != "file_import_id"], "file_import_id")
