"""Loading transaction deliveries: current table, history and counterparties.

A transaction file is accepted whole or not at all.  Accepted files are
numbered in fetch order (stamp, then path) and every record's arrival order
is (import id, position).  For each transaction_id the record latest in
arrival order is current; every earlier record is archived under the import id
of the record that replaced it, even when identical or from the same file.
Counterparties travel with the record they came in, so the current set and the
archived sets fall out of the same split without a join.

The whole load is one shuffle of the records on transaction_id: the per-file
verdicts are a map-side partial aggregate, the ledger is one row per file, and
copies of a listed-twice file are dropped inside the transaction_id windows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import COORDINATE, MONEY, fixed_point, utc_wall_time
from ledgerflow.functions.columns import category_path as category_path_text
from ledgerflow.functions.json_text import is_array_text
from ledgerflow.operators import ledger as L
from ledgerflow.operators import transactions as T
from ledgerflow.operators.merge import if_few, with_successor
from ledgerflow.schemas import COUNTERPARTY_FIELDS, TRANSACTION_COLUMNS, TRANSACTION_RECORD
from ledgerflow.session import store_once, use_job_settings
from ledgerflow.sources.landing import feed_listing, feed_pattern
from ledgerflow.store import bucket_of
from ledgerflow.tables import read_table

FEED = "transactions"
FETCH_ORDER = ["stamp", "path"]
LANDING_ORDER = ["modified_at", "stamp", "path"]


class TransactionLoad:
    """The frames of one transaction load.

    ``files`` (per-file verdicts) and ``records`` are lazy plans.  The ledger
    numbers accepted files, which runs a small job, so it and the versions
    derived from it are built only when first asked for.
    """

    def __init__(self, files: DataFrame, records: DataFrame, order: list[str],
                 start: int | Column):
        self.files = files          # one row per transaction file with its status
        self.records = records      # delivered records with their problems (copies included)
        self._order, self._start = order, start

    @cached_property
    def ledger(self) -> DataFrame:
        """Accepted files with import_id and description."""
        accepted = self.files.where(F.col("status") == "accepted").select(
            "path", "bank_name", "stamp", "fetched_at", "modified_at")
        return if_few(L.register(accepted, self._order, L.fetch_description("Transactions"), self._start))

    @cached_property
    def versions(self) -> DataFrame:
        """Accepted records, flattened, with the import id of their successor."""
        accepted_recs = self.records.join(self.ledger.select("path", "import_id"), "path")
        flat = accepted_recs.select(*T.flat_columns(), "path", "pos", "import_id", "counterparties")
        return with_successor(drop_copies(flat), ["transaction_id"], ["import_id", "pos"])

    def materialize(self) -> "TransactionLoad":
        """Compute the verdicts and the versions once into the shared folder, so the
        several tables written from them do not each recompute the load."""
        self.files = self.files.checkpoint()
        self.versions = store_once(self.versions.drop("path"), "versions")
        return self

    @property
    def current(self) -> DataFrame:
        """One row per transaction_id: its latest accepted record."""
        return (self.versions.where(F.col("next_import_id").isNull())
                .select(*TRANSACTION_COLUMNS, F.col("import_id").alias("file_import_id")))

    @property
    def history(self) -> DataFrame:
        """Every superseded record, under the import id that replaced it."""
        return (self.versions.where(F.col("next_import_id").isNotNull())
                .select(*TRANSACTION_COLUMNS,
                        F.col("next_import_id").alias("file_import_id"),
                        F.col("import_id").alias("written_import_id"),
                        F.col("pos").alias("written_pos")))

    @property
    def counterparties_current(self) -> DataFrame:
        """Counterparties of each transaction's current record, as a set."""
        return _cp(self.versions.where(F.col("next_import_id").isNull()), current=True)

    @property
    def counterparties_history(self) -> DataFrame:
        """Counterparty sets of superseded records, under the replacing import."""
        return _cp(self.versions.where(F.col("next_import_id").isNotNull()), current=False)

    @property
    def register(self) -> DataFrame:
        """The ledger rows: import_id, file_name, description."""
        return self.ledger.select("import_id", F.col("path").alias("file_name"), "description")

    @property
    def rejected(self) -> DataFrame:
        """Files refused whole: 'unreadable' text or a 'bad_record'."""
        return (self.files.where(F.col("status") != "accepted")
                .select("path", F.when(F.col("status") == "unreadable", F.lit("unreadable"))
                        .otherwise(F.lit("bad_record")).alias("reason")))


def _cp(rows: DataFrame, current: bool) -> DataFrame:
    if current:
        lineage = [F.col("import_id").alias("file_import_id")]
        tail = ["cp_pos", "file_import_id"]
    else:
        lineage = [F.col("import_id").alias("written_import_id"), F.col("pos").alias("written_pos"),
                   F.col("next_import_id").alias("file_import_id")]
        tail = ["written_import_id", "written_pos", "cp_pos", "file_import_id"]
    exploded = rows.select("transaction_id", *lineage,
                           F.posexplode("counterparties").alias("cp_pos", "cp"))
    return exploded.select("transaction_id", *[F.col("cp")[f].alias(f) for f in COUNTERPARTY_FIELDS],
                           *[F.col(c).cast("int").alias(c) if c == "cp_pos" else F.col(c)
                             for c in tail])


def transaction_files(listing: DataFrame) -> DataFrame:
    """Distinct transaction files of a landing listing, with name parts."""
    return feed_listing(listing, FEED)


def delivered_records(files: DataFrame, records: DataFrame | None) -> DataFrame:
    """All delivered records of transaction files, from the records table and
    from readable landed bodies, with ``problems``.  Copies are kept here."""
    pattern = feed_pattern(FEED)
    parts = [T.records_from_bodies(files)]
    if records is not None:
        rel = records.where(F.col("path").startswith(f"{FEED}_") & F.col("path").rlike(pattern))
        parts.insert(0, T.record_columns(rel).withColumn("problems", T.problems()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_copies(flat: DataFrame) -> DataFrame:
    """Drop the copies of a record delivered by a file listed twice.

    Copies share (import id, pos) and are identical, so in the per-transaction
    order they sit next to each other; comparing each row with its predecessor
    in the same window the merge uses keeps this to the merge's one shuffle
    and one sort, instead of a separate wide aggregate.
    """
    w = Window.partitionBy("transaction_id").orderBy("import_id", "pos")
    here = F.struct("import_id", "pos")
    return (flat.withColumn("_prev", F.lag(here).over(w))
                .where(F.col("_prev").isNull() | (F.col("_prev") != here))
                .drop("_prev"))


def load_transactions(listing: DataFrame, records: DataFrame | None,
                      order: list[str] | None = None,
                      start: int | Column = 1,
                      known_files: DataFrame | None = None,
                      arrays_only: bool = False) -> TransactionLoad:
    """Plan a load of every transaction file of ``listing``.

    ``records`` is the relational records table (or None when every file
    carries its records in its body).  ``order`` numbers accepted files; it is
    fetch order by default.  ``known_files`` (paths already in the ledger) are
    skipped by name.  With ``arrays_only`` a body that is a single object, which
    otherwise counts as one record, is unreadable.
    """
    order = order or FETCH_ORDER
    files = transaction_files(listing)
    if arrays_only:
        files = files.withColumn("readable", F.col("readable") & F.coalesce(is_array_text("body"), F.lit(True)))
    if known_files is not None:
        files = files.join(known_files.select("path"), "path", "left_anti")
        if records is not None:
            # Records of known files are left out before any rule is checked on them.
            records = records.join(if_few(files.select("path")), "path", "left_semi")
    recs = delivered_records(files, records)
    verdicts = L.file_verdicts(files.drop("body"), L.bad_paths_from(recs))
    return TransactionLoad(files=verdicts, records=recs, order=order, start=start)


def load_from_tables(spark: SparkSession, tables_dir: str, **kw) -> TransactionLoad:
    """Plan a transaction load over the ``feed_files`` and ``txn_records`` tables."""
    use_job_settings(spark)
    return load_transactions(read_table(spark, tables_dir, "feed_files"),
                             read_table(spark, tables_dir, "txn_records"), **kw)


def current_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current transactions after loading every landed transaction file."""
    return load_from_tables(spark, tables_dir).current


# Queries over the delivered records ------------------------------------------------

def distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the records table once: copies share (path, pos)."""
    return T.record_columns(read_table(spark, tables_dir, "txn_records")).dropDuplicates(["path", "pos"])


def transactions_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered record as one typed row of the transactions table, valid
    or not, with its file lineage (path, pos)."""
    use_job_settings(spark)
    return T.flatten(distinct_records(spark, tables_dir))


def counterparties_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per counterparty of each delivered record, in list order."""
    recs = distinct_records(spark, tables_dir)
    exploded = recs.select("transaction_id", "path", "pos",
                           F.posexplode("counterparties").alias("cp_pos", "cp"))
    return exploded.select("transaction_id", *[F.col("cp")[f].alias(f) for f in COUNTERPARTY_FIELDS],
                           "path", "pos", F.col("cp_pos").cast("int").alias("cp_pos"))


def category_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered record's category path joined into one text."""
    return distinct_records(spark, tables_dir).select(
        "path", "pos", category_path_text("category").alias("category"))


def iso_timestamp_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ISO datetimes of each delivered record as UTC wall time."""
    use_job_settings(spark)
    return distinct_records(spark, tables_dir).select(
        "path", "pos", utc_wall_time("datetime").alias("datetime"),
        utc_wall_time("authorized_datetime").alias("authorized_datetime"))


def numeric_coercion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered amounts and coordinates as fixed-point decimals."""
    return distinct_records(spark, tables_dir).select(
        "path", "pos", fixed_point("amount", MONEY).alias("amount"),
        fixed_point(F.col("location")["lat"], COORDINATE).alias("lat"),
        fixed_point(F.col("location")["lon"], COORDINATE).alias("lon"))


def record_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of a transaction file that breaks a load rule, one row per
    rule broken."""
    use_job_settings(spark)
    files = transaction_files(read_table(spark, tables_dir, "feed_files"))
    recs = delivered_records(files, read_table(spark, tables_dir, "txn_records"))
    return (recs.join(files.select("path").distinct(), "path", "left_semi")
                .select("path", "pos", F.explode("problems").alias("reason"))
                .dropDuplicates(["path", "pos", "reason"]))


def transaction_documents_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the raw transaction documents in the inbox that lacks a
    key or breaks another load rule, one row per rule broken.  A document with
    any such record would be refused whole."""
    use_job_settings(spark)
    files = transaction_files(read_table(spark, tables_dir, "inbox_files"))
    return (T.records_from_bodies(files.where(is_array_text("body")))
            .select("path", "pos", F.explode("problems").alias("reason")))


# Queries over one load ------------------------------------------------------------

def transactions_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every superseded transaction version, under the import that replaced it."""
    return load_from_tables(spark, tables_dir).history


def counterparties_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counterparties of each transaction's current version."""
    return load_from_tables(spark, tables_dir).counterparties_current


def counterparties_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counterparty sets of superseded transaction versions."""
    return load_from_tables(spark, tables_dir).counterparties_history


def import_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The import ledger rows of the accepted transaction files."""
    return load_from_tables(spark, tables_dir).register


def file_atomic_reject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction files refused whole, with the reason."""
    return load_from_tables(spark, tables_dir).rejected


# Loads into stored tables --------------------------------------------------------

LEDGER_TABLE = "file_import_tracker"
LEDGER_SCHEMA = "import_id bigint, file_name string, feed string, description string"
REJECTS_TABLE = "rejected_files"
REJECTS_SCHEMA = "path string, feed string, reason string"
CURRENT_TABLE = "transactions"
HISTORY_TABLE = "transactions_history"
CP_TABLE = "transaction_counterparties"
CP_HISTORY_TABLE = "transaction_counterparties_history"


def stored_ledger_state(warehouse) -> tuple[DataFrame, int]:
    """The stored ledger and the next free import id."""
    ledger = warehouse.read(LEDGER_TABLE, LEDGER_SCHEMA)
    top = ledger.agg(F.max("import_id")).first()[0]
    return ledger, (top or 0) + 1


#: Rows that a hash bucket of the current transaction tables should hold at most, about a gigabyte.
#: A run rewrites whole buckets.
ROWS_PER_BUCKET = 2_000_000


def buckets_for(rows: int, stored: int, rows_per_bucket: int) -> int:
    """The number of buckets for ``rows`` rows: ``stored`` ones, doubled until they suffice."""
    count = max(stored, 1)
    while rows > count * rows_per_bucket:
        count *= 2
    return count


def merge_batch(batch: TransactionLoad, stored_current: DataFrame,
                stored_cp: DataFrame, buckets: int, keys: int | None = None) -> dict[str, DataFrame]:
    """Merge a planned batch into stored current rows and counterparties.

    Only keys the batch touches are reshuffled against the stored table: a
    stored row whose key reappears is archived under the first batch import
    that carries the key, its counterparties with it; the rest pass through.
    The current tables come back restricted to the hash buckets the batch
    touches (column ``bucket``); ``stored_current`` and ``stored_cp`` need only
    hold those buckets.  ``keys`` is the number of keys in the batch: if they are
    few, the stored rows are not shuffled at all.
    """
    def small(rows: DataFrame) -> DataFrame:
        return rows if keys is None else if_few(rows, keys)

    first_new = small(batch.versions.groupBy("transaction_id")
                      .agg(F.min(F.struct("import_id", "pos")).alias("_f"))
                      .select("transaction_id", F.col("_f")["import_id"].alias("replaced_by")))
    superseded = stored_current.join(first_new, "transaction_id")
    kept = stored_current.join(first_new, "transaction_id", "left_anti")
    batch_current = (batch.versions.where(F.col("next_import_id").isNull())
                     .select(*TRANSACTION_COLUMNS, F.col("import_id").alias("file_import_id"), "pos",
                             bucket_of("transaction_id", buckets).alias("bucket")))
    archived = superseded.select(*TRANSACTION_COLUMNS, F.col("replaced_by").alias("file_import_id"),
                                 F.col("file_import_id").alias("written_import_id"),
                                 F.col("pos").alias("written_pos"))
    cp_old = stored_cp.join(
        small(superseded.select("transaction_id", "file_import_id", "pos", "replaced_by")),
        ["transaction_id", "file_import_id"])
    cp_archived = cp_old.select("transaction_id", *COUNTERPARTY_FIELDS,
                                F.col("file_import_id").alias("written_import_id"),
                                F.col("pos").alias("written_pos"), "cp_pos",
                                F.col("replaced_by").alias("file_import_id"))
    batch_cp = batch.counterparties_current.withColumn("bucket", bucket_of("transaction_id", buckets))
    return {
        CURRENT_TABLE: kept.select(*batch_current.columns).unionByName(batch_current),
        CP_TABLE: stored_cp.join(first_new, "transaction_id", "left_anti")
                           .select(*batch_cp.columns).unionByName(batch_cp),
        HISTORY_TABLE: batch.history.unionByName(archived),
        CP_HISTORY_TABLE: batch.counterparties_history.unionByName(cp_archived),
    }


def stored_tables(warehouse, batch: TransactionLoad,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> dict[str, tuple]:
    """The tables a planned batch changes, ready to publish: the touched
    buckets of the current tables and the history rows to append.  Once the
    current table outgrows its buckets, it is dealt into more and written whole."""
    batch.materialize()
    incoming = batch.versions.where(F.col("next_import_id").isNull())
    current_schema = incoming.select(*TRANSACTION_COLUMNS, F.col("import_id").alias("file_import_id"),
                                     "pos", F.lit(0).alias("bucket")).schema
    stored_cur = warehouse.read(CURRENT_TABLE, current_schema)
    stored_cp = warehouse.read(CP_TABLE, batch.counterparties_current.withColumn("bucket", F.lit(0)).schema)
    had = warehouse.bucket_count(CURRENT_TABLE)
    keys = incoming.count()
    buckets = buckets_for(stored_cur.count() + keys, had, rows_per_bucket)
    if buckets == had:
        # At most one value per bucket reaches the driver.
        touched = [r[0] for r in incoming.select(bucket_of("transaction_id", buckets)).distinct().collect()]
        stored_cur, stored_cp = (df.where(F.col("bucket").isin(touched)) for df in (stored_cur, stored_cp))
        how = ("buckets", touched, buckets)
    else:
        stored_cur, stored_cp = (df.withColumn("bucket", bucket_of("transaction_id", buckets))
                                 for df in (stored_cur, stored_cp))
        how = ("replace", None, buckets)
    tables = merge_batch(batch, stored_cur, stored_cp, buckets, keys)
    return {
        CURRENT_TABLE: (tables[CURRENT_TABLE], *how),
        CP_TABLE: (tables[CP_TABLE], *how),
        HISTORY_TABLE: (tables[HISTORY_TABLE], "append"),
        CP_HISTORY_TABLE: (tables[CP_HISTORY_TABLE], "append"),
    }


def new_rejects(warehouse, rejects: DataFrame) -> DataFrame:
    """The rejected files that are not recorded yet, for the same reason."""
    return rejects.join(warehouse.read(REJECTS_TABLE, REJECTS_SCHEMA), ["path", "feed", "reason"], "left_anti")


def run_load(warehouse, listing: DataFrame, records: DataFrame | None,
             order: list[str] | None = None, rows_per_bucket: int = ROWS_PER_BUCKET,
             arrays_only: bool = False) -> int:
    """Load every transaction file of ``listing`` not yet in the stored ledger
    and publish the changed tables together; returns the run number.

    Files already registered are skipped by name, so offering the same files
    again changes nothing.  Rejected files are recorded but not registered, so
    the next run tries them again.  The current tables are kept in hash buckets
    of transaction_id, at most ``rows_per_bucket`` rows each on average, and a
    run reads and rewrites only the buckets its batch touches.
    """
    ledger, start = stored_ledger_state(warehouse)
    batch = load_transactions(listing, records, order=order, start=start,
                              known_files=ledger.select(F.col("file_name").alias("path")), arrays_only=arrays_only)
    tables = stored_tables(warehouse, batch, rows_per_bucket)
    tables[LEDGER_TABLE] = (batch.register.select("import_id", "file_name", F.lit(FEED).alias("feed"),
                                                  "description"), "append")
    tables[REJECTS_TABLE] = (new_rejects(warehouse, batch.rejected.select(
        "path", F.lit(FEED).alias("feed"), "reason")), "append")
    return warehouse.publish(tables)


def stored_current(warehouse) -> DataFrame:
    """The published current transactions table, in table columns."""
    # A table without rows has no files to take its columns from.
    records = warehouse.spark.createDataFrame([], f"path string, pos int, {TRANSACTION_RECORD}")
    columns = T.record_columns(records).select(*T.flat_columns(), F.lit(0).cast("bigint").alias("file_import_id"))
    df = warehouse.read(CURRENT_TABLE, columns.select(*TRANSACTION_COLUMNS, "file_import_id").schema)
    return df.select(*[c for c in df.columns if c not in ("pos", "bucket")])


# Tables whose rows carry the import id that wrote (or archived) them.
IMPORT_STAMPED_TABLES = (
    CURRENT_TABLE, CP_TABLE, HISTORY_TABLE, CP_HISTORY_TABLE,
    "liabilities_credit", "liabilities_credit_apr", "liabilities_credit_history",
    "liabilities_credit_apr_history", "recurring_streams", "recurring_members",
)


def purge_import_id(warehouse, import_id: int) -> int:
    """Delete one import and every row stamped with it, and publish.

    Current rows and children written by the import disappear, as do history
    rows archived under it (the versions it displaced); nothing older is
    restored.  Credit rows and their APR tiers always share an import id, so
    both go together.  The ledger row goes too.
    """
    present = warehouse.tables()
    return warehouse.purge({LEDGER_TABLE: ("import_id", [import_id])} |
                           {name: ("file_import_id", [import_id]) for name in IMPORT_STAMPED_TABLES if name in present})
