"""Reports over loaded transactions.

All reports start from the planned transaction load, so they read the landed
tables and grow with them.  Aggregations group with map-side partial
aggregates, which keeps a pooled account holding a large share of the rows
from landing in one task unreduced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import iso_date_text, iso_datetime_text
from ledgerflow.plans import transactions as TX
from ledgerflow.schemas import TRANSACTION_COLUMNS
from ledgerflow.session import new_scratch_dir, use_job_settings
from ledgerflow.store import Warehouse
from ledgerflow.tables import read_table


def _current_with_bank(load: TX.TransactionLoad) -> DataFrame:
    cur = load.versions.where(F.col("next_import_id").isNull())
    banks = load.ledger.select("import_id", "bank_name")
    return cur.join(banks, "import_id")


def transaction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable transaction file: its record count (repeated ids included)
    and its number of distinct accounts, a null account counting once."""
    use_job_settings(spark)
    files = TX.transaction_files(read_table(spark, tables_dir, "feed_files")).where("readable")
    recs = TX.delivered_records(files, read_table(spark, tables_dir, "txn_records"))
    counts = (recs.dropDuplicates(["path", "pos"]).groupBy("path")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count_distinct(F.struct("account_id")).alias("accounts")))
    per_file = (files.select("path").join(counts, "path", "left")
                .na.fill(0, ["records", "accounts"]))
    return per_file.select("path", F.expr(
        "stack(2, 'Number of Transactions', records, 'Number of Accounts', accounts) as (Metric, Count)"))


def transaction_summary_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current transactions and distinct accounts per bank of the winning file."""
    cur = _current_with_bank(TX.load_from_tables(spark, tables_dir))
    return cur.groupBy("bank_name").agg(F.count(F.lit(1)).alias("transactions"),
                                        F.count_distinct("account_id").alias("accounts"))


def account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: transactions, pending ones, exact amount total, date span."""
    cur = TX.load_from_tables(spark, tables_dir).current
    return cur.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("pending"), F.lit(1))).alias("pending_transactions"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def date_window(current: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Current transactions dated within ``days`` before ``as_of``, inclusive."""
    end = F.lit(as_of)
    return (current.where(F.col("date").between(F.date_sub(end, days), end))
            .select("transaction_id", "account_id", "date", "amount"))


def date_window_filter(spark: SparkSession, tables_dir: str,
                       as_of: dt.date = dt.date(2025, 12, 31), days: int = 1825) -> DataFrame:
    """Current transactions within the lookback window ending at ``as_of``."""
    return date_window(TX.load_from_tables(spark, tables_dir).current, as_of, days)


def table_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` current transactions by id (binary string order)."""
    cur = TX.load_from_tables(spark, tables_dir).current
    return cur.select("transaction_id", "account_id", "amount", "date").orderBy("transaction_id").limit(n)


def iso_dates_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates and datetimes of current transactions as ISO text for landing."""
    cur = TX.load_from_tables(spark, tables_dir).current
    return cur.select("transaction_id",
                      iso_date_text("date").alias("date_text"),
                      iso_date_text("authorized_date").alias("authorized_date_text"),
                      iso_datetime_text("datetime").alias("datetime_text"),
                      iso_datetime_text("authorized_datetime").alias("authorized_datetime_text"))


def as_of_import(load: TX.TransactionLoad, k: int | None = None) -> DataFrame:
    """The current table as it stood after import ``k`` (default: half the
    accepted files, rounded down, at least 1)."""
    if k is None:
        k = max(1, load.ledger.count() // 2)
    versions = load.versions.where(F.col("import_id") <= F.lit(k))
    latest = versions.groupBy("transaction_id").agg(
        F.max_by(F.struct("account_id", "amount", "pending", "import_id"),
                 F.struct("import_id", "pos")).alias("_v"))
    return latest.select("transaction_id", F.col("_v")["account_id"].alias("account_id"),
                         F.col("_v")["amount"].alias("amount"), F.col("_v")["pending"].alias("pending"),
                         F.col("_v")["import_id"].alias("file_import_id"))


def transactions_as_of_import(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Reconstruction of the current table after a given import."""
    return as_of_import(TX.load_from_tables(spark, tables_dir), k)


def _with_previous(load: TX.TransactionLoad, cols: list[str]) -> DataFrame:
    w = Window.partitionBy("transaction_id").orderBy("import_id", "pos")
    return load.versions.withColumn("_prev", F.lag(F.struct(*cols)).over(w))


def transaction_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: delivered versions, first and current import, and
    whether amount or pending ever changed between consecutive versions."""
    v = _with_previous(TX.load_from_tables(spark, tables_dir), ["amount", "pending"])
    differs = (F.col("_prev").isNotNull()
               & ~(F.col("amount").eqNullSafe(F.col("_prev")["amount"])
                   & F.col("pending").eqNullSafe(F.col("_prev")["pending"])))
    return v.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("import_id").alias("first_import_id"),
        F.max_by("import_id", F.struct("import_id", "pos")).alias("current_import_id"),
        F.max(differs).alias("changed"))


def delivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted file: records that are new, unchanged or changed with
    respect to the previous delivery of the same transaction."""
    load = TX.load_from_tables(spark, tables_dir)
    v = _with_previous(load, list(TRANSACTION_COLUMNS))
    same = F.col("_prev").eqNullSafe(F.struct(*TRANSACTION_COLUMNS))
    kind = F.when(F.col("_prev").isNull(), "new").when(same, "unchanged").otherwise("changed")
    counts = (v.withColumn("_kind", kind).groupBy("import_id")
              .agg(*[F.count(F.when(F.col("_kind") == k, 1)).alias(f"{k}_records")
                     for k in ("new", "unchanged", "changed")]))
    return (load.ledger.select("path", "import_id").join(counts, "import_id", "left")
            .na.fill(0, ["new_records", "unchanged_records", "changed_records"])
            .select("path", "import_id", "new_records", "unchanged_records", "changed_records"))


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``(id, parent)`` pointers to a root by pointer doubling.

    Ids without a parent are roots and stay out of the rounds.  Each round joins
    the others with themselves, doubling the distance jumped, so a chain of
    length d resolves in about log2(d) rounds.  Rounds stop when one resolves
    nothing new; ids left then lie on or lead into a cycle and get a null root.
    Each round is checkpointed so the plan does not grow with their number.
    """
    roots = edges.where("parent IS NULL").select("id", F.col("id").alias("root_id"), F.lit(0).alias("hops"))
    state = (edges.where("parent IS NOT NULL")
             .select("id", F.col("parent").alias("anc"), F.lit(1).alias("hops")).checkpoint())
    resolved, before = 0, -1
    while resolved != before:
        look = state.select(F.col("id").alias("anc"), F.col("anc").alias("next"), F.col("hops").alias("more"))
        step = (state.join(look, "anc", "left")
                .select("id", F.coalesce("next", "anc").alias("anc"),
                        (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
                        F.col("next").isNull().alias("done")).checkpoint())
        before, resolved = resolved, step.where("done").count()
        state = step.drop("done")
    return roots.unionAll(step.select("id", F.when(F.col("done"), F.col("anc")),
                                      F.when(F.col("done"), F.col("hops")).cast("int")))


def pending_chain_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current transaction with the root of its pending-to-posted chain."""
    cur = TX.load_from_tables(spark, tables_dir).current.select("transaction_id",
                                                                "pending_transaction_id")
    ids = cur.select(F.col("transaction_id").alias("pending_transaction_id"), F.lit(True).alias("_known"))
    edges = (cur.join(ids, "pending_transaction_id", "left")
             .select(F.col("transaction_id").alias("id"),
                     F.when(F.col("_known"), F.col("pending_transaction_id")).alias("parent")))
    out = resolve_chains(edges)
    return out.select(F.col("id").alias("transaction_id"), "root_id", "hops")


def approx_distinct_accounts_by_bank(spark: SparkSession, tables_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per bank over all accepted records
    (HyperLogLog++, relative error about ``rsd``)."""
    load = TX.load_from_tables(spark, tables_dir)
    recs = load.records.join(load.ledger.select("path", "bank_name"), "path")
    return recs.groupBy("bank_name").agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts_estimate"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str,
                            accuracy: int = 10000) -> DataFrame:
    """Estimated 50th, 90th and 99th amount percentiles per spending category
    (rank error at most 1/``accuracy`` of the group size)."""
    cur = TX.load_from_tables(spark, tables_dir).current
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = cur.groupBy("personal_finance_category_primary").agg(q.alias("_q"))
    return agg.select("personal_finance_category_primary",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


# Reports that run the stored load -------------------------------------------------

def table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load into a fresh warehouse and read the current table back, typed."""
    use_job_settings(spark)
    wh = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    TX.run_load(wh, read_table(spark, tables_dir, "feed_files"),
                read_table(spark, tables_dir, "txn_records"))
    return TX.stored_current(wh)


def purge_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, then purge the accepted file with the most records (ties to the
    larger import id); the current transactions that remain."""
    use_job_settings(spark)
    wh = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    listing = read_table(spark, tables_dir, "feed_files")
    records = read_table(spark, tables_dir, "txn_records")
    TX.run_load(wh, listing, records)
    ledger = wh.read(TX.LEDGER_TABLE, TX.LEDGER_SCHEMA)
    sizes = (TX.delivered_records(TX.transaction_files(listing), records)
             .select("path", "pos").distinct().groupBy("path").agg(F.count(F.lit(1)).alias("n")))
    pick = (ledger.join(sizes.withColumnRenamed("path", "file_name"), "file_name", "left")
            .na.fill(0, ["n"])
            .agg(F.max_by("import_id", F.struct("n", "import_id")).alias("victim")).first())
    if pick["victim"] is not None:
        TX.purge_import_id(wh, int(pick["victim"]))
    cur = wh.read(TX.CURRENT_TABLE, "transaction_id string")
    return cur.select("transaction_id", "account_id", "amount", "file_import_id")


RELOAD_KEYS = {
    TX.CURRENT_TABLE: ["transaction_id"],
    TX.HISTORY_TABLE: ["transaction_id", "written_import_id", "written_pos"],
    TX.CP_TABLE: ["transaction_id", "cp_pos"],
    TX.LEDGER_TABLE: ["import_id"],
}


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """``(key_value, change)`` of the rows found more often in one of two states of a
    table, 'added' or 'removed'.  Rows are compared in all columns, by a digest of
    their values, so that only keys and digests are shuffled."""
    columns = sorted(before.columns)
    values = F.to_json(F.struct(*columns), {"ignoreNullFields": "false",
                                            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    key = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    old, new = (state.select(key.alias("key_value"), F.unhex(F.md5(values)).alias("_digest"), F.lit(n).alias("_n"))
                for state, n in ((before, -1), (after, 1)))
    return (old.unionAll(new).groupBy("key_value", "_digest").agg(F.sum("_n").alias("_n")).where("_n <> 0")
            .select("key_value", F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change")))


def transactions_reload_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that differ after offering every loaded file again (none, since
    registered files are skipped by name)."""
    use_job_settings(spark)
    wh = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    listing = read_table(spark, tables_dir, "feed_files")
    records = read_table(spark, tables_dir, "txn_records")
    TX.run_load(wh, listing, records)
    before_run = wh.last_run()
    # Published files are never rewritten, so this state stays readable after the next run.
    before = {t: wh.read(t, "transaction_id string") for t in RELOAD_KEYS}
    TX.run_load(wh, listing, records)
    if before_run >= wh.last_run():
        raise RuntimeError("the second run published nothing to compare")
    out = None
    for t, keys in RELOAD_KEYS.items():
        part = changed_rows(before[t], wh.read(t, "transaction_id string"), keys).select(F.lit(t).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def monthly_spending(current: DataFrame) -> DataFrame:
    """Money out per account, calendar month and spending category: the sum
    and count of positive amounts (positive is money out), exact decimals."""
    out = current.where(F.col("amount") > 0)
    return (out.groupBy("account_id", F.date_trunc("month", "date").cast("date").alias("month"),
                        F.col("personal_finance_category_primary").alias("category"))
            .agg(F.sum("amount").cast("decimal(20,2)").alias("spent"),
                 F.count(F.lit(1)).alias("payments")))


def monthly_spending_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly money out per account and spending category of current transactions."""
    return monthly_spending(TX.load_from_tables(spark, tables_dir).current)
