"""A folder of Parquet tables published together.

Parquet has no multi-table transactions, so a load writes every changed table
into run-numbered folders first and then appends one manifest file naming the
run and its tables.  Readers see only runs named by the manifest, so a load
that fails half-way leaves nothing visible.  A run writes a table in one of
three ways:

* ``replace``: the whole table; readers take this run as the new base;
* ``append``: new rows only (history, ledger, balances); readers take every
  published run since the table was last written whole;
* ``buckets``: only some hash buckets of a table kept in a ``bucket`` column
  (current tables, bucketed by a hash of their key); readers take, for each
  bucket, the latest run that wrote it.  A small batch then rewrites only the
  buckets it touches instead of the whole current table.

Rows are deleted by value (``purge``): the manifest notes the column and its
purged values, and readers leave out the rows that earlier runs wrote with them.
A purge thus writes one small row per table.  The rows leave the files when their
table or bucket is next written.

Partition pruning on the ``run`` and ``bucket`` folders keeps readers to the
files they need.  One writer at a time is assumed.  A ``Warehouse`` reads the
manifest once and then knows the runs it publishes itself; open another one, or
call ``refresh``, to see what others have published since.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "_manifest"
MANIFEST_SCHEMA = ("table string, mode string, buckets array<int>, bucket_count int, "
                   "purge_column string, purged array<string>")
PURGE = "purge"
MODES = ("replace", "append", "buckets")
#: Tables of a run that are written at the same time.
WRITERS = 4


def bucket_of(key: Column | str, buckets: int) -> Column:
    """The hash bucket (0 .. buckets-1) of a key column."""
    col = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


class Warehouse:
    """Tables under ``root``, each in ``<root>/<table>/run=<n>/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: list[Row] | None = None

    def refresh(self) -> None:
        """Forget the manifest, so that the next use reads it again."""
        self._entries = None

    def _manifest(self) -> list[Row]:
        """What each run wrote, in run order: one row per run and table."""
        if self._entries is None:
            self._entries = self._stored_manifest()
        return self._entries

    def _stored_manifest(self) -> list[Row]:
        try:
            rows = (self.spark.read.schema(f"{MANIFEST_SCHEMA}, run int")
                    .parquet(f"{self.root}/{MANIFEST}").collect())
        except Exception as err:  # no manifest yet: an empty warehouse
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        return sorted(rows, key=lambda r: (r["run"], r["table"]))

    def tables(self) -> set[str]:
        """Names of the published tables."""
        return {r["table"] for r in self._manifest()}

    def bucket_count(self, table: str) -> int:
        """How many buckets the keys of ``table`` are dealt into (0 if it has none)."""
        counts = [r["bucket_count"] for r in self._manifest() if r["table"] == table and r["bucket_count"]]
        return counts[-1] if counts else 0

    def last_run(self) -> int:
        return max((r["run"] for r in self._manifest()), default=0)

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """The published content of ``table`` (empty with ``schema`` if none)."""
        entries = [(r["run"], r["mode"], r["buckets"]) for r in self._manifest()
                   if r["table"] == table and r["mode"] != PURGE]
        if not entries:
            return self._empty(schema)
        base = max((i for i, (_, m, _) in enumerate(entries) if m == "replace"), default=None)
        latest: dict[int, int] = {}
        appended: list[int] = []
        for run, mode, buckets in entries[(base or 0):]:
            if mode == "append":
                appended.append(run)
            elif mode == "buckets":
                latest.update({b: run for b in buckets})
        run_column, bucket = F.col("run"), F.col("bucket")
        parts: list[Column] = []
        if base is not None:
            base_run = entries[base][0]
            keep = run_column == base_run
            parts.append(keep & ~bucket.isin(list(latest)) if latest else keep)
        for r in sorted(set(latest.values())):
            parts.append((run_column == r) & bucket.isin([b for b, w in latest.items() if w == r]))
        if appended:
            parts.append(run_column.isin(appended))
        cond = parts[0]
        for p in parts[1:]:
            cond = cond | p
        try:
            stored = self.spark.read.parquet(f"{self.root}/{table}")
        except Exception as err:  # every run wrote zero rows: nothing to infer a schema from
            if "UNABLE_TO_INFER_SCHEMA" in str(err):
                return self._empty(schema)
            raise
        for r in self._manifest():
            if r["table"] == table and r["mode"] == PURGE and r["run"] > entries[base or 0][0]:
                kind = stored.schema[r["purge_column"]].dataType
                gone = F.col(r["purge_column"]).isin([F.lit(v).cast(kind) for v in r["purged"]])
                cond = cond & ~((run_column < r["run"]) & F.coalesce(gone, F.lit(False)))
        return stored.where(cond).drop("run")

    def _empty(self, schema: StructType | str) -> DataFrame:
        # The filter tells Spark that there are no rows, so joins with them shuffle nothing.
        return self.spark.createDataFrame([], schema).where(F.lit(False))

    def _taken(self, folder: str) -> bool:
        try:
            self.spark.read.schema("run int").parquet(folder)  # with a schema, no file is opened
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return False
            return True  # the folder exists, even if it holds no readable files
        return True

    def _free_run(self, run: int, names: list[str]) -> int:
        """The first run number from ``run`` on that no target folder uses.

        A run that stopped after writing data but before its manifest entry
        leaves folders nobody reads; they are skipped, never removed."""
        while any(self._taken(f"{self.root}/{name}/run={run}") for name in names):
            run += 1
        return run

    def publish(self, tables: dict[str, tuple]) -> int:
        """Write each ``name: (frame, mode)`` or ``name: (frame, "buckets",
        [bucket, ...])`` under a new run, then publish them together.  A fourth
        item names the number of buckets that the keys are dealt into, which
        stays with the table until another is given."""
        run = self._next_run(tables)

        def write(item: tuple[str, tuple]) -> tuple:
            name, spec = item
            df, mode, written, bucket_count = (*spec, None, None)[:4]
            if mode not in MODES:
                raise ValueError(f"unknown mode {mode}")
            buckets = sorted(int(b) for b in written) if mode == "buckets" else None
            writer = df.write.mode("errorifexists")
            if "bucket" in df.columns:
                # Every task writes its own file into a bucket. One file per bucket would
                # take another shuffle of whole rows, and a sort of the bucket in one task.
                writer = writer.partitionBy("bucket")
            writer.parquet(f"{self.root}/{name}/run={run}")
            return name, mode, buckets, bucket_count, None, None

        with ThreadPoolExecutor(WRITERS) as pool:
            entries = list(pool.map(write, tables.items()))
        return self._record(run, entries)

    def purge(self, rows: dict[str, tuple[str, list]]) -> int:
        """Delete the rows of each ``name: (column, [value, ...])`` together.

        Only rows published so far are deleted, so a value may be used again."""
        run = self._next_run(rows)
        return self._record(run, [(name, PURGE, None, None, column, [str(v) for v in values])
                                  for name, (column, values) in rows.items()])

    def _next_run(self, tables: Iterable[str]) -> int:
        if self._taken(f"{self.root}/{MANIFEST}/run={self.last_run() + 1}"):
            self.refresh()  # another warehouse object has published since
        return self._free_run(self.last_run() + 1, [*tables, MANIFEST])

    def _record(self, run: int, entries: list[tuple]) -> int:
        """Make a run visible."""
        (self.spark.createDataFrame(entries, MANIFEST_SCHEMA)
         .coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/{MANIFEST}/run={run}"))
        fields = Row(*StructType.fromDDL(MANIFEST_SCHEMA).names, "run")
        self._entries = self._manifest() + [fields(*entry, run) for entry in sorted(entries, key=lambda e: e[0])]
        return run
