"""Exact copies of documents, found by a stream that remembers every text.

Each arriving document is reduced to the SHA-256 digest of its text, in which
runs of white space count as one space.  A stream keyed by the digest keeps, for
as long as its folder exists, the number of documents seen, the one with the
smallest ``doc_id``, and where that document's text lies (its file and row).  The
state is held on disk (RocksDB) and checkpointed to the shared folder, so it
survives lost executors and later arrivals continue from it.

A digest seen more than once is a hit.  The texts of all hits are then read from
where they lie and compared in full; texts that differ in spite of an equal
digest are told apart again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.session import prepare
from ledgerflow.session import new_scratch_dir

ARRIVAL = "doc_id bigint, digest string, file string, row bigint"
#: State on disk, without reserving megabytes for each of many small state files.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def located(documents: DataFrame) -> DataFrame:
    """The documents with the file and row each was read from."""
    source = documents.metadataColumn("_metadata")
    return documents.withColumns({"_file": source["file_path"], "_row": source["row_index"]})


def rows_at(documents: DataFrame, places: DataFrame) -> DataFrame:
    """The documents, with all their columns, that lie at the places ``(file, row)``."""
    at = places.select(F.col("file").alias("_file"), F.col("row").alias("_row"))
    return located(documents).join(at, ["_file", "_row"], "left_semi").select(*documents.columns)


def remember(spark: SparkSession, folder: str, digest_bits: int = 256,
             files_per_trigger: int | None = None) -> DataFrame:
    """Runs the stream over what has arrived in ``folder`` since the last call and
    returns ``(key, first, n)`` of every digest, or start of one, seen so far."""
    reader = spark.readStream.schema(ARRIVAL)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    seen = (reader.parquet(f"{folder}/arrivals").groupBy(F.substring("digest", 1, digest_bits // 4).alias("key"))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "file", "row")).alias("first"),
                 F.count(F.lit(1)).alias("n")))

    def publish(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/known/batch={number}")

    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        (seen.writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    # A key is published again whenever its count has grown.
    latest = (spark.read.schema("key string, first struct<unnamed boolean, doc_id bigint, file string, row bigint>, "
                                "n bigint, batch int").parquet(f"{folder}/known")
              .groupBy("key").agg(F.max_by("first", "n").alias("first"), F.max("n").alias("n")))
    # Spark splits the rows of a very common text in a later join only if no aggregate feeds that join.
    state = new_scratch_dir(spark, "known")
    latest.write.parquet(state)
    return spark.read.schema(latest.schema).parquet(state)


def exact_copies(documents: DataFrame, folder: str | None = None, digest_bits: int = 256,
                 files_per_trigger: int | None = None) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256`` and
    where it lies, ``file`` and ``row``.

    ``documents`` must be read from Parquet files.  Of equal texts the row with the
    smallest ``doc_id`` is kept; rows without one come last, and of rows with the
    same one the first in its file is kept.  Null, empty and (apart from the one
    space they become) blank texts are texts like any other.  ``folder`` keeps the
    state; give the same one again to go on from earlier arrivals, whose rows are
    returned too and whose files must still be there.
    ``digest_bits`` shortens the digest that the state is keyed by.
    """
    spark = documents.sparkSession
    continued, folder = folder is not None, folder or new_scratch_dir(spark, "seen")
    at = located(documents)
    sha = F.sha2(normalised(F.col("text")), 256)
    (at.select(F.col("doc_id").cast("bigint").alias("doc_id"), sha.alias("digest"),
               F.col("_file").alias("file"), F.col("_row").alias("row"))
     .write.mode("append").parquet(f"{folder}/arrivals"))
    arrived = spark.read.schema(ARRIVAL).parquet(f"{folder}/arrivals")
    key = F.substring("digest", 1, digest_bits // 4)
    known = remember(spark, folder, digest_bits, files_per_trigger)

    members = (arrived.withColumn("key", key).join(known, "key")
               .select("doc_id", "digest", "file", "row", "key", "first", "n"))
    hits = members.where("n > 1").select("key", F.col("file").alias("_file"), F.col("row").alias("_row"))
    stored = at.select("_file", "_row", "text")
    if continued:
        # Texts that arrived earlier are read again from the files they were in.
        files = hits.select("_file").distinct().join(at.select("_file").distinct(), "_file", "left_anti").collect()
        if files:
            earlier = spark.read.schema("text string").parquet(*[r[0] for r in files])
            stored = stored.unionByName(located(earlier).select("_file", "_row", "text"))
    texts = stored.select("_file", "_row", normalised(F.col("text")).alias("text")).join(hits, ["_file", "_row"])
    # All texts of a key are equal if the least and the greatest are; both are found before the shuffle.
    differing = (texts.groupBy("key").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                 .where("low <> high").select("key"))
    clashes = new_scratch_dir(spark, "clashes")
    differing.write.parquet(clashes)
    found = members.select("doc_id", "digest", "file", "row", "first", "n")
    if not spark.read.schema("key string").parquet(clashes).isEmpty():
        apart = texts.join(spark.read.parquet(clashes), "key")
        names = arrived.select("doc_id", F.col("file").alias("_file"), F.col("row").alias("_row"))
        groups = (apart.join(names, ["_file", "_row"]).groupBy("text")
                  .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                                      F.col("_file").alias("file"), F.col("_row").alias("row"))).alias("own_first"),
                       F.count(F.lit(1)).alias("own_n")))
        own = apart.join(groups, "text").select(
            F.col("_file").alias("file"), F.col("_row").alias("row"), "own_first", "own_n")
        found = (found.join(own, ["file", "row"], "left")
                 .withColumn("first", F.coalesce("own_first", "first")).withColumn("n", F.coalesce("own_n", "n")))
    return found.select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
        ((F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))).alias("kept"),
        F.col("digest").alias("text_sha256"), "file", "row")


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    prepare(spark)
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("file", "row")
