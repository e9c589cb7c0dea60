"""A training corpus from raw documents, in five stages.

Junk goes first, then exact copies, then near copies; what is left is mixed to
the target weights and packed into sequences.  Each stage reads what the one
before it has written, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import exact_dedup, mixing, packing, quality, simhash
from ledgerflow.llm.session import prepare
from ledgerflow.session import new_scratch_dir


#: Share of the tokens of each domain in the mix.  Junk has been dropped by then.
WEIGHTS = {"clean": 0.99, "toxic": 0.01}


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality machine rejects."""
    prepare(spark)
    return quality.good(docs, quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    prepare(spark)
    return exact_dedup.rows_at(docs, exact_dedup.exact_copies(docs).where("kept"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near copies."""
    prepare(spark)
    placed = exact_dedup.located(docs.select("doc_id", "text"))
    classes = simhash.near_copies(placed, carry=["_file", "_row"])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_file").alias("file"), F.col("_row").alias("row")))
    return exact_dedup.rows_at(docs, classes.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
                               .agg(first.alias("first")).select("first.file", "first.row"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Uses each document as often as the target weights of the domains ask for."""
    prepare(spark)
    # The domains are learned from all labelled documents, dropped copies included.
    return mixing.mixed(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), WEIGHTS,
                        labelled_documents=spark.read.parquet(f"{sf_dir}/documents.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of all documents into sequences."""
    prepare(spark)
    return packing.packed_sequences(docs)


STAGES = [
    ("keep good texts", keep_good_texts),
    ("keep one exact copy", keep_one_exact_copy),
    ("keep one near copy", keep_one_near_copy),
    ("mix to weights", mix_to_weights),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    prepare(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch = new_scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    return docs
