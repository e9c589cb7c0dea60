"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import new_scratch_dir


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    ``component`` is the smallest node of the component.  Each round joins every
    node's neighbours to the smallest one around it, first the larger and then
    the smaller neighbours, until the links are stars around the smallest
    nodes.  That takes a number of rounds that grows with the logarithm of the
    graph.  Each round is written to the shared folder, so a lost executor does
    not repeat earlier rounds.  Nodes without a link to another node, and links
    with a null end, are left out.
    """
    spark = links.sparkSession
    scratch = new_scratch_dir(spark, "components")

    def kept(frame: DataFrame, step: str) -> DataFrame:
        frame.write.parquet(f"{scratch}/{step}")
        return spark.read.parquet(f"{scratch}/{step}")

    def digest(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct(), "0")
    state, number = digest(now), 0
    while state[0]:
        number += 1
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(smallest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        now = kept(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .unionAll(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), str(number))
        before, state = state, digest(now)
        if before == state:
            break
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
