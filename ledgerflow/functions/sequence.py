"""Dense sequence numbers in a total order, computed in parallel.

The import ledger numbers accepted files 1, 2, ... in fetch order.  A global
``row_number()`` would pull every row through one task.  Instead the rows are
range-partitioned on the order, numbered within each partition, and shifted by
the row counts of the partitions before them.  The per-partition counts are one
row per partition, so they are small by construction and safe to broadcast.

The range-partitioned frame is checkpointed to the shared checkpoint folder so
that the numbering used for the counts and for the rows is the same even if a
task is re-run after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_sequence(df: DataFrame, order: list[str], name: str,
                  start: int | Column = 1) -> DataFrame:
    """Add column ``name`` numbering the rows start, start+1, ... in ``order``.

    ``order`` must be a total order (unique keys) for the result to be
    deterministic.  ``start`` may be a literal or a column of a one-row frame
    crossed in by the caller, such as the ledger's current maximum plus one.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError("with_sequence needs spark.checkpoint.dir to be set")
    mono = "_seq_mono"
    ranged = (df.repartitionByRange(*order)
                .sortWithinPartitions(*order)
                .withColumn(mono, F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col(mono), _LOCAL_BITS)
    local = F.col(mono).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ranged.groupBy(part.alias("_seq_part")).agg(F.count(F.lit(1)).alias("_seq_n"))
    before = F.sum("_seq_n").over(
        Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_seq_part", F.coalesce(before, F.lit(0)).alias("_seq_before"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.withColumn("_seq_part", part)
                  .join(F.broadcast(offsets), "_seq_part")
                  .withColumn(name, (start_col + F.col("_seq_before") + local).cast("bigint"))
                  .drop("_seq_part", "_seq_before", mono))
