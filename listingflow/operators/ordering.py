"""Distributed row numbering in a total order.

``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned by the sort key, sorted within
each partition, numbered locally, and shifted by the sizes of the earlier
partitions (one small per-partition count table).

The range bounds come from a sample whose rows depend on the order in which
shuffled input arrives, so the partitioned and numbered rows are checkpointed
(to the shared checkpoint folder) before they are counted: the counts and the
rows they shift are then the same rows, whether or not the planner reuses the
exchange and whether or not a task is re-run after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.plans.storage import require_checkpoint_dir

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (which must be a total order on the rows)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    require_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is taken over a tiny table.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), LOCAL_BITS)
    return (ranged.join(F.broadcast(offsets), "_pid", "inner")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("long"))
            .drop("_pid", "_mid", "_offset"))
