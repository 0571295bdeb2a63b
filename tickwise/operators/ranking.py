"""Global ranks without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Here the
rows are range-partitioned and sorted by Spark, each row's index inside its
partition comes from ``monotonically_increasing_id`` (partition id in the
upper bits, row index in the lower 33), and a tiny per-partition count table
supplies each partition's starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import checkpoint_root


def global_row_number(df: DataFrame, order: list[Column | str], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number over the whole frame in ``order``.

    ``order`` must be a total order (add a unique tie-breaker) for the numbers
    to be deterministic.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()))
    # Both uses below must see the same partitions, so the partitioned rows are written once.
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint()
    local = ranged.withColumn("_idx", F.col("_idx") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: its size is bounded by the partition count.
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast("int")).drop("_pid", "_idx", "_off")
