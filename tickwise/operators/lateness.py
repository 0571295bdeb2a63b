"""Stream time and late ticks, computed exactly in batch.

Stream time of a record is the greatest record time seen so far in its log
partition (shard), in offset order.  A running max over a whole shard would
put one shard into one task, so the scan is split into fixed offset blocks:
a running max inside each block, a tiny prefix max over block maxima, and a
join that brings each block's prefix back.  The big side stays partitioned by
(shard, block) from the window, so the join adds no second shuffle of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def with_stream_time(records: DataFrame, time_col: str = "record_ms",
                     block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``stream_time_ms``: running max of ``time_col`` per shard in offset order."""
    blocked = records.withColumn("_blk", F.floor(F.col("log_offset") / F.lit(block_size)))
    inside = Window.partitionBy("log_shard", "_blk").orderBy("log_offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = blocked.withColumn("_local_max", F.max(time_col).over(inside))
    block_max = local.groupBy("log_shard", "_blk").agg(F.max("_local_max").alias("_bmax"))
    before = Window.partitionBy("log_shard").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("log_shard", "_blk", F.max("_bmax").over(before).alias("_prior_max"))
    joined = local.join(prefix, ["log_shard", "_blk"], "left")
    return joined.withColumn("stream_time_ms", F.greatest("_local_max", "_prior_max")).drop(
        "_blk", "_local_max", "_prior_max")


def flag_late(ticks: DataFrame, size_ms: int, grace_ms: int, time_col: str = "record_ms",
              block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``window_end_ms``, ``stream_time_ms`` and ``late``.

    A tick is late when its window's end plus grace is at or before the
    stream time of its shard at its arrival.
    """
    timed = with_stream_time(ticks, time_col, block_size)
    end = F.col(time_col) - F.pmod(F.col(time_col), F.lit(size_ms)) + F.lit(size_ms)
    return (timed.withColumn("window_end_ms", end)
            .withColumn("late", F.col("window_end_ms") + F.lit(grace_ms) <= F.col("stream_time_ms")))
