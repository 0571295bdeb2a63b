"""Join sides that are computed once and leave the join's strategy to Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwise.session import scratch_path


def small_side(side: DataFrame) -> DataFrame:
    """Write a join side to the checkpoint folder and read it back.

    It is not computed again for a second use or a retried task, and its files tell Spark its size in bytes:
    up to ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast, beyond that the join shuffles.
    """
    path = scratch_path(side.sparkSession, "join-side")
    side.write.parquet(path)
    return side.sparkSession.read.schema(side.schema).parquet(path)
