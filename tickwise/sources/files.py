"""Readers for raw files that the jobs otherwise take as landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources.latency_logs import speed_of
from tickwise.sources.text_files import land_text_files



def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed series file (Key, Value, Timestamp[, ShortEMA, LongEMA]) as price points.

    Returns (point_id, series_key, ts_ms, value) with ``point_id`` the line
    number, so file order breaks timestamp ties exactly as the breakout
    analysis expects.  Timestamps are epoch milliseconds.
    """
    lines = land_text_files(spark, path).filter((F.col("line_no") > 1) & (F.col("line") != ""))
    parts = F.split(F.col("line"), ",", -1)
    return lines.select(F.col("line_no").alias("point_id"), F.get(parts, 0).alias("series_key"),
                        F.get(parts, 2).try_cast("bigint").alias("ts_ms"),
                        F.get(parts, 1).try_cast("double").alias("value"))


def read_latency_logs(spark: SparkSession, folder: str, start: int = 100, end: int = 800,
                      step: int = 100) -> DataFrame:
    """Latency log files ``latency_<speed>.log`` in ``folder`` for speeds start..end (inclusive) by step.

    One scan over the folder; absent speeds simply have no lines.  Returns
    (file_name, line_no, line) as the latency jobs take it.
    """
    speeds = list(range(start, end + 1, step))
    lines = land_text_files(spark, os.path.join(folder, "latency_*.log"), root=folder)
    return lines.filter(speed_of(F.col("file_name")).isin(speeds))
