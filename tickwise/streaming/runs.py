"""Catch-up runs: start a streaming job over a landed log, drain it, return its table.

Useful to rebuild a consumer's state from the earliest offset (a new
dashboard, a replaced state folder) and as the batch face of each stream.
Every run gets its own folder under ``spark.checkpoint.dir`` unless
``root`` is given, in which case a rerun resumes from that checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import checkpoint_root
from tickwise.sources.tables import RECORD_SCHEMA, read_table, read_table_stream
from tickwise.streaming import consumers as C
from tickwise.streaming.signal_job import SignalStreamJob


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    return root or os.path.join(checkpoint_root(spark), f"{name}-{os.urandom(6).hex()}")


def _stream(spark: SparkSession, base: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, base, name, RECORD_SCHEMA, files_per_trigger)


def shards_of(records: DataFrame) -> list[int]:
    """The shards that a landed log holds: as many as its topic has partitions."""
    return [row.log_shard for row in records.select("log_shard").distinct().collect()]


def run_signal_job(spark: SparkSession, base: str, root: str | None = None, size_minutes: int = 5,
                   grace_ms: int = 1_000, flush: bool = True) -> DataFrame:
    """Run the live signal job over the tick log and return every EMA update it published."""
    job = SignalStreamJob(spark, _root(spark, "signal-job", root), size_minutes, grace_ms)
    job.start(_stream(spark, base, "tick_records"), shards_of(read_table(spark, base, "tick_records"))).awaitTermination()
    if flush:
        job.flush()
    return job.published()


def run_latest_ema(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Current EMA state per symbol, upserted micro-batch by micro-batch."""
    q, table = C.start_latest_ema(spark, _stream(spark, base, "ema_records"), _root(spark, "latest-ema", root))
    q.awaitTermination()
    return C.read_latest_ema(table)


def run_symbol_counts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Running record count and share per symbol over the tick stream."""
    q, table = C.start_symbol_counts(spark, _stream(spark, base, "tick_records"), _root(spark, "symbol-counts", root))
    q.awaitTermination()
    return table.read()


def run_symbol_catalog(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Symbols of the EMA stream in first-seen order."""
    q, table = C.start_symbol_catalog(spark, _stream(spark, base, "ema_records"), _root(spark, "symbol-catalog", root))
    q.awaitTermination()
    return table.read()


def run_latency_quantiles(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Approximate calculation-latency quantiles per 5 minutes of update time."""
    q, table = C.start_latency_quantiles(spark, _stream(spark, base, "ema_records"),
                                         _root(spark, "latency-quantiles", root))
    q.awaitTermination()
    return table.read()


def run_latency_logger(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Latency rows the logger appends for the EMA stream."""
    r = _root(spark, "latency-logger", root)
    C.start_latency_logger(spark, _stream(spark, base, "ema_records"), r).awaitTermination()
    return C.read_latency_rows(spark, r)


def run_dashboard_feed(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Dashboard messages of both result streams."""
    r = _root(spark, "dashboard-feed", root)
    for q in C.start_dashboard_feed(spark, _stream(spark, base, "ema_records"),
                                    _stream(spark, base, "advisory_records"), r):
        q.awaitTermination()
    return C.read_feed(spark, r)
