"""The live signal job on Structured Streaming.

Two keyed operators hold all state under the stream's own checkpoint: a clock
per log shard, which drops late ticks, and the open windows and EMAs per
symbol (:mod:`tickwise.streaming.keyed_state`).  Every expected shard has its
own watermark and the stream follows the slowest, so a window closes once,
when each of those shards has passed its end plus grace.

The results of a micro-batch go to a fresh attempt folder each
(:class:`BatchStore`); of a batch that is executed again, readers take the
newest committed attempt.  When the input is known complete,
:meth:`SignalStreamJob.flush` closes the windows that are still open.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.parse import epoch_ms
from tickwise.operators.bars import MINUTE_MS
from tickwise.operators.decode import valid_ticks
from tickwise.operators.ema import SIGNAL_COLUMNS, ema_signals
from tickwise.operators.signals import advisory
from tickwise.plans.ema_log import ema_wire
from tickwise.streaming.batches import BatchStore
from tickwise.streaming.keyed_state import BEST_SCHEMA, CLOSE_SCHEMA, ShardClock, SymbolSignals

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SignalStreamJob:
    """Configurable live job: tick stream in, EMA updates and advisories out."""

    def __init__(self, spark: SparkSession, root: str, size_minutes: int = 5, grace_ms: int = 1_000,
                 ema_stream: str = "ema", advisory_stream: str = "advisory"):
        self.spark = spark
        self.root = root
        self.size_ms = size_minutes * MINUTE_MS
        self.grace_ms = grace_ms
        self.ema_stream, self.advisory_stream = ema_stream, advisory_stream
        self.wire_stream = f"{ema_stream}_wire"
        self.store = BatchStore(spark, os.path.join(root, "batches"))
        self.flushed = BatchStore(spark, os.path.join(root, "flushed"))
        self.checkpoint = os.path.join(root, "checkpoint")

    def signals(self, records: DataFrame, shards: Iterable[int], seeds: DataFrame | None = None) -> DataFrame:
        """Closed windows with their EMAs, as a stream.

        Windows wait for every shard in ``shards``; records of other shards count, but nothing waits for them.
        A shard that has shown nothing yet stands at the start of 1970, so record times must lie after it.
        ``seeds`` (symbol, ema_short, ema_long) gives the EMAs to go on from when the stream first starts.
        """
        shards = sorted(set(shards))
        delay = f"{self.size_ms + self.grace_ms} milliseconds"

        def ticks(own):  # shards are told apart first, so that each record is decoded in one branch only
            return valid_ticks(records.where(own)).withColumn("record_ms", epoch_ms(F.col("record_ts")))

        clocked = [ticks(F.col("log_shard") == k).withWatermark("record_ts", delay) for k in shards]
        every = reduce(DataFrame.union, [*clocked, ticks(~F.col("log_shard").isin(shards))])
        best = every.select("log_shard", "log_offset", "record_ts", "record_ms", "symbol", "price", "trade_time_ms").groupBy(
            "log_shard").transformWithStateInPandas(
                ShardClock(self.size_ms, self.grace_ms), BEST_SCHEMA, "Append", "EventTime",
                eventTimeColumnName="record_ts")
        closed = best.groupBy("symbol").transformWithState(
            SymbolSignals(self.size_ms), CLOSE_SCHEMA, "Append", "EventTime",
            initialState=None if seeds is None else seeds.groupBy("symbol"))
        return closed.select(*(F.coalesce(name, F.lit(float("nan"))).alias(name) if kind == "double" else name
                               for name, kind in closed.dtypes))

    def _publish(self, closed: DataFrame, batch_id: int, store: BatchStore | None = None) -> None:
        store = store or self.store
        attempt = store.new_attempt()
        signals = closed.withColumn("advisory", advisory()).persist()
        store.write(signals.select(*SIGNAL_COLUMNS), self.ema_stream, batch_id, attempt)
        store.write(signals.filter(F.col("advisory").isNotNull())
                    .select(F.col("symbol").alias("key"), F.col("advisory").alias("value"), "window_end_ms"),
                    self.advisory_stream, batch_id, attempt)
        store.write(ema_wire(signals), self.wire_stream, batch_id, attempt)
        store.commit(batch_id, attempt)
        signals.unpersist()

    def start(self, ticks: DataFrame, shards: Iterable[int], seeds: DataFrame | None = None,
              available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Start the job, or go on from its checkpoint, on a streaming DataFrame of tick records.

        For ``shards`` and ``seeds`` see :meth:`signals`.
        """
        writer = self.signals(ticks, shards, seeds).writeStream.foreachBatch(self._publish).option(
            "checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now or not processing_time else writer.trigger(
            processingTime=processing_time)
        before = self.spark.conf.get(_PROVIDER)
        self.spark.conf.set(_PROVIDER, _ROCKSDB)  # a starting query takes the session's settings with it
        try:
            return writer.start()
        finally:
            self.spark.conf.set(_PROVIDER, before)

    def flush(self) -> None:
        """Close every open window for now: the input is complete (end of session).

        The stream's state is only read.  If more input comes after all, the job goes on from it, and what it
        publishes then takes the place of the flushed windows.
        """
        latest = self.store.latest()
        if latest is None:
            return
        state = self.spark.read.format("statestore").option("operatorId", 0).option("stateVarName", "signals").load(
            self.checkpoint).select("key.symbol", "value.*")
        windows = state.select("symbol", F.explode("open").alias("w")).select(
            "symbol", "w.window_start_ms", (F.col("w.window_start_ms") + self.size_ms).alias("window_end_ms"),
            F.col("w.price").alias("close_price"), "w.last_record_ms")
        signals = ema_signals(windows, seeds=state.select("symbol", "ema_short", "ema_long")).drop("advisory")
        self._publish(signals.join(windows.select("symbol", "window_start_ms", "last_record_ms"),
                                   ["symbol", "window_start_ms"]), latest[0], self.flushed)

    def _published(self, table: str) -> DataFrame:
        """Committed batches and the last flush, unless a batch came after it."""
        latest, flushed = self.store.latest(), self.flushed.latest()
        parts = [] if latest is None else [self.store.read_all(table)]
        if flushed and flushed[0] == (-1 if latest is None else latest[0]):
            parts.append(self.spark.read.parquet(self.flushed.folder(table, *flushed)))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def published(self) -> DataFrame:
        """Every EMA update the job has published, across batches and restarts."""
        return self._published(self.ema_stream).select(*SIGNAL_COLUMNS)

    def published_advisories(self) -> DataFrame:
        return self._published(self.advisory_stream)

    def published_wire(self) -> DataFrame:
        """EMA updates as keyed wire records (key = symbol, seven-field value)."""
        return self._published(self.wire_stream).select("key", "value")
