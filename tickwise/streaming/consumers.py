"""Streaming consumers of the result logs and the tick log.

Each reads a landed log as a stream from its earliest offset, collapses
landing copies of a record (a copy can arrive in a later micro-batch, so
de-duplication is stateful), and keeps a result table current.  All resume from their checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.decode import valid_ema
from tickwise.operators.ranking import global_row_number
from tickwise.plans.dashboard import advisory_feed, ema_feed
from tickwise.plans.latency import LOG_HEADER, LOGGER_COLUMNS, latency_log_rows, latency_quantile_buckets
from tickwise.streaming.batches import BatchStore


def one_per_record_stream(records: DataFrame, copy_delay: str | None = None) -> DataFrame:
    """Streaming de-duplication of (log_shard, log_offset); copies are identical rows.

    By default every record ever seen is remembered, so none is lost however
    late it comes; use the RocksDB state store for long logs.  With
    ``copy_delay`` (say ``"1 day"``) memory is bounded, but a record that much
    older than the newest one is dropped.
    """
    if copy_delay is None:
        return records.dropDuplicates(["log_shard", "log_offset"])
    return records.withWatermark("record_ts", copy_delay).dropDuplicates(["log_shard", "log_offset", "record_ts"])


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now or not processing_time:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time)


class VersionedTable:
    """A small result table rewritten per micro-batch as a new committed version.

    Re-running a batch writes a new attempt; readers take the newest
    committed version, so a restart never sees a half-written table and
    nothing is deleted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.schema = spark, schema
        self.store = BatchStore(spark, path)

    def latest(self, before: int | None = None):
        return self.store.latest(before)

    def read(self) -> DataFrame:
        """The newest committed version."""
        return self.read_version(self.store.latest())

    def read_version(self, ref) -> DataFrame:
        """A given committed version; empty when ``ref`` is None."""
        return self.store.read("table", self.schema, ref)

    def write(self, df: DataFrame, version: int) -> None:
        attempt = self.store.new_attempt()
        self.store.write(df, "table", version, attempt)
        self.store.commit(version, attempt)


LATEST_SCHEMA = ("symbol STRING, ema_short DOUBLE, ema_long DOUBLE, window_start_ms BIGINT, "
                 "window_end_ms BIGINT, updated_ms BIGINT, updated_key STRUCT<window_end_ms: BIGINT, "
                 "updated_ms: BIGINT, log_shard: INT, log_offset: BIGINT>")


def start_latest_ema(spark: SparkSession, ema_records: DataFrame, root: str, available_now: bool = True,
                     processing_time: str | None = None) -> tuple[StreamingQuery, VersionedTable]:
    """Upsert each micro-batch's newest EMA update per symbol into a per-symbol table."""
    table = VersionedTable(spark, os.path.join(root, "latest_ema"), LATEST_SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        ema = valid_ema(batch).filter(F.col("symbol").isNotNull())
        key = F.struct("window_end_ms", "updated_ms", "log_shard", "log_offset")
        fresh = ema.withColumn("updated_key", key).select(
            "symbol", "ema_short", "ema_long", "window_start_ms", "window_end_ms", "updated_ms", "updated_key")
        current = table.read_version(table.latest(before=batch_id))
        both = current.unionByName(fresh)
        best = both.groupBy("symbol").agg(F.max_by(F.struct(*both.columns), "updated_key").alias("r"))
        table.write(best.select("r.*"), batch_id)

    writer = ema_records.writeStream.foreachBatch(upsert).option(
        "checkpointLocation", os.path.join(root, "latest_ema_checkpoint"))
    return _trigger(writer, available_now, processing_time).start(), table


def read_latest_ema(table: VersionedTable) -> DataFrame:
    """The current per-symbol EMA table."""
    return table.read().drop("updated_key")


def start_symbol_counts(spark: SparkSession, tick_records: DataFrame, root: str, available_now: bool = True,
                        processing_time: str | None = None) -> tuple[StreamingQuery, VersionedTable]:
    """Running record count and share per symbol, rewritten after every micro-batch."""
    table = VersionedTable(spark, os.path.join(root, "symbol_counts"),
                           "symbol STRING, records BIGINT, percentage DOUBLE")
    counts = (one_per_record_stream(tick_records).filter(F.col("symbol_key").isNotNull())
              .groupBy(F.col("symbol_key").alias("symbol")).agg(F.count(F.lit(1)).alias("records")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        total = batch.agg(F.sum("records")).first()[0] or 0
        table.write(batch.select("symbol", "records", (F.col("records") / F.lit(total) * 100.0).alias("percentage")),
                    batch_id)
        batch.unpersist()

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", os.path.join(root, "symbol_counts_checkpoint"))
    return _trigger(writer, available_now, processing_time).start(), table


def start_symbol_catalog(spark: SparkSession, ema_records: DataFrame, root: str, available_now: bool = True,
                         processing_time: str | None = None) -> tuple[StreamingQuery, VersionedTable]:
    """Distinct symbols of the EMA stream with their first-seen time and rank, kept current."""
    table = VersionedTable(spark, os.path.join(root, "symbol_catalog"),
                           "symbol STRING, first_seen_ts TIMESTAMP, first_seen_rank INT")
    firsts = (ema_records.filter(F.col("symbol_key").isNotNull())
              .groupBy(F.col("symbol_key").alias("symbol")).agg(F.min("record_ts").alias("first_seen_ts")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        ranked = global_row_number(batch, ["first_seen_ts", "symbol"], "first_seen_rank")
        table.write(ranked.select("symbol", "first_seen_ts", "first_seen_rank"), batch_id)

    writer = firsts.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", os.path.join(root, "symbol_catalog_checkpoint"))
    return _trigger(writer, available_now, processing_time).start(), table


def start_latency_quantiles(spark: SparkSession, ema_records: DataFrame, root: str, available_now: bool = True,
                            processing_time: str | None = None) -> tuple[StreamingQuery, VersionedTable]:
    """Per 5-minute bucket of update time: record count and approximate p50/p99 calculation latency."""
    table = VersionedTable(spark, os.path.join(root, "latency_quantiles"),
                           "bucket_start_ms BIGINT, n BIGINT, calc_p50 BIGINT, calc_p99 BIGINT")
    buckets = latency_quantile_buckets(valid_ema(one_per_record_stream(ema_records)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    writer = buckets.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", os.path.join(root, "latency_quantiles_checkpoint"))
    return _trigger(writer, available_now, processing_time).start(), table


def start_latency_logger(spark: SparkSession, ema_records: DataFrame, root: str, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Append latency log lines (under an 11-name header) and set malformed records apart.

    Every micro-batch writes its own log parts (each with the header), typed rows and rejects into a
    new attempt folder and commits them together, so a restarted job
    continues after the last logged batch and a re-run batch is read once.
    """
    store = BatchStore(spark, os.path.join(root, "latency_logger"))

    def log(batch: DataFrame, batch_id: int) -> None:
        attempt = store.new_attempt()
        rows = latency_log_rows(batch).persist()
        good = rows.filter("ok")
        store.write(good.select(*LOGGER_COLUMNS), "rows", batch_id, attempt)
        names = LOG_HEADER.split(",")
        values = [F.col("calc_latency_ms"), F.col("arrival_latency_ms"), F.col("symbol"),
                  *(F.get(F.split("payload", ","), k) for k in range(7)), F.col("updated_iso")]
        store.write(good.select(*(value.alias(name) for name, value in zip(names, values))), "log", batch_id,
                    attempt, fmt="csv", header=True)
        store.write(rows.filter(~F.col("ok")).select("log_shard", "log_offset", "symbol", "payload", "received_ts"),
                    "rejects", batch_id, attempt)
        store.commit(batch_id, attempt)
        rows.unpersist()

    writer = one_per_record_stream(ema_records).writeStream.foreachBatch(log).option(
        "checkpointLocation", os.path.join(root, "latency_logger_checkpoint"))
    return _trigger(writer, available_now, processing_time).start()


def read_latency_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every committed latency row the logger wrote."""
    return BatchStore(spark, os.path.join(root, "latency_logger")).read_all("rows").select(*LOGGER_COLUMNS)


def start_dashboard_feed(spark: SparkSession, ema_records: DataFrame, advisory_records: DataFrame, root: str,
                         available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """Deliver dashboard messages of both result logs to a JSON feed folder, one per record."""
    feed = os.path.join(root, "feed")
    ema = ema_feed(one_per_record_stream(ema_records.filter(F.col("payload").isNotNull())))
    adv = advisory_feed(one_per_record_stream(advisory_records.filter(F.col("payload").isNotNull())))
    queries = []
    for name, df in (("ema", ema), ("advisory", adv)):
        writer = (df.writeStream.format("json").outputMode("append")
                  .option("path", os.path.join(feed, name))
                  .option("checkpointLocation", os.path.join(root, f"feed_{name}_checkpoint")))
        queries.append(_trigger(writer, available_now, processing_time).start())
    return queries


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every dashboard message delivered to the feed folder."""
    schema = "topic STRING, log_shard INT, log_offset BIGINT, symbol STRING, message STRING"
    # One folder at a time, so that each sink's own log says which files count.
    ema, advisory = (spark.read.schema(schema).json(os.path.join(root, "feed", name)) for name in ("ema", "advisory"))
    return ema.unionByName(advisory)
