"""Jobs over the tick message log: decoding, closes, lateness, EMAs, signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.parse import epoch_ms
from tickwise.operators.bars import CLOSE_COLUMNS, MINUTE_MS, multi_size_closes, window_closes
from tickwise.operators.decode import TICK_COLUMNS, decode_ticks, valid_ticks
from tickwise.operators.ema import SIGNAL_COLUMNS, ema_signals
from tickwise.operators.lateness import DEFAULT_BLOCK, flag_late
from tickwise.operators.positions import positions
from tickwise.sources.tables import one_per_record, read_table

WINDOW_MS = 5 * MINUTE_MS
GRACE_MS = 1_000


def tick_records(spark: SparkSession, base: str) -> DataFrame:
    """The tick message-log landing."""
    return read_table(spark, base, "tick_records")


def windowable_ticks(records: DataFrame) -> DataFrame:
    """Valid, keyed ticks with ``record_ms`` (record time in epoch ms, micros truncated)."""
    return valid_ticks(records).withColumn("record_ms", epoch_ms(F.col("record_ts")))


def decode_tick_records(spark: SparkSession, base: str) -> DataFrame:
    """Every tick record decoded once, with ``valid`` telling whether its payload decoded."""
    return decode_ticks(one_per_record(tick_records(spark, base))).select(*TICK_COLUMNS)


def write_tick_table(spark: SparkSession, base: str, out_dir: str) -> tuple[str, str]:
    """Land the typed tick table and, apart, the undecodable records with their payload."""
    decoded = decode_ticks(one_per_record(tick_records(spark, base)), keep=("payload",))
    decoded = decoded.persist()
    ticks_path, rejects_path = f"{out_dir}/ticks", f"{out_dir}/tick_rejects"
    decoded.filter("valid").select(*TICK_COLUMNS).write.parquet(ticks_path)
    (decoded.filter(~F.col("valid"))
     .select("log_shard", "log_offset", "record_ts", "symbol", "payload")
     .write.parquet(rejects_path))
    decoded.unpersist()
    return ticks_path, rejects_path


def window_close(spark: SparkSession, base: str, size_minutes: int = 5) -> DataFrame:
    """Close per symbol and window over all valid ticks, late ones included."""
    ticks = windowable_ticks(tick_records(spark, base))
    return window_closes(ticks, size_minutes * MINUTE_MS).select(*CLOSE_COLUMNS)


def multi_size_window_closes(spark: SparkSession, base: str,
                             sizes_minutes: tuple[int, ...] = (1, 5, 15, 60)) -> DataFrame:
    """Closes at 1, 5, 15 and 60 minutes from a single aggregation of the ticks."""
    return multi_size_closes(windowable_ticks(tick_records(spark, base)), sizes_minutes)


def late_ticks(spark: SparkSession, base: str, size_minutes: int = 5, grace_ms: int = GRACE_MS,
               block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Ticks the live job drops: window end + grace at or before their shard's stream time."""
    ticks = windowable_ticks(tick_records(spark, base))
    flagged = flag_late(ticks, size_minutes * MINUTE_MS, grace_ms, block_size=block_size)
    late = flagged.filter("late").dropDuplicates(["log_shard", "log_offset"])
    return late.select("log_shard", "log_offset", "symbol", "record_ts", "window_end_ms",
                       "stream_time_ms",
                       (F.col("stream_time_ms") - F.col("window_end_ms")).alias("lateness_ms"))


def batch_signals(spark: SparkSession, base: str, size_minutes: int = 5) -> DataFrame:
    """Signal rules over every window of the whole tick table; nothing dropped as late."""
    closes = window_closes(windowable_ticks(tick_records(spark, base)), size_minutes * MINUTE_MS)
    return ema_signals(closes)


def signal_backtest(spark: SparkSession, base: str, size_minutes: int = 5) -> DataFrame:
    """Would following the advisories have paid?  Every position they open over the whole log, with its return."""
    return positions(batch_signals(spark, base, size_minutes))


def on_time_closes(records: DataFrame, size_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS,
                   block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Closes of the ticks the live job accepts (late ticks dropped)."""
    flagged = flag_late(windowable_ticks(records), size_ms, grace_ms, block_size=block_size)
    return window_closes(flagged.filter(~F.col("late")), size_ms)


def trade_signal_job(spark: SparkSession, base: str, size_minutes: int = 5, grace_ms: int = GRACE_MS,
                     block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """What the live signal job publishes, computed over the whole log at once.

    Late ticks are dropped by per-shard stream time, every window that keeps
    a tick is closed (the last ones included), and EMAs fold over closes.
    """
    closes = on_time_closes(tick_records(spark, base), size_minutes * MINUTE_MS, grace_ms, block_size)
    return ema_signals(closes).select(*SIGNAL_COLUMNS)


def tick_record_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Tick records whose payload does not decode, kept apart with the payload itself."""
    decoded = decode_ticks(one_per_record(tick_records(spark, base)), keep=("payload",))
    return decoded.filter(~F.col("valid")).select("log_shard", "log_offset", "record_ts", "symbol", "payload")
