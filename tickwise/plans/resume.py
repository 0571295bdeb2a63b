"""Resuming the signal fold from a saved EMA snapshot.

The snapshot is one JSON record per symbol (symbol, ema_short, ema_long),
written under the shared checkpoint folder and read back with an explicit
schema.  Doubles survive the round trip exactly because the JSON writer
prints round-trip decimal text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.bars import MINUTE_MS
from tickwise.operators.ema import SEED_SCHEMA, SIGNAL_COLUMNS, ema_signals
from tickwise.plans.ticks import GRACE_MS, on_time_closes, tick_records
from tickwise.session import checkpoint_root, scratch_path


def snapshot_state(signals: DataFrame) -> DataFrame:
    """Each symbol's state after its last folded window."""
    last = F.max_by(F.struct("ema_short", "ema_long"), "window_start_ms")
    return signals.groupBy("symbol").agg(last.alias("s")).select("symbol", "s.ema_short", "s.ema_long")


def write_snapshot(state: DataFrame, path: str) -> str:
    """Write the per-symbol EMA state as JSON records."""
    state.write.json(path)
    return path


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read an EMA state snapshot with its exact schema."""
    return spark.read.schema(SEED_SCHEMA).json(path)


def default_cut(closes: DataFrame, size_ms: int) -> int:
    """A window boundary in the middle of the covered span (one small aggregate)."""
    lo, hi = closes.agg(F.min("window_start_ms"), F.max("window_start_ms")).first()
    if lo is None:
        return 0
    mid = (lo + hi) // 2
    return mid - mid % size_ms


def ema_snapshot_resume(spark: SparkSession, base: str, cut_ms: int | None = None, size_minutes: int = 5,
                        grace_ms: int = GRACE_MS, snapshot_path: str | None = None) -> DataFrame:
    """Fold windows before the cut, save the state as JSON, resume from it for the rest.

    Returns the resumed run's rows (windows starting at or after the cut).
    """
    size_ms = size_minutes * MINUTE_MS
    checkpoint_root(spark)
    closes = on_time_closes(tick_records(spark, base), size_ms, grace_ms).select(
        "symbol", "window_start_ms", "window_end_ms", "close_price").checkpoint(eager=True)
    cut = default_cut(closes, size_ms) if cut_ms is None else cut_ms
    first = ema_signals(closes.filter(F.col("window_start_ms") < cut))
    path = snapshot_path or scratch_path(spark, "ema-snapshot")
    write_snapshot(snapshot_state(first), path)
    seeds = read_snapshot(spark, path)
    rest = closes.filter(F.col("window_start_ms") >= cut)
    return ema_signals(rest, seeds=seeds).select(*SIGNAL_COLUMNS)
