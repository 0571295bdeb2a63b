"""Choosing the signal job's settings: what other EMA spans or grace periods would have given over the whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.bars import MINUTE_MS, window_closes, window_start, winner
from tickwise.operators.ema_grid import grid_advisory, with_ema_grid
from tickwise.operators.joins import small_side
from tickwise.operators.lateness import DEFAULT_BLOCK, with_stream_time
from tickwise.operators.positions import advised_positions, last_finite_close, position_summary
from tickwise.plans.ticks import tick_records, windowable_ticks

SPAN_PAIRS = tuple((short, long) for short in (10, 20, 38, 50) for long in (50, 100, 200) if short < long)
GRACES_MS = (1_000, 10_000, 60_000, 300_000, 900_000)
LIVE_SPANS = (38, 100)


def span_sweep(spark: SparkSession, base: str, pairs: tuple[tuple[int, int], ...] = SPAN_PAIRS,
               size_minutes: int = 5) -> DataFrame:
    """How many signals each pair of EMA spans gives, and what following them would have returned.

    All spans are folded in one pass over the closes.  Only windows with an advisory go on from there, once for each
    pair that gives one.  A pair without any has a row of zeros and no mean return.
    """
    spans, keys = sorted({span for pair in pairs for span in pair}), ("short_span", "long_span")
    closes = window_closes(windowable_ticks(tick_records(spark, base)), size_minutes * MINUTE_MS).select(
        "symbol", "window_start_ms", "window_end_ms", "close_price", F.array("close_price").alias("prices"))
    advice = F.array(*(F.struct(F.lit(short).alias("short_span"), F.lit(long).alias("long_span"), grid_advisory(
        spans.index(short), spans.index(long)).alias("advisory")) for short, long in pairs))
    folded = with_ema_grid(closes, 1, spans).withColumn("last", last_finite_close())
    advised = small_side(folded.select(
        "symbol", "window_start_ms", "window_end_ms", "close_price", "last", F.inline(advice)).filter(
        F.col("advisory").isNotNull()))
    counts = advised.groupBy(*keys).agg(F.count_if(F.col("advisory") == "BUY").alias("buys"),
                                        F.count_if(F.col("advisory") == "SELL").alias("sells"))
    returns = position_summary(advised_positions(advised, keys), keys)
    return (spark.createDataFrame(list(pairs), "short_span int, long_span int")
            .join(counts, list(keys), "left").join(returns, list(keys), "left")
            .fillna(0, ["buys", "sells", "positions", "winners"])
            .select(*keys, "buys", "sells", "positions", "winners", "mean_return_pct"))


def grace_sweep(spark: SparkSession, base: str, graces_ms: tuple[int, ...] = GRACES_MS, size_minutes: int = 5,
                block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """For each grace period, what the live signal job loses or changes against a run that drops nothing.

    A tick's lateness tells which grace periods keep it, so one aggregation gives every window's close for all of
    them, and one pass over the windows all their EMAs.
    """
    size_ms = size_minutes * MINUTE_MS
    # Decoded once, each record once: stream time reads the ticks twice.
    ticks = small_side(windowable_ticks(tick_records(spark, base)).select(
        "log_shard", "log_offset", "symbol", "record_ms", "trade_time_ms", "price").distinct())
    start = window_start(F.col("record_ms"), size_ms)
    timed = with_stream_time(ticks, block_size=block_size).withColumn("window_start_ms", start).withColumn(
        "lateness", F.col("stream_time_ms") - F.col("window_start_ms") - size_ms)
    windows = timed.groupBy("symbol", "window_start_ms").agg(
        F.array(winner()["price"], *(winner(kept=F.col("lateness") < grace)["price"] for grace in graces_ms)).alias(
            "prices"),
        F.array(*(F.count_if(F.col("lateness") >= grace) for grace in graces_ms)).alias("dropped"))
    folded = with_ema_grid(windows, 1 + len(graces_ms), LIVE_SPANS)
    full = F.get("prices", 0)
    compared = folded.select("dropped", *(column.alias(f"{name}{k}") for k in range(len(graces_ms)) for name, column in (
        ("lost", F.get("prices", k + 1).isNull()),
        ("moved", F.get("prices", k + 1) != full),
        ("advised", ~grid_advisory(2 * k + 2, 2 * k + 3).eqNullSafe(grid_advisory(0, 1))))))
    totals = compared.agg(F.array(*(F.struct(
        F.lit(grace).cast("bigint").alias("grace_ms"),
        F.coalesce(F.sum(F.get("dropped", k)), F.lit(0)).alias("dropped_ticks"),
        F.count_if(f"lost{k}").alias("lost_windows"), F.count_if(f"moved{k}").alias("changed_closes"),
        F.count_if(f"advised{k}").alias("changed_advisories")) for k, grace in enumerate(graces_ms))).alias("rows"))
    return totals.select(F.inline("rows"))
