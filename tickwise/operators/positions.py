"""Positions that BUY and SELL advisories open and close, one symbol at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_finite_close() -> Column:
    """(window_end_ms, close_price) of the symbol's last window with a finite close, over all its rows."""
    finite = F.abs("close_price") < F.lit(float("inf"))  # NaN counts as greater than infinity
    return F.max(F.when(finite, F.struct("window_end_ms", "close_price"))).over(Window.partitionBy("symbol"))


def positions(signals: DataFrame) -> DataFrame:
    """One row per position over ``signals`` (symbol, window_start_ms, window_end_ms, close_price, advisory).

    Of advisories that repeat, only the first acts: a BUY opens a position at its window's close, and the next SELL
    closes it.  A position that is never sold is valued at the symbol's last finite close.  Costs are ignored, and
    an entry price of 0 has no return.
    """
    return advised_positions(signals.withColumn("last", last_finite_close()).filter(F.col("advisory").isNotNull()))


def advised_positions(advised: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``positions`` from the rows with an advisory alone, which carry ``last``; apart for each value of ``keys``."""
    in_time = Window.partitionBy(*keys, "symbol").orderBy("window_start_ms")
    acting = (advised.withColumn("before", F.lag("advisory").over(in_time))
              .filter(F.col("before").isNull() | (F.col("before") != F.col("advisory"))))
    opened = acting.withColumn("sold", F.lead(F.struct("window_end_ms", "close_price")).over(in_time)).filter(
        F.col("advisory") == "BUY")
    out = F.coalesce("sold", "last")
    entry, leave = F.col("close_price"), out["close_price"]
    return opened.select(
        *keys, "symbol", F.col("window_end_ms").alias("entry_ms"), out["window_end_ms"].alias("exit_ms"),
        entry.alias("entry_price"), leave.alias("exit_price"), F.col("sold").isNotNull().alias("closed"),
        F.when(entry != 0, (leave - entry) / entry * 100).alias("return_pct"))


def position_summary(held: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Number of positions, winners and mean return over all symbols: one row, or one for each value of ``keys``."""
    return held.groupBy(*keys).agg(
        F.count("*").alias("positions"), F.count_if(F.col("return_pct") > 0).alias("winners"),
        F.avg("return_pct").alias("mean_return_pct"))
