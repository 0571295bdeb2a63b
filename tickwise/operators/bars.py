"""Window closes: the winning tick per (symbol, epoch-aligned window).

The winner is the tick with the greatest trade time; ties go to the lowest
(log_shard, log_offset), i.e. to the first arrival.  The rule is a max over a
struct whose fields are compared in order, so it is an ordinary partial +
final aggregate: a hot symbol is combined map-side before the shuffle and the
shuffle is keyed by (symbol, window), never by symbol alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MINUTE_MS = 60_000
CLOSE_COLUMNS = ["symbol", "window_start_ms", "window_end_ms", "close_price",
                 "close_trade_time_ms", "last_record_ms"]


def window_start(ms: F.Column, size_ms: int) -> F.Column:
    """Epoch-aligned start of the half-open window holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def winner(order_time: str = "trade_time_ms", price: str = "price",
           tie_cols: tuple[str, ...] = ("log_shard", "log_offset"), kept: F.Column | None = None) -> F.Column:
    """Aggregate struct of the tick that gives a window its close, with ``price``; of the ``kept`` ticks if given."""
    # Greatest order_time wins; among equals the smallest tie columns win.
    # A min over (NOT time, ties..., price), which unlike a minus sign can't overflow, expresses both and works for
    # string tie columns such as file names.
    fields = [F.bitwise_not(order_time).alias("neg_t")]
    fields += [F.col(c).alias(f"tie{i}") for i, c in enumerate(tie_cols)]
    fields.append(F.col(price).alias("price"))
    return F.min(F.struct(*fields) if kept is None else F.when(kept, F.struct(*fields)))


def window_closes(ticks: DataFrame, size_ms: int = 5 * MINUTE_MS, time_col: str = "record_ms",
                  order_time: str = "trade_time_ms", price: str = "price",
                  tie_cols: tuple[str, ...] = ("log_shard", "log_offset")) -> DataFrame:
    """One row per symbol and window holding at least one tick.

    ``ticks`` needs ``symbol``, ``time_col`` (epoch ms, the windowing clock),
    ``order_time``, ``price`` and the tie columns.  Copies of one record do
    not change the result, so no de-duplication is needed before this.
    """
    win = winner(order_time, price, tie_cols)
    bars = (ticks
            .withColumn("window_start_ms", window_start(F.col(time_col), size_ms))
            .groupBy("symbol", "window_start_ms")
            .agg(win.alias("w"), F.max(time_col).alias("last_record_ms")))
    return bars.select(
        "symbol", "window_start_ms",
        (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        F.col("w.price").alias("close_price"),
        F.bitwise_not("w.neg_t").alias("close_trade_time_ms"),
        "last_record_ms",
        F.col("w").alias("_winner"),
    )


def rollup_closes(closes: DataFrame, size_ms: int) -> DataFrame:
    """Coarser closes from finer ones whose size divides ``size_ms``.

    The winner of a coarse window is the winner among its sub-windows'
    winners, so the raw ticks are aggregated only once.
    """
    rolled = (closes
              .withColumn("window_start_ms", window_start(F.col("window_start_ms"), size_ms))
              .groupBy("symbol", "window_start_ms")
              .agg(F.min("_winner").alias("w"), F.max("last_record_ms").alias("last_record_ms")))
    return rolled.select(
        "symbol", "window_start_ms",
        (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        F.col("w.price").alias("close_price"),
        F.bitwise_not("w.neg_t").alias("close_trade_time_ms"),
        "last_record_ms",
        F.col("w").alias("_winner"),
    )


def multi_size_closes(ticks: DataFrame, sizes_minutes: tuple[int, ...] = (1, 5, 15, 60)) -> DataFrame:
    """Closes at several window sizes from one aggregation of the ticks.

    The smallest size must divide every other size.  The finest closes are
    computed once; Spark reuses that shuffle for every coarser roll-up.
    """
    sizes = sorted(sizes_minutes)
    base = sizes[0]
    if any(s % base for s in sizes):
        raise ValueError("the smallest window size must divide every other size")
    fine = window_closes(ticks, base * MINUTE_MS)
    parts = []
    for minutes in sizes:
        # Every size, the finest included, reads the same subplan of ``fine``
        # so Spark executes the tick aggregation once and reuses its shuffle.
        bars = rollup_closes(fine, minutes * MINUTE_MS)
        parts.append(bars.select(F.lit(minutes).alias("window_minutes"), *CLOSE_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
