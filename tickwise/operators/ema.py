"""Zero-seeded EMAs of window closes, per symbol, with advisories.

Spark reduces ticks to closes in the JVM first.  The closes are then
hash-partitioned by symbol and sorted by window inside each partition, and
``mapInPandas`` folds every symbol's run in one pass over the partition,
carrying the state across Arrow batches.  A symbol contributes one row per
window, so its run is bounded by the covered time span divided by the window
size (288 rows per day at 5 minutes) however many ticks it has.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.arrow import float_column
from tickwise.functions.ema_kernel import LIVE_ALPHA_LONG, LIVE_ALPHA_SHORT
from tickwise.operators.joins import small_side
from tickwise.operators.signals import advisory

SIGNAL_COLUMNS = ["symbol", "window_start_ms", "window_end_ms", "close_price", "ema_short",
                  "prev_short", "ema_long", "prev_long", "advisory"]
_FOLD_SCHEMA = ("symbol string, window_start_ms bigint, window_end_ms bigint, close_price double, "
                "ema_short double, prev_short double, ema_long double, prev_long double")
SEED_SCHEMA = "symbol string, ema_short double, ema_long double"


def _fold_runs(alpha_short: float, alpha_long: float):
    ks, kl = 1.0 - alpha_short, 1.0 - alpha_long

    def fold(batches):
        cur, s, lg = None, 0.0, 0.0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            syms = pdf["symbol"].tolist()
            xs = pdf["close_price"].to_numpy(dtype="float64").tolist()
            s0 = pdf["_seed_short"].to_numpy(dtype="float64").tolist()
            l0 = pdf["_seed_long"].to_numpy(dtype="float64").tolist()
            es, ps, el, pl = (np.empty(n) for _ in range(4))
            for i in range(n):
                if syms[i] != cur:
                    cur, s, lg = syms[i], s0[i], l0[i]
                ps[i], pl[i] = s, lg
                s = s * ks + xs[i] * alpha_short
                lg = lg * kl + xs[i] * alpha_long
                es[i], el[i] = s, lg
            yield pdf[["symbol", "window_start_ms", "window_end_ms"]].assign(
                close_price=float_column(xs), ema_short=float_column(es), prev_short=float_column(ps),
                ema_long=float_column(el), prev_long=float_column(pl))
    return fold


def ema_signals(closes: DataFrame, seeds: DataFrame | None = None,
                alpha_short: float = LIVE_ALPHA_SHORT, alpha_long: float = LIVE_ALPHA_LONG) -> DataFrame:
    """EMAs and advisories over ``closes`` (symbol, window_start_ms, window_end_ms, close_price).

    ``seeds`` (symbol, ema_short, ema_long) optionally gives each symbol's
    starting state; symbols without a seed start from 0.0.
    """
    slim = closes.select("symbol", "window_start_ms", "window_end_ms", "close_price")
    if seeds is None:
        seeded = slim.select("*", F.lit(0.0).alias("_seed_short"), F.lit(0.0).alias("_seed_long"))
    else:
        start = seeds.select("symbol", F.col("ema_short").alias("_seed_short"), F.col("ema_long").alias("_seed_long"))
        seeded = slim.join(small_side(start), "symbol", "left").select(
            "symbol", "window_start_ms", "window_end_ms", "close_price",
            F.coalesce("_seed_short", F.lit(0.0)).alias("_seed_short"),
            F.coalesce("_seed_long", F.lit(0.0)).alias("_seed_long"))
    ordered = seeded.repartition("symbol").sortWithinPartitions("symbol", "window_start_ms")
    folded = ordered.mapInPandas(_fold_runs(alpha_short, alpha_long), _FOLD_SCHEMA)
    return folded.withColumn("advisory", advisory()).select(*SIGNAL_COLUMNS)
