"""Crossover predicates and advisory labels.

A bullish cross is ``prev_short <= prev_long and short > long``; a bearish
cross is ``prev_short >= prev_long and short < long``.  Spark orders NaN above
every number and equal to itself, while the rule wants every comparison with
NaN to be false, so all four inputs are guarded with ``isnan``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _numbers(*cols) -> Column:
    ok = F.lit(True)
    for c in cols:
        ok = ok & ~F.isnan(_c(c))
    return F.coalesce(ok, F.lit(False))


def bullish(prev_short="prev_short", prev_long="prev_long", short="ema_short", long="ema_long") -> Column:
    """Short EMA crosses above long: prev_short <= prev_long and short > long, NaN never crossing."""
    return _numbers(prev_short, prev_long, short, long) & (_c(prev_short) <= _c(prev_long)) & (_c(short) > _c(long))


def bearish(prev_short="prev_short", prev_long="prev_long", short="ema_short", long="ema_long") -> Column:
    """Short EMA crosses below long: prev_short >= prev_long and short < long, NaN never crossing."""
    return _numbers(prev_short, prev_long, short, long) & (_c(prev_short) >= _c(prev_long)) & (_c(short) < _c(long))


def advisory(prev_short="prev_short", prev_long="prev_long", short="ema_short", long="ema_long") -> Column:
    """``BUY``, ``SELL`` or null."""
    args = (prev_short, prev_long, short, long)
    return F.when(bullish(*args), F.lit("BUY")).when(bearish(*args), F.lit("SELL"))
