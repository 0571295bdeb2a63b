"""Offline breakout analysis: dense one-minute series, reseeded EMAs, crossover flags.

Spark reduces raw points to the last valid value per (series, minute) with a
partial aggregate; only those per-minute rows reach Python, partitioned by
series and sorted by minute, where each series is laid on a dense minute grid
and folded in order.  A series contributes one row per minute of its span,
bounded by time rather than by point volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.arrow import float_column
from tickwise.functions.timefmt import utc_datetime_text
from tickwise.functions.ema_kernel import OFFLINE_ALPHA_LONG, OFFLINE_ALPHA_SHORT

MINUTE_MS = 60_000


def minute_last_values(points: DataFrame, key: str, time_col: str, value_col: str,
                       order_cols: tuple[str, ...]) -> DataFrame:
    """(key, minute_ms, value, any_point): last non-null, non-NaN value per minute in ``order_cols`` order."""
    valid = F.col(value_col).isNotNull() & ~F.isnan(value_col)
    last = F.max(F.when(valid, F.struct(*[F.col(c) for c in order_cols], F.col(value_col).alias("v"))))
    return (points.withColumn("minute_ms", F.col(time_col) - F.pmod(F.col(time_col), F.lit(MINUTE_MS)))
            .groupBy(key, "minute_ms").agg(last.alias("last"))
            .select(key, "minute_ms", F.col("last.v").alias("value")))


def _dense_fold(key: str, alpha_short: float, alpha_long: float):
    ks, kl = 1.0 - alpha_short, 1.0 - alpha_long

    def fold(batches):
        cur = None
        last_minute = 0
        ps = pl = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key].tolist()
            minutes = pdf["minute_ms"].tolist()
            values = pdf["value"].to_numpy(dtype="float64").tolist()
            out_k, out_m, out_v, out_s, out_l, out_b, out_r = [], [], [], [], [], [], []

            def emit(k, m, v, first):
                nonlocal ps, pl
                if v is None:
                    s, lg = 0.0, 0.0
                elif first or ps == 0.0:
                    s, lg = v, v
                else:
                    s, lg = alpha_short * v + ks * ps, alpha_long * v + kl * pl
                out_k.append(k)
                out_m.append(m)
                out_v.append(v)
                out_s.append(s)
                out_l.append(lg)
                out_b.append(not first and s > lg and ps <= pl)
                out_r.append(not first and s < lg and ps >= pl)
                ps, pl = s, lg

            for k, m, x in zip(keys, minutes, values):
                v = None if x != x else x
                if k != cur:
                    cur, ps, pl = k, 0.0, 0.0
                    emit(k, m, v, True)
                else:
                    for gap in range(last_minute + MINUTE_MS, m, MINUTE_MS):
                        emit(k, gap, None, False)
                    emit(k, m, v, False)
                last_minute = m
            vals = np.array([np.nan if v is None else v for v in out_v], dtype="float64")
            yield pd.DataFrame({key: out_k, "minute_ms": np.asarray(out_m, dtype="int64"),
                                "value": float_column(vals, missing=[v is None for v in out_v]),
                                "ema_short": float_column(out_s), "ema_long": float_column(out_l),
                                "bullish": out_b, "bearish": out_r})
    return fold


def breakout_series(minutes: DataFrame, key: str, alpha_short: float = OFFLINE_ALPHA_SHORT,
                    alpha_long: float = OFFLINE_ALPHA_LONG) -> DataFrame:
    """Dense grid, reseeded EMAs and flags from per-minute values (key, minute_ms, value).

    Rows are hash-partitioned by series and sorted by minute; one pass per
    partition fills the empty minutes between a series' points and folds.
    """
    schema = (f"{key} string, minute_ms bigint, value double, ema_short double, ema_long double, "
              "bullish boolean, bearish boolean")
    ordered = minutes.select(key, "minute_ms", "value").repartition(key).sortWithinPartitions(key, "minute_ms")
    return ordered.mapInPandas(_dense_fold(key, alpha_short, alpha_long), schema)


def breakouts(points: DataFrame, key: str, time_col: str, value_col: str,
              order_cols: tuple[str, ...]) -> DataFrame:
    """Breakout analysis of raw points: last valid value per minute, dense grid, reseeded EMAs, flags."""
    return breakout_series(minute_last_values(points, key, time_col, value_col, order_cols), key)


def alert_report(flags: DataFrame, key: str) -> DataFrame:
    """Rows of the alert report: all buys, then all sells, each with time and value."""
    buys = flags.filter("bullish").select(F.lit(0).alias("section"), F.lit("BUY").alias("signal"), key,
                                          "minute_ms", "value")
    sells = flags.filter("bearish").select(F.lit(1).alias("section"), F.lit("SELL").alias("signal"), key,
                                           "minute_ms", "value")
    return buys.unionByName(sells)


def write_alert_report(report: DataFrame, key: str, path: str) -> str:
    """Write the report as headed CSV: buys first, then sells, each in time order."""
    (report.orderBy("section", key, "minute_ms").drop("section")
     .withColumn("time", utc_datetime_text(F.col("minute_ms"), " "))
     .select("signal", key, "time", "value")
     .write.option("header", True).csv(path))
    return path
