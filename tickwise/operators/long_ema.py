"""Exact EMAs over arbitrarily long ordered histories, without one task per key.

A per-key fold in ``applyInPandas`` would put a hot symbol's whole history in
one task.  Instead the rows are range-partitioned on (key, order) so a hot key
spans many partitions, and each partition's run of a key is a *segment*.

The fold ``s -> s * (1 - a) + x * a`` is monotone in its starting value, so a
segment folded from the extreme finite seeds -MAX and +MAX brackets every
finite start.  When both folds end on the same double, the segment's end
state is the same for every finite seed: it is *absorbing*, and the next
segment's seed is known without the previous ones.  Infinite or NaN seeds
are decided by which non-finite prices the segment holds.  A segment that
does not converge (it is short) and reaches its partition's end ships its
prices with its summary; there is at most one per partition.

1. Pass one (``mapInPandas``): one summary row per segment.
2. Seeds (``applyInPandas`` per key over summaries only): a sequential scan.
3. Pass two (``mapInPandas``): every segment folds from its exact seed.

The result is bit-identical to a sequential fold.
"""

from __future__ import annotations

import sys
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.arrow import float_column
from tickwise.operators.joins import small_side
from tickwise.session import checkpoint_root

_MAX = sys.float_info.max
_SUMMARY_SCHEMA = ("key string, pid int, n long, reaches_end boolean, s_lo double, s_hi double, "
                   "l_lo double, l_hi double, has_nan boolean, has_pinf boolean, has_ninf boolean, "
                   "prices array<double>")
_SEED_SCHEMA = "key string, pid int, seed_short double, seed_long double"


def _end(values, alpha: float, seed: float) -> float:
    keep = 1.0 - alpha
    s = seed
    for x in values:
        s = s * keep + x * alpha
    return s


def _same(a: float, b: float) -> bool:
    return a == b or (a != a and b != b)


def _next_state(row, seed: float, lo: float, hi: float, alpha: float) -> float | None:
    """End state of a segment folded from ``seed``; None when it cannot be known."""
    if seed != seed or row["has_nan"]:
        return float("nan")
    if seed == float("inf"):
        return float("nan") if row["has_ninf"] else float("inf")
    if seed == float("-inf"):
        return float("nan") if row["has_pinf"] else float("-inf")
    if _same(lo, hi):
        return lo
    prices = row["prices"]
    if prices is None:
        return None
    return _end(prices, alpha, seed)


def _summaries(alpha_short: float, alpha_long: float):
    def summarise(batches):
        rows, cur_key, cur = [], None, None
        pid = None

        def close(reaches_end: bool):
            if cur is None:
                return
            p = cur["prices"]
            s_lo, s_hi = _end(p, alpha_short, -_MAX), _end(p, alpha_short, _MAX)
            l_lo, l_hi = _end(p, alpha_long, -_MAX), _end(p, alpha_long, _MAX)
            converged = _same(s_lo, s_hi) and _same(l_lo, l_hi)
            arr = np.asarray(p, dtype="float64")
            rows.append((cur_key, pid, len(p), reaches_end, s_lo, s_hi, l_lo, l_hi,
                         bool(np.isnan(arr).any()), bool(np.isposinf(arr).any()), bool(np.isneginf(arr).any()),
                         None if converged or not reaches_end else p))

        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf["_pid"].iloc[0])
            keys = pdf["_key"].to_numpy()
            vals = pdf["_x"].to_numpy(dtype="float64")
            start = 0
            for i in range(1, len(keys) + 1):
                if i == len(keys) or keys[i] != keys[start]:
                    k = keys[start]
                    if k != cur_key or cur is None:
                        close(False)
                        cur_key, cur = k, {"prices": []}
                    cur["prices"].extend(vals[start:i].tolist())
                    start = i
        close(True)
        if rows:
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _SUMMARY_SCHEMA.split(", ")])
    return summarise


def _resolve(alpha_short: float, alpha_long: float, seed_short: float, seed_long: float):
    def resolve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pid")
        s, lg = seed_short, seed_long
        out = []
        for row in pdf.to_dict("records"):
            out.append((row["key"], row["pid"], s, lg))
            if s is None or lg is None:
                continue
            s = _next_state(row, s, row["s_lo"], row["s_hi"], alpha_short)
            lg = _next_state(row, lg, row["l_lo"], row["l_hi"], alpha_long)
        return pd.DataFrame(out, columns=["key", "pid", "seed_short", "seed_long"])
    return resolve


def _fold_segments(alpha_short: float, alpha_long: float, carry: list[str]):
    ks, kl = 1.0 - alpha_short, 1.0 - alpha_long

    def fold(batches):
        cur_key, s, lg = None, None, None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = list(zip(pdf["_key"], pdf["_pid"]))
            vals = pdf["_x"].to_numpy(dtype="float64").tolist()
            seeds_s = pdf["seed_short"].to_numpy(dtype="float64")
            seeds_l = pdf["seed_long"].to_numpy(dtype="float64")
            out_s = np.empty(len(vals))
            out_l = np.empty(len(vals))
            start = 0
            for i in range(1, len(keys) + 1):
                if i == len(keys) or keys[i] != keys[start]:
                    if keys[start] != cur_key:
                        cur_key, s, lg = keys[start], float(seeds_s[start]), float(seeds_l[start])
                    chunk = vals[start:i]
                    rs = list(accumulate(chunk, lambda a, x: a * ks + x * alpha_short, initial=s))
                    rl = list(accumulate(chunk, lambda a, x: a * kl + x * alpha_long, initial=lg))
                    out_s[start:i], out_l[start:i] = rs[1:], rl[1:]
                    s, lg = rs[-1], rl[-1]
                    start = i
            out = pdf[carry].reset_index(drop=True)
            for c in carry:
                if pdf[c].dtype == "float64":
                    out[c] = float_column(pdf[c].to_numpy())
            yield out.assign(ema_short=float_column(out_s), ema_long=float_column(out_l))
    return fold


def segmented_ema(rows: DataFrame, key: str, order: list[str], value: str, alpha_short: float,
                  alpha_long: float, carry: list[str], partitions: int | None = None,
                  seed_short: float = 0.0, seed_long: float = 0.0) -> DataFrame:
    """Short and long EMA of ``value`` after every row, per ``key`` in ``order``.

    ``carry`` names the columns returned next to ``ema_short`` and ``ema_long``.
    The range-partitioned rows are checkpointed (to ``spark.checkpoint.dir``)
    so both passes see the same segments even if a task is re-run.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    extra = [c for c in carry if c not in order and c != key and c != value]
    ranged = (rows.select(F.col(key).alias("_key"), F.col(value).cast("double").alias("_x"),
                          *order, *extra, *([key] if key in carry else []), *([value] if value in carry else []))
              .repartitionByRange(n, F.col("_key"), *[F.col(c) for c in order])
              .sortWithinPartitions("_key", *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    summaries = ranged.select("_key", "_x", "_pid").mapInPandas(_summaries(alpha_short, alpha_long), _SUMMARY_SCHEMA)
    seeds = summaries.groupBy("key").applyInPandas(
        _resolve(alpha_short, alpha_long, seed_short, seed_long), _SEED_SCHEMA)
    seeds = seeds.select(F.col("key").alias("_key"), F.col("pid").alias("_pid"), "seed_short", "seed_long")
    out_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranged.select(*carry).schema.fields)
    out_schema += ", ema_short double, ema_long double"
    # However Spark joins the seeds, a segment's rows end up together and in order, and start from its own seed.
    joined = ranged.join(small_side(seeds), ["_key", "_pid"]).sortWithinPartitions("_key", "_pid", *order)
    return joined.mapInPandas(_fold_segments(alpha_short, alpha_long, carry), out_schema)
