"""Random small inputs against brute-force Python versions of the rules (rows invented by hypothesis)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwise.functions.ema_kernel import LIVE_ALPHA_LONG, LIVE_ALPHA_SHORT
from tickwise.operators.bars import window_closes
from tickwise.operators.ema import ema_signals
from tickwise.operators.lateness import flag_late

SIZE, GRACE = 300_000, 1_000

tick = st.tuples(st.integers(0, 2), st.sampled_from(["A", "B", "C"]),
                 st.one_of(st.floats(-5, 200, allow_nan=False), st.just(float("nan"))),
                 st.integers(0, 1_500_000), st.integers(0, 1_500_000))
ticks_strategy = st.lists(tick, min_size=1, max_size=40)


def _frame(spark, rows):
    data = [(shard, off, sym, price, trade, rec) for off, (shard, sym, price, trade, rec) in enumerate(rows)]
    return spark.createDataFrame(data, "log_shard int, log_offset bigint, symbol string, price double, "
                                       "trade_time_ms bigint, record_ms bigint")


def brute_closes(rows):
    best = {}
    for off, (shard, sym, price, trade, rec) in enumerate(rows):
        key = (sym, rec - rec % SIZE)
        rank = (-trade, shard, off)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, price)
    return {k: v[1] for k, v in best.items()}


def brute_late(rows):
    late, top = set(), {}
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], i))
    for i in order:
        shard, _, _, _, rec = rows[i]
        top[shard] = max(top.get(shard, rec), rec)
        if rec - rec % SIZE + SIZE + GRACE <= top[shard]:
            late.add(i)
    return late


def _same(a, b):
    return a == b or (math.isnan(a) and math.isnan(b))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ticks_strategy)
def test_closes_and_lateness_match_brute_force(spark, rows):
    df = _frame(spark, rows)
    got = {(r.symbol, r.window_start_ms): r.close_price for r in window_closes(df).collect()}
    want = brute_closes(rows)
    assert got.keys() == want.keys()
    assert all(_same(got[k], want[k]) for k in want)
    late = {r.log_offset for r in flag_late(df, SIZE, GRACE, block_size=4).filter("late").collect()}
    assert late == brute_late(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ticks_strategy)
def test_signal_fold_matches_brute_force(spark, rows):
    closes = brute_closes(rows)
    got = {(r.symbol, r.window_start_ms): r for r in ema_signals(window_closes(_frame(spark, rows))).collect()}
    for sym in {k[0] for k in closes}:
        s = lg = 0.0
        for ws in sorted(w for (k, w) in closes if k == sym):
            x = closes[(sym, ws)]
            ps, pl = s, lg
            s = s * (1 - LIVE_ALPHA_SHORT) + x * LIVE_ALPHA_SHORT
            lg = lg * (1 - LIVE_ALPHA_LONG) + x * LIVE_ALPHA_LONG
            r = got[(sym, ws)]
            assert _same(r.ema_short, s) and _same(r.ema_long, lg)
            want = "BUY" if ps <= pl and s > lg else "SELL" if ps >= pl and s < lg else None
            assert r.advisory == want


line = st.tuples(st.integers(0, 86_399_999), st.sampled_from(["f1", "f2"]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(line, min_size=1, max_size=30), speed=st.integers(1, 500), static=st.booleans())
def test_replay_offsets_match_brute_force(spark, rows, speed, static):
    from tickwise.plans.day_files import replay_schedule

    data = [(f, i + 1, t) for i, (t, f) in enumerate(rows)]
    df = spark.createDataFrame(data, "file_name string, line_no bigint, trade_time_ms bigint")
    got = {(r.file_name, r.line_no): r.replay_offset_ms
           for r in replay_schedule(df, speed=speed, static=static, block_size=3).collect()}
    want, state = {}, {}
    for f, n, t in data:
        prev, offset = state.get(f, (7 * 3_600_000, 0))
        want[(f, n)] = offset
        delay = (60_000 // speed) if static else abs(t - prev) // speed
        state[f] = (t, offset + delay)
    assert got == want


series_point = st.tuples(st.sampled_from(["s1", "s2"]), st.integers(0, 40),
                         st.one_of(st.none(), st.floats(-50, 50, allow_nan=False), st.just(0.0)))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=st.lists(series_point, min_size=1, max_size=30))
def test_dense_breakouts_match_brute_force(spark, points):
    from tests.folds import reseeded_fold
    from tickwise.functions.ema_kernel import OFFLINE_ALPHA_LONG, OFFLINE_ALPHA_SHORT
    from tickwise.operators.breakouts import breakout_series

    last = {}
    for key, minute, value in points:  # the last point of a minute wins, nulls included as "no value"
        last[(key, minute * 60_000)] = value
    df = spark.createDataFrame([(k, m, v) for (k, m), v in last.items()],
                               "key string, minute_ms bigint, value double")
    got = {(r.key, r.minute_ms): r for r in breakout_series(df, "key").collect()}
    for key in {k for k, _ in last}:
        mins = sorted(m for k, m in last if k == key)
        grid = list(range(mins[0], mins[-1] + 60_000, 60_000))
        vals = [last.get((key, m)) for m in grid]
        short, long_ = reseeded_fold(vals, OFFLINE_ALPHA_SHORT, OFFLINE_ALPHA_LONG)
        for i, m in enumerate(grid):
            r = got[(key, m)]
            assert r.value == vals[i] and r.ema_short == short[i] and r.ema_long == long_[i]
            bull = i > 0 and short[i] > long_[i] and short[i - 1] <= long_[i - 1]
            bear = i > 0 and short[i] < long_[i] and short[i - 1] >= long_[i - 1]
            assert (r.bullish, r.bearish) == (bull, bear)
        assert len([1 for (k, _) in got if k == key]) == len(grid)
