"""Sweeps over spans and grace periods against one run of the signal rules for each setting."""

import math

import pytest

from tests.conftest import data_dir
from tickwise.operators.bars import MINUTE_MS, window_closes
from tickwise.operators.ema import ema_signals
from tickwise.operators.positions import position_summary, positions
from tickwise.plans import sweeps, ticks


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_spans_equal_single_backtests(spark, scale):
    base = data_dir(scale)
    closes = window_closes(ticks.windowable_ticks(ticks.tick_records(spark, base)), 5 * MINUTE_MS)
    got = {(r.short_span, r.long_span): r[2:] for r in sweeps.span_sweep(spark, base).collect()}
    assert set(got) == set(sweeps.SPAN_PAIRS) and len(got) == 11
    for short, long in ((10, 50), (38, 100), (50, 200)):
        signals = ema_signals(closes, alpha_short=2 / (short + 1), alpha_long=2 / (long + 1))
        advice = [r.advisory for r in signals.collect()]
        want = (advice.count("BUY"), advice.count("SELL"), *position_summary(positions(signals)).first())
        assert got[short, long][:4] == want[:4] and want[0]
        assert math.isclose(got[short, long][4], want[4], rel_tol=1e-9)


def test_pair_without_signals_has_a_row(spark):
    same = sweeps.span_sweep(spark, data_dir("sf0.001"), pairs=((38, 38),)).collect()
    assert [tuple(r) for r in same] == [(38, 38, 0, 0, 0, 0, None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_graces_equal_single_runs(spark, scale):
    def by_window(signals):
        return {(r.symbol, r.window_start_ms): (repr(r.close_price + 0.0), r.advisory) for r in signals.collect()}

    base = data_dir(scale)
    full = by_window(ticks.batch_signals(spark, base))
    got = {r.grace_ms: r[1:] for r in sweeps.grace_sweep(spark, base).collect()}
    assert list(got) == list(sweeps.GRACES_MS)
    for grace in (1_000, 300_000):
        live = by_window(ticks.trade_signal_job(spark, base, grace_ms=grace))
        assert got[grace] == (
            ticks.late_ticks(spark, base, grace_ms=grace).count(), len(full.keys() - live.keys()),
            sum(live[k][0] != full[k][0] for k in live),
            sum(live.get(k, (None, None))[1] != full[k][1] for k in full))
    dropped = [counts[0] for counts in got.values()]
    assert dropped == sorted(dropped, reverse=True)
    assert all(not any(counts) for counts in got.values() if counts[0] == 0)
