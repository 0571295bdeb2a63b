"""Positions against a plain loop over each symbol's windows.  The small rows are made up for the test."""

import math

from tests.conftest import data_dir
from tickwise.operators.positions import position_summary, positions
from tickwise.plans import ticks


def plain_positions(rows):
    found, held, last = [], {}, {}
    for r in sorted(rows, key=lambda r: r.window_start_ms):
        if math.isfinite(r.close_price):
            last[r.symbol] = (r.window_end_ms, r.close_price)
        if r.advisory == "BUY" and r.symbol not in held:
            held[r.symbol] = (r.window_end_ms, r.close_price)
        elif r.advisory == "SELL" and r.symbol in held:
            found.append((r.symbol, held.pop(r.symbol), (r.window_end_ms, r.close_price), True))
    found += [(symbol, entry, last[symbol], False) for symbol, entry in held.items()]
    return sorted((s, a[0], b[0], a[1], b[1], closed, (b[1] - a[1]) / a[1] * 100 if a[1] else None)
                  for s, a, b, closed in found)


def test_made_up_advisories(spark):
    nan = float("nan")
    trades = {"A": [("SELL", 5.0), ("BUY", 4.0), (None, 9.0), ("BUY", 6.0), ("SELL", 5.0), ("SELL", 1.0), ("BUY", 2.0),
                    (None, 3.0), (None, nan), (None, math.inf)],
              "B": [("BUY", 0.0), ("SELL", 1.0)], "C": [(None, nan)], "D": [("BUY", 8.0)]}
    rows = [(s, k * 10, k * 10 + 10, price, advice) for s, all_ in trades.items() for k, (advice, price) in enumerate(all_)]
    signals = spark.createDataFrame(
        rows, "symbol string, window_start_ms long, window_end_ms long, close_price double, advisory string")
    held = positions(signals.repartition(3))
    assert sorted(map(tuple, held.collect())) == [
        ("A", 20, 50, 4.0, 5.0, True, 25.0), ("A", 70, 80, 2.0, 3.0, False, 50.0),
        ("B", 10, 20, 0.0, 1.0, True, None), ("D", 10, 10, 8.0, 8.0, False, 0.0)]
    assert tuple(position_summary(held).first()) == (4, 2, 25.0)
    assert position_summary(held.limit(0)).first().positions == 0


def test_equals_a_plain_loop(spark):
    base = data_dir("odd")
    want = plain_positions(ticks.batch_signals(spark, base).collect())
    assert sorted(map(tuple, ticks.signal_backtest(spark, base).collect())) == want and want
