"""Log audit and delay percentiles on small logs with known answers.  All records are made up for the test."""

import random

from tickwise.plans.ema_log import signal_latency_by_symbol
from tickwise.plans.tick_log import tick_log_audit

RECORD = "log_shard int, log_offset long, record_ts timestamp, symbol_key string, payload string, received_ts timestamp"


def test_gaps_copies_and_resends(spark, tmp_path):
    good, late = "A,E,1.5,100", "A,E,1.5,200"
    rows = [(0, 3, "A", good), (0, 4, "A", good), (0, 4, "A", good), (0, 9, "A", good), (0, 10, "a", good),
            (0, 11, "A", late), (0, 12, None, good), (0, 13, None, good), (0, 14, "A", None), (0, 15, "A", None),
            (1, 7, "A", good), (2, 0, "B", "broken"), (2, 1, "B", "broken")]
    spark.createDataFrame([(s, o, None, k, p, None) for s, o, k, p in rows], RECORD).repartition(3).write.parquet(
        str(tmp_path / "tick_records.parquet"))
    assert sorted(map(tuple, tick_log_audit(spark, str(tmp_path)).collect())) == [
        (0, 10, 9, 3, 15, 4, 2, 2), (1, 1, 1, 7, 7, 0, 0, 0), (2, 2, 2, 0, 1, 0, 2, 1)]


def test_percentile_equals_a_plain_sort(spark, tmp_path):
    rnd = random.Random(1)
    delays = {"few": [-3000, 5], "ties": [7] * 150 + [8] * 2, "wide": [rnd.randint(-9000, 90000) for _ in range(1234)],
              "hundred": list(range(100))}
    rows = [(0, k, None, symbol, f"1.0,0.0,1.0,0.0,{1_000_000 + delay},700000,1000000", None) for k, (symbol, delay) in
            enumerate((s, d) for s, own in delays.items() for d in own)]
    spark.createDataFrame(rows + rows[:3], RECORD).write.parquet(str(tmp_path / "ema_records.parquet"))
    want = {s: (len(own), sum(own) / len(own), sorted(own)[len(own) - len(own) // 100 - 1]) for s, own in delays.items()}
    assert {r.symbol: tuple(r[1:]) for r in signal_latency_by_symbol(spark, str(tmp_path)).collect()} == want
