"""The live job's batches are idempotent: a re-executed batch is read once and nothing is deleted."""

import os
from types import SimpleNamespace

from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.plans import ticks
from tickwise.streaming.keyed_state import SymbolSignals
from tickwise.streaming.signal_job import SignalStreamJob


def test_reexecuted_batch_is_published_once(spark, tmp_path):
    base = data_dir("sf0.001")
    closed = ticks.trade_signal_job(spark, base).drop("advisory").withColumn("last_record_ms", F.col("window_end_ms"))
    job = SignalStreamJob(spark, str(tmp_path / "job"))
    job._publish(closed, 0)
    job._publish(closed, 0)  # the same batch again, as after a failure before the checkpoint commit
    got = sorted(map(repr, job.published().collect()))
    want = sorted(map(repr, ticks.trade_signal_job(spark, base).collect()))
    assert got == want
    attempts = os.listdir(tmp_path / "job" / "batches" / "ema" / "v=0")
    assert len([a for a in attempts if a.startswith("attempt=")]) == 2


def test_stream_consumers_equal_batch(spark):
    from tickwise.plans import ema_log
    from tickwise.streaming import runs

    base = data_dir("odd")
    for streamed, batch in [(runs.run_symbol_catalog, ema_log.symbol_catalog),
                            (runs.run_latest_ema, ema_log.latest_ema)]:
        got = streamed(spark, base)
        want = batch(spark, base)
        assert sorted(map(repr, got.select(*want.columns).collect())) == sorted(map(repr, want.collect()))


def test_due_windows_close_together():
    """However many windows are due, a symbol's state is written once for them and one timer is enough."""
    timers, writes = [], []
    state = SimpleNamespace(get=lambda: writes[-1] if writes else None, update=writes.append)
    signals = SymbolSignals(10)
    signals.init(SimpleNamespace(getValueState=lambda *_: state, registerTimer=timers.append))
    ticks = [Row(window_start_ms=start, trade_time_ms=start, log_shard=0, log_offset=start, price=float(start),
                 last_record_ms=start) for start in range(1000, 0, -10)]
    assert list(signals.handleInputRows(("A",), iter(ticks), None)) == []
    assert timers == [10] and len(writes) == 1
    at = SimpleNamespace(getCurrentWatermarkInMs=lambda: 905)
    closed = list(signals.handleExpiredTimer(("A",), at, SimpleNamespace(getExpiryTimeInMs=lambda: 10)))
    assert [r.window_start_ms for r in closed] == list(range(10, 901, 10))
    assert [r.prev_short for r in closed] == [0.0, *(r.ema_short for r in closed[:-1])]
    assert timers == [10, 910] and len(writes) == 2
    assert [w[0] for w in writes[-1][3]] == list(range(910, 1001, 10))
