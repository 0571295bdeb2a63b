"""Inputs at the edge of what the logs allow.  All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.operators.bars import window_closes
from tickwise.operators.decode import decode_ema, decode_ticks
from tickwise.operators.ema import SEED_SCHEMA, SIGNAL_COLUMNS, ema_signals
from tickwise.operators.ranking import global_row_number
from tickwise.plans import dashboard, ema_log, latency, tick_log, ticks
from tickwise.plans.resume import read_snapshot, write_snapshot
from tickwise.session import scratch_path
from tickwise.sources.tables import RECORD_SCHEMA, read_table
from tickwise.streaming import runs
from tickwise.streaming.signal_job import SignalStreamJob


def records(spark, rows):
    """(shard, offset, key, payload, time in ms) as landed records."""
    return spark.createDataFrame(rows, "log_shard int, log_offset long, symbol_key string, payload string, ms long").select(
        "log_shard", "log_offset", F.timestamp_millis("ms").alias("record_ts"), "symbol_key", "payload",
        F.timestamp_millis("ms").alias("received_ts"))


def written(spark, **tables):
    base = scratch_path(spark, "hard-inputs")
    for name, df in tables.items():
        df.write.parquet(f"{base}/{name}.parquet")
    return base


def test_line_breaks_in_payloads(spark):
    rows = records(spark, [(0, 0, "A", "A,E,1.5,5\n", 0), (0, 1, "A", "A,E,1.5,5,02-03-2026\nx", 0), (0, 2, "A", "A,E,1.5,5", 0)])
    assert [r.valid for r in decode_ticks(rows).orderBy("log_offset").collect()] == [False, True, True]
    rows = records(spark, [(0, 0, "A", "1.0,1.0,1.0,1.0,1,2,3\n", 0), (0, 1, "A", "1.0,1.0,1.0,1.0,1,2,3", 0)])
    assert [r.valid for r in decode_ema(rows).orderBy("log_offset").collect()] == [False, True]


def test_smallest_trade_time(spark):
    least = -(1 << 63)
    rows = [("A", 0, 0, 1.0, least, 10), ("A", 0, 1, 2.0, least + 1, 20), ("B", 0, 2, 3.0, least, 10)]
    closes = window_closes(spark.createDataFrame(
        rows, "symbol string, log_shard int, log_offset long, price double, trade_time_ms long, record_ms long"))
    assert {(r.symbol, r.close_price, r.close_trade_time_ms) for r in closes.collect()} == {
        ("A", 2.0, least + 1), ("B", 3.0, least)}


def test_warm_up_never_enters_the_averages(spark):
    lines = ["h", "1e18,1e18", "5.5,1", "6.5,3"]
    base = written(spark, latency_lines=spark.createDataFrame(
        [("run/latency_100.log", k + 1, line) for k, line in enumerate(lines)], "file_name string, line_no long, line string"))
    (row,) = latency.latency_report_job(spark, base).collect()
    assert {6.0, 2.0} <= set(row)
    (row,) = latency.latency_by_speed(spark, base).collect()
    assert {6.0, 2.0} <= set(row)
    (row,) = latency.latency_summary_lines(spark, base).collect()
    assert "6.00" in str(row) and "2.00" in str(row)


def test_ranks_of_many_rows(spark):
    n = 400_000
    ranked = global_row_number(spark.range(n).select((F.col("id") % 977).alias("count"), "id"), [F.desc("count"), "id"])
    path = scratch_path(spark, "ranks")
    ranked.write.parquet(path)  # all columns, as a job would
    back = spark.read.parquet(path)
    assert back.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first() == (n, 1, n)
    first = [r["id"] for r in back.orderBy("rank").limit(3).collect()]
    assert first == [976, 976 + 977, 976 + 2 * 977]


def test_audit_covers_records_without_a_key(spark):
    base = written(spark, ema_records=records(spark, [(0, 0, None, "1.0,7.0,1.0,0.0,1,0,300000", 0)]))
    assert [(r.symbol, r.issue) for r in ema_log.ema_continuity_audit(spark, base).collect()] == [(None, "broken_chain")]


def test_reconciliation_of_very_long_windows(spark):
    buy = "2.0,1.0,1.5,1.2,1,{},{}"
    ema = records(spark, [(0, 0, "A", buy.format(0, (1 << 62)), 0), (0, 1, "A", buy.format(100, 200), 0),
                          (0, 2, "B", buy.format(100, 200), 0)])
    seen = records(spark, [(0, 0, "A", "BUY", 5000), (0, 1, "B", "BUY", 200), (0, 2, "B", "BUY", 99), (0, 3, "A", "SELL", 150)])
    other_run = records(spark, [(0, 4, "A", "BUY", 150), (0, 5, "B", "BUY", 150)])
    got = dashboard.advisory_reconciliation(
        spark, written(spark, ema_records=ema, signal_records=seen, advisory_records=other_run)).collect()
    assert {(r.source, r.log_offset): r.status for r in got} == {
        ("ema", 0): "matched", ("ema", 1): "missing", ("ema", 2): "missing", ("advisory", 1): "unexpected",
        ("advisory", 2): "unexpected", ("advisory", 3): "unexpected"}


def rows_of(df, columns=None):
    return sorted(map(repr, df.select(*(columns or df.columns)).collect()))


@pytest.fixture(scope="module")
def by_shard(spark):
    """The logs in one file per shard, so that files follow neither time nor offsets."""
    base = data_dir("sf0.001")
    return written(spark, **{name: read_table(spark, base, name).repartition(5, "log_shard")
                             for name in ("tick_records", "ema_records", "advisory_records")})


def test_streams_lose_no_record_by_age(spark, by_shard):
    for streamed, batch in ((runs.run_symbol_counts, tick_log.live_symbol_counts),
                            (runs.run_dashboard_feed, dashboard.dashboard_feed_job),
                            (runs.run_latency_logger, latency.latency_logger_job)):
        want = batch(spark, by_shard)
        assert rows_of(streamed(spark, by_shard), want.columns) == rows_of(want)


def test_signal_job_ignores_the_order_of_files(spark):
    base = data_dir("sf0.001")
    dealt = written(spark, tick_records=read_table(spark, base, "tick_records").repartition(2, "log_offset"))
    assert rows_of(runs.run_signal_job(spark, dealt)) == rows_of(ticks.trade_signal_job(spark, base))


def test_resuming_after_a_flush(spark, tmp_path):
    base, inbox = data_dir("sf0.001"), str(tmp_path / "inbox")
    log = read_table(spark, base, "tick_records")
    middle = log.agg(F.max("log_offset")).first()[0] // 2
    job = SignalStreamJob(spark, str(tmp_path / "job"))
    for part in (log.where(F.col("log_offset") <= middle), None, log.where(F.col("log_offset") > middle), None):
        if part is not None:
            part.write.mode("append").parquet(inbox)
        job.start(spark.readStream.schema(RECORD_SCHEMA).parquet(inbox), runs.shards_of(log)).awaitTermination()
        job.flush()
    assert rows_of(job.published()) == rows_of(ticks.trade_signal_job(spark, base))


def test_shards_of_a_symbol_that_arrive_one_by_one(spark, tmp_path):
    """Each window is published once, from the EMAs of a JSON snapshot on, across a restart."""
    day, minute = 86_400_000, 60_000
    log = records(spark, [(k % 2, k, "AB"[k % 3 == 0], f"x,E,{'NaN' if k == 70 else 10 + k % 7},{k}", day + k * minute)
                          for k in range(80)] + [(1, 80, "A", "x,E,99,999", day + 3 * minute)])
    seeds = read_snapshot(spark, write_snapshot(
        spark.createDataFrame([("A", 11.5, 12.25), ("C", 1.0, 2.0)], SEED_SCHEMA), str(tmp_path / "snapshot")))
    inbox = str(tmp_path / "inbox")
    job = SignalStreamJob(spark, str(tmp_path / "job"))
    for shard in (0, 1):
        log.where(F.col("log_shard") == shard).coalesce(1).write.mode("append").parquet(inbox)
        job.start(spark.readStream.schema(RECORD_SCHEMA).parquet(inbox), [0, 1], seeds).awaitTermination()
        assert shard or job.published().count() == 0
    job.flush()
    want = ema_signals(ticks.on_time_closes(log), seeds=seeds)
    assert rows_of(job.published()) == rows_of(want, SIGNAL_COLUMNS)
    assert job.published().count() == 32
    advisories = job.published_advisories().select("key", "value", "window_end_ms")
    assert rows_of(advisories) == rows_of(want.where("advisory is not null").selectExpr(
        "symbol key", "advisory value", "window_end_ms"))
    wire = decode_ema(job.published_wire().selectExpr(
        "0 log_shard", "0L log_offset", "current_timestamp() record_ts", "key symbol_key", "value payload"))
    assert wire.where("valid").count() == 32


def test_unreadable_commits_stop_the_job(spark, tmp_path):
    job = SignalStreamJob(spark, str(tmp_path / "job"))
    os.makedirs(job.store.commit_path)
    with open(os.path.join(job.store.commit_path, "part-0.parquet"), "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        job.store.latest()
