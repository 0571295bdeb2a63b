"""Sinks round-trip through a fresh folder: what is written reads back as the job's rows."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.operators.ema import SEED_SCHEMA
from tickwise.plans import day_files, latency, series, ticks
from tickwise.plans.resume import read_snapshot, snapshot_state, write_snapshot


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tick_table_and_rejects(spark, tmp_path):
    base = data_dir("odd")
    good, bad = ticks.write_tick_table(spark, base, str(tmp_path))
    decoded = ticks.decode_tick_records(spark, base)
    assert _same(spark.read.parquet(good), decoded.filter("valid"))
    rejects = spark.read.parquet(bad)
    assert rejects.count() == decoded.filter(~F.col("valid")).count()
    assert set(rejects.columns) >= {"log_shard", "log_offset", "payload"}


def test_ingest_and_quarantine(spark, tmp_path):
    base = data_dir("odd")
    good, bad = day_files.write_ingested(spark, base, str(tmp_path))
    assert _same(spark.read.parquet(good), day_files.ingest_tick_files(spark, base))
    quarantine = spark.read.parquet(bad)
    lines = day_files.tick_lines(spark, base).count()
    assert quarantine.count() + spark.read.parquet(good).count() == lines
    assert quarantine.filter(F.col("reason").isNull()).count() == 0


def test_distribution_csv_sorted_by_rank(spark, tmp_path):
    dist = day_files.symbol_distribution_job(spark, data_dir("sf0.001"))
    path = day_files.write_distribution(dist, str(tmp_path / "dist"))
    back = spark.read.option("header", True).csv(path)
    ranks = [int(r.Rank) for r in back.collect()]
    assert ranks == sorted(ranks) and len(ranks) == dist.count()
    top = day_files.top_ids(dist).collect()
    assert [r["rank"] for r in top] == list(range(1, min(10, dist.count()) + 1))


def test_latency_summary_report(spark, tmp_path):
    lines = latency.latency_summary_lines(spark, data_dir("sf0.001"))
    path = latency.write_latency_summary(lines, str(tmp_path / "report"))
    text = [r.value for r in spark.read.text(path).collect()]
    assert text[0] == latency.REPORT_TITLE and text[1] == "-" * 50 and text[3] == "-" * 50
    assert text[2].startswith("File ") and len(text) == 4 + lines.count()


def test_breakout_alert_report(spark, tmp_path):
    base = data_dir("sf0.001")
    path = series.write_breakout_alerts(spark, base, str(tmp_path / "alerts"))
    back = spark.read.option("header", True).csv(path).collect()
    signals = [r.signal for r in back]
    assert signals == sorted(signals, key=lambda s: 0 if s == "BUY" else 1)
    flags = series.breakout_report_job(spark, base)
    assert len(back) == flags.filter("bullish or bearish").count()


def test_replay_publish(spark, tmp_path):
    base = data_dir("sf0.001")
    recs = day_files.replay_tick_files(spark, base, speed=100)
    path = day_files.publish_replay(recs, str(tmp_path))
    assert spark.read.parquet(path).count() == recs.count()


def test_snapshot_json_round_trip(spark, tmp_path):
    state = spark.createDataFrame([("A", 0.2, 0.1), ("B", float("nan"), 1e-300), ("C", 12345678.901234567, -0.0)],
                                  SEED_SCHEMA)
    path = write_snapshot(state, str(tmp_path / "snap"))
    back = sorted(read_snapshot(spark, path).collect())
    want = sorted(state.collect())
    assert repr(back) == repr(want)
    signals = ticks.batch_signals(spark, data_dir("sf0.001"))
    assert snapshot_state(signals).count() == signals.select("symbol").distinct().count()
