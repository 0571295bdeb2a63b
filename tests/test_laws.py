"""Round trips and invariants over the landed tables."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.plans import day_files, ema_log, tick_log, ticks
from tickwise.plans.resume import ema_snapshot_resume
from tickwise.plans.tick_log import ticks_from_json


def test_ticks_json_round_trip(spark):
    base = data_dir("odd")
    js = ticks_from_json(tick_log.ticks_json(spark, base))
    dec = ticks.decode_tick_records(spark, base).filter("valid")
    j = js.alias("j").join(dec.alias("d"), ["log_shard", "log_offset"])
    same = (F.col("j.symbol").eqNullSafe(F.col("d.symbol")) & F.col("j.sec_type").eqNullSafe(F.col("d.sec_type"))
            & F.col("j.trade_time_ms").eqNullSafe(F.col("d.trade_time_ms"))
            & (F.col("j.price").eqNullSafe(F.col("d.price"))))
    assert j.count() == dec.count()
    assert j.filter(~same).count() == 0


def test_encode_ema_law(spark):
    enc = ema_log.encode_ema(spark, data_dir("sf0.001"))
    assert enc.filter(~F.col("same")).count() == 0


def test_tick_ema_independent_of_partitioning(spark):
    base = data_dir("sf0.001")
    a = tick_log.tick_ema(spark, base, partitions=3)
    b = tick_log.tick_ema(spark, base, partitions=41)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_late_ticks_independent_of_block_size(spark):
    base = data_dir("odd")
    a = sorted(ticks.late_ticks(spark, base, block_size=7).collect())
    b = sorted(ticks.late_ticks(spark, base).collect())
    assert a == b and len(a) > 0


def test_multi_size_rollup_law(spark):
    base = data_dir("sf0.001")
    multi = ticks.multi_size_window_closes(spark, base)
    direct = ticks.window_close(spark, base, size_minutes=60)
    rolled = multi.filter("window_minutes = 60").drop("window_minutes")
    assert rolled.exceptAll(direct).count() == 0 and direct.exceptAll(rolled).count() == 0


def test_snapshot_resume_equals_full_run(spark):
    base = data_dir("sf0.001")
    full = ticks.trade_signal_job(spark, base)
    cut = 1772640000000
    resumed = ema_snapshot_resume(spark, base, cut_ms=cut)
    tail = full.filter(F.col("window_start_ms") >= cut)
    assert resumed.exceptAll(tail).count() == 0 and tail.exceptAll(resumed).count() == 0


def test_reject_summary_sums_to_lines(spark):
    base = data_dir("odd")
    summary = day_files.tick_reject_summary(spark, base)
    lines = day_files.tick_lines(spark, base).groupBy("file_name").count()
    per_file = summary.groupBy("file_name").agg(F.sum("lines").alias("n")).join(lines, "file_name")
    assert per_file.filter(F.col("n") != F.col("count")).count() == 0
    kept = summary.filter("reason = 'kept'").select("file_name", F.col("lines"))
    ingested = day_files.ingest_tick_files(spark, base).groupBy("file_name").count()
    assert kept.join(ingested, "file_name").filter(F.col("lines") != F.col("count")).count() == 0


def test_approx_answers_within_allowance(spark):
    base = data_dir("sf0.01")
    records = tick_log.tick_records(spark, base).filter(F.col("symbol_key").isNotNull())
    exact = records.groupBy(F.to_date("record_ts").alias("trade_date")).agg(
        F.countDistinct("symbol_key").alias("exact"))
    est = tick_log.approx_distinct_symbols(spark, base).join(exact, "trade_date")
    assert est.filter(F.abs(F.col("symbols") - F.col("exact")) > 0.02 * F.col("exact")).count() == 0
    top = tick_log.approx_top_symbols(spark, base).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
