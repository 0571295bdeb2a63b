"""Raw-file readers and small helpers (file contents are invented for the tests)."""

from pyspark.sql import functions as F

from tickwise.functions.timefmt import utc_iso_ms, utc_text_to_ms
from tickwise.plans.day_files import replay_schedule
from tickwise.plans.ema_log import ema_wire
from tickwise.plans.latency import latency_report
from tickwise.sources.files import read_latency_logs, read_series_csv


def test_series_csv(spark, tmp_path):
    path = tmp_path / "series.csv"
    path.write_text("Key,Value,Timestamp,ShortEMA,LongEMA\nk,10.0,60000,0,0\nk,12.5,120000,0,0\n")
    rows = read_series_csv(spark, str(path)).orderBy("point_id").collect()
    assert [(r.point_id, r.series_key, r.ts_ms, r.value) for r in rows] == [(2, "k", 60000, 10.0),
                                                                             (3, "k", 120000, 12.5)]


def test_latency_logs_over_a_speed_range(spark, tmp_path):
    header = "calc latency,arrival latency,symbol,ema fields,readable time"
    tail = ",S,1.0,0.0,1.0,0.0,301200,0,300000,1970-01-01T00:05:01.200Z"
    (tmp_path / "latency_100.log").write_text("\n".join([header, "9000,90" + tail, "1200,5" + tail, "1400,15" + tail]))
    (tmp_path / "latency_900.log").write_text("\n".join([header, "1,1" + tail, "2,2" + tail]))
    lines = read_latency_logs(spark, str(tmp_path), 100, 800, 100)
    got = {r.file_name: (r.calc_avg, r.arrival_avg) for r in latency_report(lines).collect()}
    assert got == {"latency_100.log": (1300.0, 10.0)}


def test_gap_column(spark):
    ticks = spark.createDataFrame([("f", 1, 25201000), ("f", 2, 25200750), ("f", 3, 25203000)],
                                  "file_name string, line_no bigint, trade_time_ms bigint")
    gaps = [r.gap_ms for r in replay_schedule(ticks, speed=100, block_size=2).orderBy("line_no").collect()]
    assert gaps == [1000, 250, 2250]


def test_time_texts(spark):
    df = spark.createDataFrame([(301200, "1970-01-01 00:05:01"), (1772435101000, "2026-03-02 07:05:01")],
                               "ms bigint, text string")
    got = df.select(utc_iso_ms(F.col("ms")).alias("iso"), utc_text_to_ms(F.col("text")).alias("back")).collect()
    assert got[0].iso == "1970-01-01T00:05:01.200Z" and got[1].iso == "2026-03-02T07:05:01Z"
    assert got[0].back == 301000 and got[1].back == 1772435101000


def test_ema_wire(spark):
    sig = spark.createDataFrame([("A", 0, 300000, 0.2, 0.0, 0.1, 0.0, 301200)],
                                "symbol string, window_start_ms bigint, window_end_ms bigint, ema_short double, "
                                "prev_short double, ema_long double, prev_long double, last_record_ms bigint")
    row = ema_wire(sig).first()
    assert (row.key, row.value) == ("A", "0.2,0.0,0.1,0.0,301200,0,300000")
