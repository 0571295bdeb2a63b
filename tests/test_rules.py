"""Exact behaviour on small hand-built inputs (all rows are invented for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from tests.folds import reseeded_fold
from tickwise.functions import parse as P
from tickwise.functions.doubles import java_double_text
from tickwise.functions.ema_kernel import OFFLINE_ALPHA_LONG, OFFLINE_ALPHA_SHORT
from tickwise.operators.bars import window_closes
from tickwise.operators.breakouts import breakouts
from tickwise.operators.decode import decode_ema, decode_ticks
from tickwise.operators.ema import ema_signals
from tickwise.operators.lateness import flag_late
from tickwise.plans.day_files import replay_schedule, symbol_distribution
from tickwise.plans.latency import latency_report
from tickwise.sources.day_files import classify_lines

UTC = dt.timezone.utc


def _ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=UTC)


def test_split_fields_quotes_and_blanks(spark):
    df = spark.createDataFrame([("a,b,c",), ("",), (",a",), ('"x,y",z',), ('"ab""c",d',), ('"open,x',), ("a,",)],
                               "line string")
    got = [r[0] for r in df.select(P.split_fields(F.col("line"))).collect()]
    assert got == [["a", "b", "c"], [""], ["", "a"], ["x,y", "z"], ['ab"c', "d"], ["open,x"], ["a", ""]]


def test_price_grammar(spark):
    texts = [" 12.5 ", "-3", "NaN", "nan", "inf", "Infinity", "0", "-0.0", "1e-50", "abc", "", "1E5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r[0]: r[1] for r in df.select("t", P.float32_literal(F.trim("t"))).collect()}
    assert got[" 12.5 "] == 12.5 and got["-3"] == -3.0 and got["1E5"] == 1e5
    assert got["nan"] is None and got["inf"] is None and got["abc"] is None and got[""] is None
    assert got["1e-50"] == 0.0 and got["0"] == 0.0
    assert got["Infinity"] == float("inf")


def test_trading_time(spark):
    df = spark.createDataFrame([("07:00:00.250",), ("7:00:00.5",), ("25:00:00.000",), ("07:00:00",),
                                ("07:00:00.1234",)], "t string")
    got = [r[0] for r in df.select(P.trading_time_ms(F.col("t"))).collect()]
    assert got == [25200250, 25200500, None, None, None]


def _line(price="12.5", time="07:00:00.250", n=40, sym="AAA"):
    f = [""] * n
    f[0], f[1] = sym, "E"
    if n > 23:
        f[21], f[23] = price, time
    return ",".join(f)


def test_line_validity_reasons(spark):
    cases = [("12.5", "kept"), (" 12.5 ", "kept"), ("-3", "kept"), ("NaN", "kept"), ("", "price_missing"),
             ("abc", "price_invalid"), ("nan", "price_invalid"), ("inf", "price_invalid"), ("0", "price_zero"),
             ("-0.0", "price_zero"), ("1e-50", "price_zero")]
    rows = [("f", i + 1, _line(p)) for i, (p, _) in enumerate(cases)]
    rows += [("f", 100, _line(n=39)), ("f", 101, _line(n=41)), ("f", 102, _line(time="25:00:00.000")),
             ("f", 103, _line().replace("AAA,E,", 'AAA,E,"a,b",', 1).replace(",,", ",", 1))]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.reason or "kept") for r in classify_lines(lines).collect()}
    for i, (_, reason) in enumerate(cases):
        assert got[i + 1] == reason, cases[i]
    assert got[100] == "field_count" and got[101] == "field_count" and got[102] == "time_invalid"
    assert got[103] == "kept"


def _records(spark, rows):
    return spark.createDataFrame(
        [(0, i, _ts(t), k, p, _ts(t)) for i, (k, p, t) in enumerate(rows)],
        "log_shard int, log_offset bigint, record_ts timestamp, symbol_key string, payload string, received_ts timestamp")


def test_tick_payload_decoding(spark):
    recs = _records(spark, [("AAPL", "AAPL,E,150.0,100", 0), ("AAPL", "AAPL,E,150.0,100,", 0),
                            ("AAPL", "AAPL,E,150.0,100,x", 0), ("AAPL", "AAPL,E,x,100", 0), ("AAPL", "AAPL,E", 0),
                            ("AAPL", None, 0), ("AAPL", "AAPL,E, 1.5E3 ,7,02-03-2026", 0)])
    got = decode_ticks(recs).orderBy("log_offset").collect()
    assert [r.valid for r in got] == [True, True, True, False, False, False, True]
    assert (got[0].price, got[0].trade_time_ms, got[0].trading_date) == (150.0, 100, None)
    assert got[2].trading_date == "x"
    assert got[6].price == 1500.0 and got[6].trading_date == "02-03-2026"


def test_ema_payload_decoding(spark):
    good = "0.2,0.0,0.1,0.0,301200,0,300000"
    recs = _records(spark, [("A", good, 0), ("A", "1.0E7,NaN,-Infinity,0.0,1,2,3", 0), ("A", good + ",", 0),
                            ("A", "0.2,0.0,0.1,0.0,301200,0", 0), ("A", "x,0.0,0.1,0.0,1,2,3", 0)])
    got = decode_ema(recs).orderBy("log_offset").collect()
    assert [r.valid for r in got] == [True, True, False, False, False]
    assert got[1].ema_short == 1e7 and got[1].ema_long == float("-inf")


def _ticks(spark, rows):
    # (seq, symbol, price, time_ms): time is both the window clock and the trade time.
    return spark.createDataFrame([(0, s, sym, float(p), t, t) for s, sym, p, t in rows],
                                 "log_shard int, log_offset bigint, symbol string, price double, "
                                 "trade_time_ms bigint, record_ms bigint")


WINDOW_ROWS = [(0, "A", 10, 1000), (1, "A", 11, 299000), (2, "B", 1, 300500), (3, "B", 2, 300600),
               (4, "A", 12, 299400), (5, "B", 3, 301000), (6, "C", 99, 299900), (7, "D", 98, 299950),
               (8, "A", 5, 400000), (9, "Z", 1, 2000000)]


def test_window_closes_and_lateness(spark):
    ticks = _ticks(spark, WINDOW_ROWS)
    all_closes = {(r.symbol, r.window_end_ms, r.close_price) for r in window_closes(ticks).collect()}
    assert all_closes == {("A", 300000, 12.0), ("A", 600000, 5.0), ("B", 600000, 3.0), ("C", 300000, 99.0),
                          ("D", 300000, 98.0), ("Z", 2100000, 1.0)}
    flagged = flag_late(ticks, 300000, 1000, block_size=3)
    late = {r.log_offset for r in flagged.filter("late").collect()}
    assert late == {6, 7}


def test_close_tie_goes_to_first_arrival(spark):
    rows = WINDOW_ROWS[:5] + [(5, "A", 13, 299400)]
    closes = window_closes(_ticks(spark, rows)).filter("symbol = 'A'").collect()
    assert closes[0].close_price == 12.0


def test_zero_seeded_ema_signals(spark):
    prices = [100.0] + [1.0] * 49 + [100.0]
    closes = spark.createDataFrame([("S", i * 300000, i * 300000 + 300000, p) for i, p in enumerate(prices)],
                                   "symbol string, window_start_ms bigint, window_end_ms bigint, close_price double")
    got = ema_signals(closes).orderBy("window_start_ms").collect()
    assert got[0].ema_short == 5.128205128205128 and got[0].ema_long == 1.9801980198019802
    assert got[1].ema_short == 4.916502301117685 and got[1].ema_long == 1.9607881580237232
    assert got[45].ema_short == 1.386306073193935 and got[45].ema_long == 1.3985068192880064
    assert got[50].ema_short == 6.373827810080076 and got[50].ema_long == 3.320978719021853
    signals = {i: r.advisory for i, r in enumerate(got) if r.advisory}
    assert signals == {0: "BUY", 45: "SELL", 50: "BUY"}


def test_nan_close_silences_symbol(spark):
    closes = spark.createDataFrame([("S", 0, 300000, 5.0), ("S", 300000, 600000, float("nan")),
                                    ("S", 600000, 900000, 9.0)],
                                   "symbol string, window_start_ms bigint, window_end_ms bigint, close_price double")
    got = ema_signals(closes).orderBy("window_start_ms").collect()
    assert got[0].advisory == "BUY" and got[1].advisory is None and got[2].advisory is None
    assert got[2].ema_short != got[2].ema_short


def test_offline_reseeded_ema():
    short, long_ = reseeded_fold([10.0, 12.0, None, 20.0, 18.0, 30.0], OFFLINE_ALPHA_SHORT, OFFLINE_ALPHA_LONG)
    assert list(short) == [10.0, 10.102564101999999, 0.0, 20.0, 19.897435897999998, 20.41551610550953]
    assert list(long_) == [10.0, 10.039603959999999, 0.0, 20.0, 19.96039604, 20.15920007682384]


def test_breakout_flags_and_dense_grid(spark):
    pts = spark.createDataFrame([(i, "k", m * 60000 + 5, v) for i, (m, v) in enumerate(
        [(0, 10.0), (1, 12.0), (3, 20.0), (4, 18.0), (5, 30.0)])] + [(9, "k", 2 * 60000, None)],
        "point_id bigint, series_key string, ts_ms bigint, value double")
    got = breakouts(pts, "series_key", "ts_ms", "value", ("ts_ms", "point_id")).orderBy("minute_ms").collect()
    assert [r.value for r in got] == [10.0, 12.0, None, 20.0, 18.0, 30.0]
    assert [r.bullish for r in got] == [False, True, False, False, False, True]
    assert [r.bearish for r in got] == [False, False, False, False, True, False]
    flat = spark.createDataFrame([(1, "f", 0, 7.0), (2, "f", 60000, 7.0)],
                                 "point_id bigint, series_key string, ts_ms bigint, value double")
    f = breakouts(flat, "series_key", "ts_ms", "value", ("ts_ms", "point_id")).orderBy("minute_ms").collect()
    assert f[1].ema_long == 7.000000000000001 and f[1].bearish


def test_replay_offsets(spark):
    ticks = spark.createDataFrame([("f", 1, 25201000), ("f", 2, 25200750), ("f", 3, 25203000)],
                                  "file_name string, line_no bigint, trade_time_ms bigint")
    fast = [r.replay_offset_ms for r in replay_schedule(ticks, speed=100).orderBy("line_no").collect()]
    assert fast == [0, 10, 12]
    blocked = [r.replay_offset_ms for r in replay_schedule(ticks, speed=100, block_size=2).orderBy("line_no").collect()]
    assert blocked == [0, 10, 12]
    static = [r.replay_offset_ms for r in replay_schedule(ticks, speed=100, static=True).orderBy("line_no").collect()]
    assert static == [0, 600, 1200]


def test_latency_averages(spark):
    header = "calc latency,arrival latency,symbol,ema fields,readable time"
    tail = ",S,1.0,0.0,1.0,0.0,301200,0,300000,1970-01-01T00:05:01.200Z"
    rows = [("latency_100.log", 1, header), ("latency_100.log", 2, "9000,90" + tail),
            ("latency_100.log", 3, "1200,5" + tail), ("latency_100.log", 4, "1400,15" + tail),
            ("latency_200.log", 1, header), ("latency_200.log", 2, "1000,1" + tail),
            ("latency_300.log", 1, header), ("latency_300.log", 2, "1000,1" + tail), ("latency_300.log", 3, header),
            ("latency_300.log", 4, "1200,5" + tail)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.file_name: (r.calc_avg, r.arrival_avg, r.rows_used, r.bad_rows) for r in latency_report(lines).collect()}
    assert got["latency_100.log"] == (1300.0, 10.0, 2, 0)
    assert got["latency_200.log"] == (0.0, 0.0, 0, 0)
    assert got["latency_300.log"] == (0.0, 0.0, 2, 1)


def test_symbol_distribution(spark):
    rows = [("f", 1, "ID,x"), ("f", 2, "A,1"), ("f", 3, "A,2"), ("f", 4, "B,3"), ("f", 5, "C,4"), ("f", 6, ",5"),
            ("f", 7, "")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = [(r.id, r["count"], r.percentage, r["rank"]) for r in symbol_distribution(lines).orderBy("rank").collect()]
    assert got == [("A", 2, 50.0, 1), ("B", 1, 25.0, 2), ("C", 1, 25.0, 3)]


def test_java_double_text():
    cases = [(1e7, "1.0E7"), (1.2345e-5, "1.2345E-5"), (12.5, "12.5"), (100.0, "100.0"), (0.0, "0.0"),
             (-0.0, "-0.0"), (0.001, "0.001"), (9.9e-4, "9.9E-4"), (1e23, "1.0E23"), (12345678.0, "1.2345678E7"),
             (float("nan"), "NaN"), (float("-inf"), "-Infinity")]
    for value, text in cases:
        assert java_double_text(value) == text
