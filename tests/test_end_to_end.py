"""Raw text files through landing and ingest, and the command line (file contents invented for the test)."""

import pyarrow.parquet as pq

from tests.conftest import data_dir
from tickwise.__main__ import main
from tickwise.sources.day_files import kept_ticks
from tickwise.sources.text_files import land_text_files


def _line(sym, price, time):
    f = [""] * 40
    f[0], f[1], f[21], f[23], f[26] = sym, "E", price, time, "02-03-2026"
    f[29] = '"IDX1,IDX2"'
    return ",".join(f)


def test_day_file_text_to_ticks(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    lines = ["# comment", "ID,SecType,...", _line("AAA", "12.5", "07:00:00.250"), "", _line("BBB", "nan", "07:00:01.000"),
             _line("CCC", " 3 ", "7:00:02.5")]
    (feed / "md-2026-03-02-AA.csv").write_text("\n".join(lines) + "\n")
    landed = land_text_files(spark, str(feed), root=str(tmp_path))
    got = sorted((r.line_no, r.symbol, r.price, r.trade_time_ms) for r in kept_ticks(landed).collect())
    assert got == [(3, "AAA", 12.5, 25200250), (6, "CCC", 3.0, 25202500)]


def test_command_line(tmp_path):
    out = tmp_path / "report"
    assert main(["latency_report_job", data_dir("sf0.001"), str(out)]) == 0
    table = pq.read_table(str(out))
    assert table.column_names == ["file_name", "speed", "calc_avg", "arrival_avg", "rows_used", "bad_rows"]
    assert table.num_rows > 0
