"""Latency log files: one header line, then 11-field data lines.

A data line holds calculation latency, arrival latency, symbol, the seven
EMA payload fields and the update time as ISO-8601 text.  Line 1 of each
file is its header; a logger restart appends a second copy of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.parse import FLOAT_RE, decimal_number, float_literal, long_integer
from tickwise.operators.joins import small_side

LATENCY_FIELDS = ["calc_latency_ms", "arrival_latency_ms", "symbol", "ema_short", "prev_short", "ema_long",
                  "prev_long", "updated_ms", "window_start_ms", "window_end_ms", "updated_iso"]
_INT_FIELDS = {0, 1, 7, 8, 9}
_DOUBLE_FIELDS = {3, 4, 5, 6}


def speed_of(file_name: F.Column) -> F.Column:
    """The replay speed: the integer after ``latency_`` in the file name."""
    return F.regexp_extract(file_name, r"latency_([0-9]+)", 1).try_cast("int")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every line after line 1 as data, header (repeated), blank or bad, with typed fields."""
    headers = small_side(lines.filter(F.col("line_no") == 1)
                                .select("file_name", F.col("line").alias("_header")))
    body = lines.filter(F.col("line_no") > 1).join(headers, "file_name", "left")
    parts = F.split(F.col("line"), ",", -1)
    ok = F.size(parts) == 11
    for i in _INT_FIELDS:
        ok = ok & long_integer(F.get(parts, i)).isNotNull()
    for i in _DOUBLE_FIELDS:
        ok = ok & F.coalesce(F.get(parts, i).rlike(FLOAT_RE), F.lit(False))
    kind = (F.when(F.col("line") == F.col("_header"), F.lit("header"))
            .when(F.col("line") == "", F.lit("blank"))
            .when(ok, F.lit("data")).otherwise(F.lit("bad")))
    typed = []
    for i, name in enumerate(LATENCY_FIELDS):
        raw = F.get(parts, i)
        value = long_integer(raw) if i in _INT_FIELDS else float_literal(raw) if i in _DOUBLE_FIELDS else raw
        typed.append(F.when(F.col("kind") == "data", value).alias(name))
    return body.withColumn("kind", kind).select("file_name", "line_no", "kind", *typed)


def file_summaries(lines: DataFrame) -> DataFrame:
    """Per file: data-line count, bad lines, sums over used lines.

    Every line after line 1 is a data line; it is bad unless its first two
    fields read as decimal numbers.  The first data line is a warm-up and
    never enters the sums.  A very large file is combined map-side rather
    than ordered in one task; header-only files still get a row.
    """
    parts = F.split(F.col("line"), ",", -1)
    typed = lines.select("file_name", "line_no", (F.col("line_no") > 1).alias("is_data"),
                         decimal_number(F.get(parts, 0)).alias("calc"), decimal_number(F.get(parts, 1)).alias("arrival"))
    warm = lines.groupBy("file_name").agg(F.min(F.when(F.col("line_no") > 1, F.col("line_no"))).alias("warm_line"))
    typed = typed.join(small_side(warm), "file_name")
    good = F.col("is_data") & F.col("calc").isNotNull() & F.col("arrival").isNotNull()
    used = good & (F.col("line_no") > F.col("warm_line"))
    summary = typed.groupBy("file_name").agg(
        F.count_if("is_data").alias("data_lines"), F.count_if(F.col("is_data") & ~good).alias("bad_rows"),
        F.coalesce(F.sum(F.when(used, F.col("calc"))), F.lit(0.0)).alias("calc_sum"),
        F.coalesce(F.sum(F.when(used, F.col("arrival"))), F.lit(0.0)).alias("arrival_sum"))
    return summary.select(
        "file_name", speed_of(F.col("file_name")).alias("speed"),
        F.greatest(F.col("data_lines") - 1, F.lit(0)).alias("rows_used"), "bad_rows", "calc_sum", "arrival_sum")


def used_lines(lines: DataFrame) -> DataFrame:
    """The data lines that enter averages: after the warm-up, of files without bad lines."""
    parts = F.split(F.col("line"), ",", -1)
    data = lines.filter(F.col("line_no") > 1).select(
        "file_name", "line_no", decimal_number(F.get(parts, 0)).alias("calc"),
        decimal_number(F.get(parts, 1)).alias("arrival"))
    good = F.col("calc").isNotNull() & F.col("arrival").isNotNull()
    per_file = data.groupBy("file_name").agg(F.min("line_no").alias("_warm_line"),
                                             F.count_if(~good).alias("_bad"))
    clean = small_side(per_file.filter(F.col("_bad") == 0).select("file_name", "_warm_line"))
    return data.join(clean, "file_name").filter(F.col("line_no") > F.col("_warm_line")).drop("_warm_line")
