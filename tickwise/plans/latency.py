"""Latency jobs: log landing, per-file and per-speed averages, percentiles, text report, logger."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.parse import epoch_ms, long_integer
from tickwise.functions.timefmt import utc_iso_ms
from tickwise.plans.ema_log import ema_records, valid_ema_records
from tickwise.sources.latency_logs import file_summaries, parse_lines, used_lines
from tickwise.sources.tables import one_per_record, read_lines

# Report layout of the per-file latency summary.
REPORT_TITLE = "Mean latency per log file, in milliseconds"
REPORT_RULE = "-" * 50
REPORT_HEADER = ("File", "Calculation", "Arrival")
# Header of the latency logs this library writes: all eleven fields named.
LOG_HEADER = ("calc_latency_ms,arrival_latency_ms,symbol,ema_short,prev_short,ema_long,prev_long,"
              "updated_ms,window_start_ms,window_end_ms,updated_iso")


def latency_lines(spark: SparkSession, base: str) -> DataFrame:
    """Latency log lines, spread over the cluster's parallelism for parsing."""
    return read_lines(spark, base, "latency_lines")


def parse_latency_logs(spark: SparkSession, base: str) -> DataFrame:
    """Every latency log line after line 1, classified and typed."""
    return parse_lines(latency_lines(spark, base))


def latency_report(lines: DataFrame) -> DataFrame:
    """Per-file latency averages from log lines (zeros for files with bad lines)."""
    s = file_summaries(lines)
    zero = F.lit(0.0)
    ok = (F.col("bad_rows") == 0) & (F.col("rows_used") > 0)
    return s.select("file_name", "speed",
                    F.when(ok, F.col("calc_sum") / F.col("rows_used")).otherwise(zero).alias("calc_avg"),
                    F.when(ok, F.col("arrival_sum") / F.col("rows_used")).otherwise(zero).alias("arrival_avg"),
                    F.col("rows_used").cast("bigint").alias("rows_used"),
                    F.col("bad_rows").cast("bigint").alias("bad_rows"))


def latency_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Average latencies per log file; a file with any bad line reports (0, 0)."""
    return latency_report(latency_lines(spark, base))


def write_latency_report(report: DataFrame, path: str) -> str:
    """Save the per-file report as headed CSV ordered by file name."""
    report.orderBy("file_name").write.option("header", True).csv(path)
    return path


def latency_by_speed(spark: SparkSession, base: str) -> DataFrame:
    """Pooled latency means per replay speed over the used lines of clean files."""
    s = file_summaries(latency_lines(spark, base))
    clean = F.col("bad_rows") == 0
    agg = s.groupBy("speed").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~clean).alias("failed_files"),
        F.sum(F.when(clean, F.col("rows_used")).otherwise(0)).alias("rows"),
        F.sum(F.when(clean & (F.col("rows_used") > 0), F.col("calc_sum"))).alias("calc_total"),
        F.sum(F.when(clean & (F.col("rows_used") > 0), F.col("arrival_sum"))).alias("arrival_total"))
    has = F.col("rows") > 0
    return agg.select("speed", F.col("files").cast("bigint"), F.col("failed_files").cast("bigint"),
                      F.col("rows").cast("bigint"),
                      F.when(has, F.col("calc_total") / F.col("rows")).alias("calc_mean"),
                      F.when(has, F.col("arrival_total") / F.col("rows")).alias("arrival_mean"))


def latency_percentiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 calculation and p99 arrival latency per clean log file.

    ``percentile_approx`` keeps a mergeable quantile sketch per file, so a
    large file is summarised map-side; with ``accuracy`` 10000 the rank error
    is at most n/10000, and files under that size are answered exactly.
    """
    used = used_lines(latency_lines(spark, base))
    return used.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("calc", 0.5, accuracy).alias("calc_p50"),
        F.percentile_approx("calc", 0.9, accuracy).alias("calc_p90"),
        F.percentile_approx("calc", 0.99, accuracy).alias("calc_p99"),
        F.percentile_approx("arrival", 0.99, accuracy).alias("arrival_p99"))


@F.pandas_udf(T.StringType())
def _summary_line(name: pd.Series, calc: pd.Series, arrival: pd.Series) -> pd.Series:
    # Python's formatting rounds the exact binary value half-to-even, as the report requires.
    return pd.Series([f"{n:<20} {c:<20.2f} {a:<20.2f}" for n, c, a in zip(name, calc, arrival)])


def latency_summary_lines(spark: SparkSession, base: str) -> DataFrame:
    """The fixed-width per-file report line: name, then both averages with two decimals."""
    report = latency_report(latency_lines(spark, base))
    return report.select("file_name", _summary_line("file_name", "calc_avg", "arrival_avg").alias("line"))


def write_latency_summary(lines: DataFrame, path: str) -> str:
    """Write the text report: title, a rule, the column header, a rule, then one line per file."""
    spark = lines.sparkSession
    head = [REPORT_TITLE, REPORT_RULE, f"{REPORT_HEADER[0]:<20} {REPORT_HEADER[1]:<20} {REPORT_HEADER[2]:<20}",
            REPORT_RULE]
    header = spark.createDataFrame([(i, "", t) for i, t in enumerate(head)], "o int, file_name string, line string")
    body = lines.select(F.lit(len(head)).alias("o"), "file_name", "line")
    (header.unionByName(body).orderBy("o", "file_name").select("line")
     .coalesce(1).write.text(path))
    return path


def iso_utc_ms(ms: F.Column) -> F.Column:
    """Epoch ms as ``yyyy-MM-ddTHH:mm:ss[.SSS]Z`` in UTC; the fraction only when non-zero."""
    return utc_iso_ms(ms)


def latency_log_rows(ema: DataFrame) -> DataFrame:
    """Latency rows of EMA records; ``ok`` is false for records set apart as malformed."""
    parts = F.split(F.col("payload"), ",", -1)
    updated = long_integer(F.get(parts, 4))
    window_end = long_integer(F.get(parts, 6))
    ok = F.coalesce(F.col("payload").isNotNull() & (F.size(parts) >= 7) & updated.isNotNull()
                    & window_end.isNotNull(), F.lit(False))
    calc = updated - window_end
    arrival = epoch_ms(F.col("received_ts")) - updated
    iso = iso_utc_ms(updated)
    line = F.concat_ws(",", calc.cast("string"), arrival.cast("string"), F.coalesce(F.col("symbol_key"), F.lit("")),
                       F.col("payload"), iso)
    return ema.select("log_shard", "log_offset", F.col("symbol_key").alias("symbol"), "payload", "received_ts",
                      ok.alias("ok"),
                      F.when(ok, updated).alias("updated_ms"), F.when(ok, calc).alias("calc_latency_ms"),
                      F.when(ok, arrival).alias("arrival_latency_ms"), F.when(ok, iso).alias("updated_iso"),
                      F.when(ok, line).alias("line"))


LOGGER_COLUMNS = ["log_shard", "log_offset", "symbol", "updated_ms", "calc_latency_ms", "arrival_latency_ms",
                  "updated_iso", "line"]


def latency_logger_job(spark: SparkSession, base: str) -> DataFrame:
    """The latency logger's rows over the whole EMA log, read from the beginning."""
    rows = latency_log_rows(one_per_record(ema_records(spark, base)))
    return rows.filter("ok").select(*LOGGER_COLUMNS)


def live_latency_quantiles(spark: SparkSession, base: str, bucket_minutes: int = 5,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p99 calculation latency per 5 minutes of update time (final state)."""
    ema = valid_ema_records(spark, base)
    return latency_quantile_buckets(ema, bucket_minutes, accuracy)


def latency_quantile_buckets(ema: DataFrame, bucket_minutes: int = 5, accuracy: int = 10_000) -> DataFrame:
    """Per bucket of update time: record count and approximate p50/p99 calculation latency."""
    size = bucket_minutes * 60_000
    calc = (F.col("updated_ms") - F.col("window_end_ms"))
    return (ema.select((F.col("updated_ms") - F.pmod("updated_ms", F.lit(size))).alias("bucket_start_ms"),
                       calc.alias("calc"))
            .groupBy("bucket_start_ms").agg(
                F.count(F.lit(1)).alias("n"),
                F.percentile_approx("calc", 0.5, accuracy).alias("calc_p50"),
                F.percentile_approx("calc", 0.99, accuracy).alias("calc_p99")))


def latency_log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """EMA records the latency logger sets apart: null payload, under seven fields, or bad times."""
    rows = latency_log_rows(one_per_record(ema_records(spark, base)))
    return rows.filter(~F.col("ok")).select("log_shard", "log_offset", "symbol", "payload", "received_ts")
