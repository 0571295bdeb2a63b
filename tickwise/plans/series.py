"""Offline breakout jobs over the price series table and over the tick log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.breakouts import alert_report, breakouts, write_alert_report
from tickwise.plans.ticks import tick_records, windowable_ticks
from tickwise.sources.tables import read_table


def breakout_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Per series: last value per minute on a dense grid, reseeded EMAs and crossover flags."""
    points = read_table(spark, base, "price_points")
    return breakouts(points, "series_key", "ts_ms", "value", ("ts_ms", "point_id"))


def write_breakout_alerts(spark: SparkSession, base: str, path: str) -> str:
    """Save the alert report of the breakout analysis: time and value of all buys, then all sells."""
    return write_alert_report(alert_report(breakout_report_job(spark, base), "series_key"), "series_key", path)


def tick_minute_breakouts(spark: SparkSession, base: str) -> DataFrame:
    """The breakout analysis applied to every symbol of the tick log, on trade time."""
    ticks = windowable_ticks(tick_records(spark, base))
    return breakouts(ticks, "symbol", "trade_time_ms", "price", ("trade_time_ms", "log_shard", "log_offset"))


def breakout_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the breakout alert report: every buy, then every sell, with time and value."""
    return alert_report(breakout_report_job(spark, base), "series_key")
