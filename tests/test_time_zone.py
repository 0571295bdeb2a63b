"""Jobs that bucket or print times give the same rows whatever the session time zone is."""

import pytest

from tests.conftest import data_dir
from tickwise.plans import dashboard, day_files, latency, tick_log

JOBS = [dashboard.advisory_counts, dashboard.advisory_alert_lines, latency.latency_logger_job,
        day_files.file_signals, tick_log.approx_distinct_symbols]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_independent_of_session_zone(spark, job):
    base = data_dir("sf0.001")
    utc = sorted(map(repr, job(spark, base).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(map(repr, job(spark, base).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
