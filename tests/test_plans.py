"""Plan shape: the properties the jobs rely on to scale, checked on executed plans."""

import pytest

from tests.conftest import data_dir
from tickwise.plans import dashboard, day_files, ema_log, latency, tick_log, ticks


def executed_plan(df) -> str:
    """The final adaptive plan after running the query (without the initial plan it also prints)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]


@pytest.mark.parametrize("job", [ticks.trade_signal_job, ticks.window_close, ticks.late_ticks, tick_log.tick_ema,
                                 day_files.replay_tick_files, latency.latency_report_job],
                         ids=lambda j: j.__name__)
def test_no_single_partition_exchange(spark, job):
    plan = executed_plan(job(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [day_files.symbol_distribution_job, ema_log.symbol_catalog],
                         ids=lambda j: j.__name__)
def test_global_rank_gathers_only_partition_counts(spark, job):
    # The one single-partition step of a global rank is the prefix sum over one row per partition.
    plan = executed_plan(job(spark, data_dir("sf0.001")))
    assert plan.count("Exchange SinglePartition") <= 1
    assert "Scan ExistingRDD" in plan  # the range-partitioned rows, written once for ranks and counts alike


def test_filters_reach_the_scan(spark):
    plan = executed_plan(dashboard.advisory_counts(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(symbol_key), In(payload, [BUY,SELL])]" in plan or "In(payload" in plan
    plan = executed_plan(latency.latency_percentiles(spark, data_dir("sf0.001")))
    assert "GreaterThan(line_no,1)" in plan


def test_only_used_columns_are_read(spark):
    plan = executed_plan(ticks.window_close(spark, data_dir("sf0.001")))
    assert "received_ts" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_multi_size_closes_aggregate_ticks_once(spark):
    plan = executed_plan(ticks.multi_size_window_closes(spark, data_dir("sf0.001")))
    assert plan.count("ReusedExchange") >= 3
