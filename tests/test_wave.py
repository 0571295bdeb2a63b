"""A long history of one key: a sawtooth of prices every two seconds, checked against a plain sequential fold."""

import pytest
from pyspark.sql import functions as F

from tickwise.functions.ema_kernel import LIVE_ALPHA_LONG, LIVE_ALPHA_SHORT, OFFLINE_ALPHA_LONG, OFFLINE_ALPHA_SHORT
from tickwise.operators.bars import window_closes
from tickwise.operators.ema import ema_signals
from tickwise.operators.long_ema import segmented_ema

START_MS = 1_700_000_100_000  # on a 5-minute boundary
PRICES = [200.0 + 3.5 * (k % 37) - 0.01 * k for k in range(9_000)]


def plain_fold(values, alpha):
    state, out = 0.0, []
    for value in values:
        state = state * (1.0 - alpha) + value * alpha
        out.append(state)
    return out


@pytest.fixture
def sawtooth(spark):
    rows = [(k, "SAW.T", START_MS + 2_000 * k, price) for k, price in enumerate(PRICES)]
    return spark.createDataFrame(rows, "seq bigint, symbol string, ts_ms bigint, value double")


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_per_tick_ema_over_many_segments(spark, sawtooth, broadcast_bytes):
    """Whatever join Spark picks for the segments' seeds."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        out = segmented_ema(sawtooth, "symbol", ["ts_ms", "seq"], "value", OFFLINE_ALPHA_SHORT, OFFLINE_ALPHA_LONG,
                            carry=["seq", "symbol", "value"], partitions=17).orderBy("seq").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [r.ema_short for r in out] == plain_fold(PRICES, OFFLINE_ALPHA_SHORT)
    assert [r.ema_long for r in out] == plain_fold(PRICES, OFFLINE_ALPHA_LONG)


def test_zero_seeded_five_minute_windows(sawtooth):
    ticks = sawtooth.select("symbol", F.lit(0).alias("log_shard"), F.col("seq").alias("log_offset"),
                            F.col("value").alias("price"), F.col("ts_ms").alias("trade_time_ms"),
                            F.col("ts_ms").alias("record_ms"))
    signals = ema_signals(window_closes(ticks)).orderBy("window_start_ms").collect()
    closes = PRICES[149::150]
    assert [r.ema_short for r in signals] == plain_fold(closes, LIVE_ALPHA_SHORT)
    assert [r.ema_long for r in signals] == plain_fold(closes, LIVE_ALPHA_LONG)
