"""Further jobs over the tick message log: delays, JSON, symbol statistics, per-tick EMA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.ema_kernel import OFFLINE_ALPHA_LONG, OFFLINE_ALPHA_SHORT
from tickwise.functions.parse import epoch_ms
from tickwise.functions.timefmt import utc_date
from tickwise.operators.decode import decode_ticks
from tickwise.operators.long_ema import segmented_ema
from tickwise.plans.ticks import tick_records
from tickwise.session import checkpoint_root
from tickwise.sources.tables import one_per_record

TICK_JSON_SCHEMA = "symbol STRING, secType STRING, lastPrice STRING, tradeTime BIGINT"


def valid_tick_records(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tick records once each, decoded, valid only."""
    return decode_ticks(one_per_record(tick_records(spark, base)), keep).filter("valid")


def tick_latency_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """End-to-end delay of each tick split into produce (trade→record) and deliver (record→landing)."""
    t = valid_tick_records(spark, base, keep=("received_ts",))
    t0, t1, t2 = F.col("trade_time_ms"), epoch_ms(F.col("record_ts")), epoch_ms(F.col("received_ts"))
    return t.select("log_shard", "log_offset", "symbol", (t2 - t0).alias("end_to_end_ms"),
                    (t1 - t0).alias("produce_ms"), (t2 - t1).alias("deliver_ms"))


def ticks_to_json(ticks: DataFrame) -> F.Column:
    """JSON of a decoded tick; a non-finite price is written as the string NaN/Infinity/-Infinity."""
    finite = ~F.isnan("price") & (F.abs("price") != F.lit(float("inf")))
    base = [F.col("symbol").alias("symbol"), F.col("sec_type").alias("secType")]
    as_number = F.to_json(F.struct(*base, F.col("price").alias("lastPrice"),
                                   F.col("trade_time_ms").alias("tradeTime")), {"ignoreNullFields": "false"})
    as_text = F.to_json(F.struct(*base, F.col("price").cast("string").alias("lastPrice"),
                                 F.col("trade_time_ms").alias("tradeTime")), {"ignoreNullFields": "false"})
    return F.when(finite, as_number).otherwise(as_text)


def ticks_json(spark: SparkSession, base: str) -> DataFrame:
    """Decoded ticks serialised with keys symbol, secType, lastPrice and tradeTime."""
    t = valid_tick_records(spark, base)
    return t.select("log_shard", "log_offset", ticks_to_json(t).alias("json"))


def ticks_from_json(df: DataFrame, col: str = "json") -> DataFrame:
    """Read tick JSON back to (symbol, sec_type, price, trade_time_ms), bit for bit."""
    parsed = F.from_json(F.col(col), TICK_JSON_SCHEMA)
    text = parsed["lastPrice"]
    price = (F.when(text == "NaN", F.lit(float("nan")))
             .when(text == "Infinity", F.lit(float("inf")))
             .when(text == "-Infinity", F.lit(float("-inf")))
             .otherwise(text.try_cast("double")))
    return df.select("*", parsed["symbol"].alias("symbol"), parsed["secType"].alias("sec_type"),
                     price.alias("price"), parsed["tradeTime"].alias("trade_time_ms"))


def approx_distinct_symbols(spark: SparkSession, base: str, rsd: float = 0.005) -> DataFrame:
    """Distinct symbols trading per UTC day, estimated with HyperLogLog++.

    Copies of a record carry the same key, so no de-duplication is needed
    for a distinct count; the sketch merges map-side.
    """
    t = tick_records(spark, base).filter(F.col("symbol_key").isNotNull())
    return t.groupBy(utc_date(F.col("record_ts")).alias("trade_date")).agg(
        F.approx_count_distinct("symbol_key", rsd).cast("bigint").alias("symbols"))


def symbol_record_counts(records: DataFrame) -> DataFrame:
    """Records per non-null key, each record once."""
    keyed = one_per_record(records.filter(F.col("symbol_key").isNotNull()).select(
        "log_shard", "log_offset", "symbol_key"))
    return keyed.groupBy(F.col("symbol_key").alias("symbol")).agg(F.count(F.lit(1)).alias("records"))


def approx_top_symbols(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k busiest symbols with their record counts.

    Counts are exact (a partial aggregate per key after collapsing copies),
    which is within any error allowance; the top k is a distributed
    take-ordered, so only k rows per partition reach the final merge.
    """
    counts = symbol_record_counts(tick_records(spark, base))
    top = counts.orderBy(F.desc("records"), F.asc("symbol")).limit(k)
    # k rows at most: ranking them needs no distribution.
    rank = F.row_number().over(Window.orderBy(F.desc("records"), F.asc("symbol")))
    return top.select("symbol", F.col("records").alias("est_records"), rank.cast("int").alias("rank"))


def symbol_shares(counts: DataFrame, total: int) -> DataFrame:
    """Counts with their percentage of ``total``."""
    return counts.select("symbol", "records", (F.col("records") / F.lit(total) * 100.0).alias("percentage"))


def live_symbol_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of tick records per symbol over the whole log (the stream's final state)."""
    checkpoint_root(spark)
    counts = symbol_record_counts(tick_records(spark, base)).checkpoint(eager=True)
    total = counts.agg(F.sum("records")).first()[0] or 0
    return symbol_shares(counts, total)


def tick_ema(spark: SparkSession, base: str, partitions: int | None = None,
             segment_rows: int = 2_000_000) -> DataFrame:
    """Zero-seeded EMAs over every tick of each symbol (offline alphas), no windows.

    The whole history of a symbol counts however long it is; the fold is
    segmented across range partitions and stays bit-exact.  Without an
    explicit ``partitions`` the count is chosen so that a segment holds about
    ``segment_rows`` ticks (and never below the shuffle partition setting).
    """
    records = tick_records(spark, base)
    if partitions is None:
        floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(floor, -(-records.count() // segment_rows))
    ticks = decode_ticks(one_per_record(records)).filter(F.col("valid") & F.col("symbol").isNotNull())
    return segmented_ema(ticks, "symbol", ["record_ts", "log_shard", "log_offset"], "price",
                         OFFLINE_ALPHA_SHORT, OFFLINE_ALPHA_LONG,
                         carry=["log_shard", "log_offset", "symbol", "price"], partitions=partitions)


def tick_log_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per shard: is the landed tick log whole?  Missing offsets, copies, producer resends and undecodable records.

    A resend repeats key and payload of a record with a lower offset of the same shard.  Records are counted by
    offset first and by content then, both with partial sums, so a payload sent very often stays spread.
    """
    rows = decode_ticks(tick_records(spark, base), keep=("payload",))
    records = rows.groupBy("log_shard", "log_offset", "symbol", "payload", "valid").agg(F.count("*").alias("landed"))
    contents = records.groupBy("log_shard", "symbol", "payload", "valid").agg(
        F.sum("landed").alias("landed"), F.count("*").alias("records"), F.min("log_offset").alias("first"),
        F.max("log_offset").alias("last"))
    keyed = F.col("symbol").isNotNull() & F.col("payload").isNotNull()
    shards = contents.groupBy("log_shard").agg(
        F.sum("landed").alias("landed_rows"), F.sum("records").alias("records"), F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"), F.sum(F.when(F.col("valid"), 0).otherwise(F.col("records"))).alias(
            "undecodable"), F.sum(F.when(keyed, F.col("records") - 1).otherwise(0)).alias("resends"))
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return shards.select("log_shard", "landed_rows", "records", "first_offset", "last_offset",
                         missing.alias("missing_offsets"), "undecodable", "resends")
