"""Jobs over the EMA message log: decoding, re-encoding, signals, state and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.doubles import double_text
from tickwise.operators.decode import EMA_COLUMNS, decode_ema, valid_ema
from tickwise.operators.joins import small_side
from tickwise.operators.ranking import global_row_number
from tickwise.operators.signals import advisory
from tickwise.sources.tables import one_per_record, read_table


def ema_records(spark: SparkSession, base: str) -> DataFrame:
    """The EMA message-log landing."""
    return read_table(spark, base, "ema_records")


def decode_ema_records(spark: SparkSession, base: str) -> DataFrame:
    """Every EMA record decoded once; ``valid`` tells whether the seven fields parsed."""
    return decode_ema(one_per_record(ema_records(spark, base))).select(*EMA_COLUMNS)


def valid_ema_records(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """EMA records once each, decoded, valid only."""
    return valid_ema(one_per_record(ema_records(spark, base)), keep)


def encode_ema(spark: SparkSession, base: str) -> DataFrame:
    """Decoded EMA updates written back to wire text, and whether it equals the payload."""
    ema = valid_ema_records(spark, base, keep=("payload",))
    text = F.concat_ws(",", *[double_text(F.col(c)) for c in
                              ("ema_short", "prev_short", "ema_long", "prev_long")],
                       *[F.col(c).cast("string") for c in ("updated_ms", "window_start_ms", "window_end_ms")])
    return ema.select("log_shard", "log_offset", text.alias("text"),
                      (text == F.col("payload")).alias("same"))


def ema_wire(signals: DataFrame, updated_ms: F.Column | None = None) -> DataFrame:
    """EMA updates as keyed wire records: key = symbol, value = the seven-field text.

    ``updated_ms`` is the update clock; by default the latest record time of
    the window (``last_record_ms``) when present, else the window end.
    """
    clock = updated_ms if updated_ms is not None else (
        F.col("last_record_ms") if "last_record_ms" in signals.columns else F.col("window_end_ms"))
    value = F.concat_ws(",", *[double_text(F.col(c)) for c in ("ema_short", "prev_short", "ema_long", "prev_long")],
                        clock.cast("string"), F.col("window_start_ms").cast("string"),
                        F.col("window_end_ms").cast("string"))
    return signals.select(F.col("symbol").alias("key"), value.alias("value"))


def ema_record_signals(spark: SparkSession, base: str) -> DataFrame:
    """BUY/SELL re-derived from each published update's own current and previous values."""
    ema = valid_ema_records(spark, base)
    return (ema.withColumn("advisory", advisory())
            .filter(F.col("advisory").isNotNull())
            .select("log_shard", "log_offset", "symbol", "window_end_ms", "advisory"))


def latest_ema_table(ema: DataFrame) -> DataFrame:
    """Current state per symbol: the update with the greatest window end.

    Ties go to the greatest update time, then the greatest (shard, offset),
    so a late-arriving update for an older window never replaces a newer
    one.  A max over an ordered struct: partial aggregation map-side, one
    row per symbol after the shuffle.
    """
    best = F.max(F.struct("window_end_ms", "updated_ms", "log_shard", "log_offset",
                          "ema_short", "ema_long", "window_start_ms"))
    return (ema.filter(F.col("symbol").isNotNull())
            .groupBy("symbol").agg(best.alias("b"))
            .select("symbol", F.col("b.ema_short").alias("ema_short"), F.col("b.ema_long").alias("ema_long"),
                    F.col("b.window_start_ms").alias("window_start_ms"),
                    F.col("b.window_end_ms").alias("window_end_ms"),
                    F.col("b.updated_ms").alias("updated_ms")))


def latest_ema(spark: SparkSession, base: str) -> DataFrame:
    """Current EMA state per symbol.  Copies of a record cannot change a max, so none are collapsed."""
    return latest_ema_table(valid_ema(ema_records(spark, base)))


def _same(a: F.Column, b: F.Column) -> F.Column:
    # Equality where two NaNs count as equal; Spark's = already does that for doubles.
    return F.coalesce(a == b, F.lit(False))


def ema_continuity_audit(spark: SparkSession, base: str) -> DataFrame:
    """Updates that do not continue the symbol's prior update, and where the state turns NaN.

    A symbol has one update per window, so its ordered history is bounded by
    the covered time span, not by tick volume.  Records without a key form one
    history of their own.
    """
    ema = valid_ema_records(spark, base)
    w = Window.partitionBy("symbol").orderBy("window_start_ms", "log_shard", "log_offset")
    prior_s = F.lag("ema_short", 1, 0.0).over(w)
    prior_l = F.lag("ema_long", 1, 0.0).over(w)
    audited = ema.select("symbol", "window_start_ms", "log_shard", "log_offset",
                         "ema_short", "ema_long", "prev_short", "prev_long",
                         prior_s.alias("exp_short"), prior_l.alias("exp_long"))
    broken = ~(_same(F.col("prev_short"), F.col("exp_short")) & _same(F.col("prev_long"), F.col("exp_long")))
    is_nan = F.isnan("ema_short") | F.isnan("ema_long")
    was_nan = F.isnan("exp_short") | F.isnan("exp_long")
    nan_state = is_nan & ~was_nan
    issues = F.array_compact(F.array(F.when(broken, F.lit("broken_chain")),
                                     F.when(nan_state, F.lit("nan_state"))))
    return (audited.select("symbol", "window_start_ms", "log_shard", "log_offset",
                           F.explode(issues).alias("issue")))


def symbol_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Distinct symbols of the EMA stream in first-seen order.

    First-seen time is an aggregate (partial before the shuffle); the rank
    runs over one row per symbol.
    """
    records = ema_records(spark, base).filter(F.col("symbol_key").isNotNull())
    firsts = records.groupBy(F.col("symbol_key").alias("symbol")).agg(F.min("record_ts").alias("first_seen_ts"))
    ranked = global_row_number(firsts, ["first_seen_ts", "symbol"], "first_seen_rank")
    return ranked.select("symbol", "first_seen_ts", "first_seen_rank")


def symbol_ema_arrays(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's EMA history as one array of (time_ms, ema38, ema100), sorted by time."""
    ema = valid_ema_records(spark, base).filter(F.col("symbol").isNotNull())
    point = F.struct(F.col("window_end_ms").alias("time_ms"), "log_shard", "log_offset",
                     F.col("ema_short").alias("ema38"), F.col("ema_long").alias("ema100"))
    arrays = ema.groupBy("symbol").agg(F.sort_array(F.collect_list(point)).alias("pts"))
    return arrays.select("symbol", F.transform("pts", lambda p: F.struct(
        p["time_ms"].alias("time_ms"), p["ema38"].alias("ema38"), p["ema100"].alias("ema100"))).alias("points"))


def signal_latency_by_symbol(spark: SparkSession, base: str, bucket_ms: int = 1_024) -> DataFrame:
    """Per symbol, mean and 99th percentile (nearest rank) of the delay from window end to EMA update: the slow keys.

    Updates are counted by delay.  Running totals over buckets of delays find the bucket that holds the percentile,
    and those over the at most ``bucket_ms`` delays in it find the value, so no task sorts a symbol's updates.
    """
    delays = small_side(
        valid_ema_records(spark, base).filter(F.col("symbol").isNotNull())
        .select("symbol", (F.col("updated_ms") - F.col("window_end_ms")).alias("delay"))
        .groupBy("symbol", "delay").agg(F.count("*").alias("n"))
        .withColumn("bucket", F.floor(F.col("delay") / bucket_ms)))
    whole = Window.partitionBy("symbol")
    buckets = delays.groupBy("symbol", "bucket").agg(
        F.sum("n").alias("inside"), F.sum(F.col("delay").cast("double") * F.col("n")).alias("total"))
    placed = buckets.select(
        "symbol", "bucket", "inside", F.sum("inside").over(whole).alias("updates"), F.sum("total").over(whole).alias("total"),
        (F.sum("inside").over(whole.orderBy("bucket")) - F.col("inside")).alias("below"))
    rank = F.col("updates") - F.floor(F.col("updates") / 100)
    holding = placed.filter((F.col("below") < rank) & (rank <= F.col("below") + F.col("inside")))
    reached = F.col("below") + F.sum("n").over(whole.orderBy("delay"))
    return (delays.join(holding, ["symbol", "bucket"]).withColumn("reached", reached).filter(F.col("reached") >= rank)
            .groupBy("symbol", "updates", (F.col("total") / F.col("updates")).alias("mean_ms"))
            .agg(F.min("delay").alias("p99_ms")))
