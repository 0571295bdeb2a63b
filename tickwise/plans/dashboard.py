"""Dashboard jobs: watchlists, chart series, feed messages, alert lines, advisory counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.parse import DECIMAL_ONLY_RE, epoch_ms, long_integer
from tickwise.functions.timefmt import utc_clock, utc_date
from tickwise.operators.decode import valid_ema
from tickwise.operators.joins import small_side
from tickwise.operators.signals import advisory
from tickwise.session import checkpoint_root
from tickwise.plans.ema_log import ema_records, latest_ema_table, valid_ema_records
from tickwise.sources.tables import one_per_record, read_table


def observed_advisories(spark: SparkSession, base: str, log: str = "advisory_records") -> DataFrame:
    """Records of an advisory log once each, null payloads skipped, payload as written."""
    return one_per_record(read_table(spark, base, log).filter(F.col("payload").isNotNull()))


def watched_symbols(spark: SparkSession, base: str) -> DataFrame:
    """(viewer, symbol) pairs a viewer has ticked; symbol trimmed of blanks, case kept."""
    entries = read_table(spark, base, "watch_entries")
    return (entries.filter((F.col("checked") == F.lit(True)) & F.col("symbol").isNotNull())
            .select("viewer", F.trim("symbol").alias("symbol"))
            .dropDuplicates(["viewer", "symbol"]))


def chart_series(spark: SparkSession, base: str) -> DataFrame:
    """EMA38 and EMA100 points of each watched symbol, per viewer."""
    watched = small_side(watched_symbols(spark, base))
    ema = valid_ema_records(spark, base)
    joined = ema.join(watched, "symbol")
    series = F.explode(F.array(
        F.struct(F.concat(F.col("symbol"), F.lit(" EMA38")).alias("label"), F.col("ema_short").alias("y")),
        F.struct(F.concat(F.col("symbol"), F.lit(" EMA100")).alias("label"), F.col("ema_long").alias("y")),
    ))
    return (joined.select("viewer", "log_shard", "log_offset", F.col("window_end_ms").alias("x_ms"),
                          series.alias("p"))
            .select("viewer", "p.label", "log_shard", "log_offset", "x_ms", "p.y"))


def watchlist_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Advisories of the symbols each viewer watches, with the advisory's time."""
    watched = small_side(watched_symbols(spark, base))
    adv = observed_advisories(spark, base)
    joined = adv.join(watched, adv["symbol_key"] == watched["symbol"])
    return joined.select("viewer", watched["symbol"], F.col("payload").alias("advisory"),
                         epoch_ms(F.col("record_ts")).alias("alert_ms"), "log_shard", "log_offset")


def watchlist_latest(spark: SparkSession, base: str) -> DataFrame:
    """Current EMA values of every watched symbol, null where the symbol has none."""
    watched = watched_symbols(spark, base)
    latest = latest_ema_table(valid_ema(ema_records(spark, base))).select(
        "symbol", "ema_short", "ema_long", "window_end_ms")
    return watched.join(latest, "symbol", "left").select(
        "viewer", "symbol", "ema_short", "ema_long", "window_end_ms")


def advisory_counts(spark: SparkSession, base: str) -> DataFrame:
    """BUY and SELL advisories per symbol and UTC trading day; other payloads ignored."""
    adv = read_table(spark, base, "advisory_records").filter(
        F.col("payload").isin("BUY", "SELL") & F.col("symbol_key").isNotNull())
    adv = one_per_record(adv)
    return (adv.groupBy(F.col("symbol_key").alias("symbol"), utc_date(F.col("record_ts")).alias("trade_date"))
            .agg(F.count_if(F.col("payload") == "BUY").alias("buys"),
                 F.count_if(F.col("payload") == "SELL").alias("sells")))


def advisory_alert_lines(spark: SparkSession, base: str) -> DataFrame:
    """One readable line per advisory: ``Time: HH:mm:ss - <symbol>: <advisory>`` (UTC)."""
    adv = observed_advisories(spark, base)
    line = F.format_string("Time: %s - %s: %s", utc_clock(epoch_ms(F.col("record_ts"))),
                           F.coalesce(F.col("symbol_key"), F.lit("")), F.col("payload"))
    return adv.select("log_shard", "log_offset", F.col("symbol_key").alias("symbol"),
                      F.col("payload").alias("advisory"), epoch_ms(F.col("record_ts")).alias("alert_ms"),
                      line.alias("line"))


def _json_number(text: F.Column) -> F.Column:
    """A payload field as a JSON number: null unless it is a finite decimal number."""
    value = F.when(text.rlike(DECIMAL_ONLY_RE), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def ema_feed(ema: DataFrame) -> DataFrame:
    """EMA records (deduplicated, null payloads dropped) to ``ema`` feed messages."""
    parts = F.split(F.col("payload"), ",", -1)
    msg = F.to_json(F.struct(F.lit("ema").alias("topic"), F.col("symbol_key").alias("symbol"),
                             _json_number(F.get(parts, 0)).alias("ema38"),
                             _json_number(F.get(parts, 2)).alias("ema100"),
                             long_integer(F.get(parts, 6)).alias("time")),
                    {"ignoreNullFields": "false"})
    return ema.select(F.lit("ema").alias("topic"), "log_shard", "log_offset",
                      F.col("symbol_key").alias("symbol"), msg.alias("message"))


def advisory_feed(adv: DataFrame) -> DataFrame:
    """Advisory records (deduplicated, null payloads dropped) to ``advisory`` feed messages."""
    msg = F.to_json(F.struct(F.lit("advisory").alias("topic"), F.col("symbol_key").alias("symbol"),
                             F.col("payload").alias("advisory"),
                             epoch_ms(F.col("record_ts")).alias("timestamp")),
                    {"ignoreNullFields": "false"})
    return adv.select(F.lit("advisory").alias("topic"), "log_shard", "log_offset",
                      F.col("symbol_key").alias("symbol"), msg.alias("message"))


def dashboard_feed_job(spark: SparkSession, base: str) -> DataFrame:
    """All dashboard messages of both result logs, one per record, from the beginning."""
    ema = one_per_record(ema_records(spark, base).filter(F.col("payload").isNotNull()))
    return ema_feed(ema).unionByName(advisory_feed(observed_advisories(spark, base)))


def advisory_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Match published advisories with those the EMA updates imply.

    ``signal_records`` is the advisory log of the run that published ``ema_records``.
    An expected advisory (from an EMA update) is matched by an observed
    record of the same symbol and advisory whose time falls in the update's
    window.  Both sides are put in one order of time: an expected row looks
    ahead to the first observed time from its window's start on, an observed
    row back to the latest end of the windows begun by then.  No pairs arise,
    however long a window is.
    """
    expected = valid_ema_records(spark, base).withColumn("advisory", advisory()).filter(F.col("advisory").isNotNull())
    observed = observed_advisories(spark, base, "signal_records")
    no_time = F.lit(None).cast("bigint")
    both = expected.select(
        F.lit("ema").alias("source"), "log_shard", "log_offset", "symbol", "advisory", "window_end_ms",
        F.col("window_start_ms").alias("at"), no_time.alias("seen_ms")).unionByName(observed.select(
            F.lit("advisory").alias("source"), "log_shard", "log_offset", F.col("symbol_key").alias("symbol"),
            F.col("payload").alias("advisory"), no_time.alias("window_end_ms"),
            epoch_ms(F.col("record_ts")).alias("at"), epoch_ms(F.col("record_ts")).alias("seen_ms")))
    # At equal times windows come first, as they hold their start.
    in_time = Window.partitionBy("symbol", "advisory").orderBy("at", F.desc("source"))
    next_seen = F.min("seen_ms").over(in_time.rowsBetween(0, Window.unboundedFollowing))
    last_end = F.max("window_end_ms").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    known = F.col("symbol").isNotNull()
    status = F.when(F.col("source") == "ema", F.when(known & (next_seen < F.col("window_end_ms")), "matched").otherwise(
        "missing")).when(~known | last_end.isNull() | (last_end <= F.col("at")), "unexpected")
    return both.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "source", "log_shard", "log_offset", "symbol", "advisory", "window_end_ms", "status")
