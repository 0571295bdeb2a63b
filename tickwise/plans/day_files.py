"""Jobs over raw quote day files: landing, validation, replay, distribution, signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.parse import first_field
from tickwise.functions.timefmt import utc_midnight_ms
from tickwise.operators.bars import MINUTE_MS, window_closes
from tickwise.operators.ema import SIGNAL_COLUMNS, ema_signals
from tickwise.operators.ranking import global_row_number
from tickwise.session import checkpoint_root
from tickwise.sources.day_files import (LAST_PRICE, SEC_TYPE, SYMBOL, TICK_FILE_COLUMNS, TRADING_DATE,
                                        classify_lines, kept_ticks, rejected_lines, scan_fields)
from tickwise.sources.tables import read_lines

# Replay clock: the first gap of a file is measured from 07:00:00.000.
SESSION_OPEN_MS = 7 * 3_600_000
STATIC_GAP_MS = 60_000
DEFAULT_BLOCK = 1 << 20


def tick_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw day-file lines, spread over the cluster's parallelism for parsing."""
    return read_lines(spark, base, "tick_lines")


def scan_tick_csv(spark: SparkSession, base: str) -> DataFrame:
    """Every raw line as positional string fields with its field count."""
    return scan_fields(tick_lines(spark, base))


def ingest_tick_files(spark: SparkSession, base: str) -> DataFrame:
    """Valid trade lines of all day files as typed ticks."""
    return kept_ticks(tick_lines(spark, base))


def write_ingested(spark: SparkSession, base: str, out_dir: str) -> tuple[str, str]:
    """Land the clean tick table and quarantine rejected lines with file, line number and reason."""
    lines = tick_lines(spark, base)
    classified = classify_lines(lines, keep=("line",)).persist()
    ticks_path, rejects_path = f"{out_dir}/file_ticks", f"{out_dir}/file_rejects"
    classified.filter(F.col("reason").isNull()).select(*TICK_FILE_COLUMNS).write.parquet(ticks_path)
    (classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
     .write.parquet(rejects_path))
    classified.unpersist()
    return ticks_path, rejects_path


def quarantined_lines(spark: SparkSession, base: str) -> DataFrame:
    """Rejected day-file lines with file, line number, reason and text."""
    return rejected_lines(tick_lines(spark, base))


def tick_reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Lines per file and outcome: kept, or the first validity rule the line fails."""
    classified = classify_lines(tick_lines(spark, base))
    return (classified.groupBy("file_name", F.coalesce(F.col("reason"), F.lit("kept")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("lines")))


def replay_schedule(ticks: DataFrame, speed: int = 1, static: bool = False, start_ms: int = 0,
                    block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``gap_ms`` and ``replay_offset_ms`` (the sum of the delays of the file's earlier kept lines).

    Each line's delay is its trading-time gap to the previous kept line (the
    first measured from 07:00) integer-divided by ``speed``, or a fixed
    minute divided by ``speed`` in static mode.  The prefix sum runs per
    block of line numbers (bounded tasks) and a tiny per-block table carries
    the previous block's last time and running offset, so one large file is
    never a single task.
    """
    if speed < 1:
        raise ValueError("speed must be a positive integer")
    blk = ticks.withColumn("_blk", F.floor(F.col("line_no") / F.lit(block_size)))
    w = Window.partitionBy("file_name", "_blk").orderBy("line_no")
    local = blk.withColumn("_prev_t", F.lag("trade_time_ms").over(w))
    if static:
        local = local.withColumn("_delay_local", F.when(F.col("_prev_t").isNotNull(),
                                                        F.lit(STATIC_GAP_MS // speed)))
    else:
        local = local.withColumn("_delay_local", F.floor(
            F.abs(F.col("trade_time_ms") - F.col("_prev_t")) / F.lit(speed)).cast("bigint"))
    summary = local.groupBy("file_name", "_blk").agg(
        F.min_by("trade_time_ms", "line_no").alias("_first_t"),
        F.max_by("trade_time_ms", "line_no").alias("_last_t"),
        F.coalesce(F.sum("_delay_local"), F.lit(0)).alias("_local_sum"))
    wb = Window.partitionBy("file_name").orderBy("_blk")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.coalesce(F.lag("_last_t").over(wb), F.lit(SESSION_OPEN_MS))
    first_delay = (F.lit(STATIC_GAP_MS // speed) if static
                   else F.floor(F.abs(F.col("_first_t") - prev_last) / F.lit(speed)).cast("bigint"))
    blocks = summary.select("file_name", "_blk", first_delay.alias("_first_delay"), "_local_sum",
                            prev_last.alias("_block_prev_t"))
    blocks = blocks.select("file_name", "_blk", "_first_delay", "_block_prev_t", F.coalesce(
        F.sum(F.col("_first_delay") + F.col("_local_sum")).over(before), F.lit(0)).alias("_block_offset"))
    joined = local.join(blocks, ["file_name", "_blk"])
    delay = F.coalesce(F.col("_delay_local"), F.col("_first_delay"))
    within = F.coalesce(F.sum(delay).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    prev_t = F.coalesce(F.col("_prev_t"), F.col("_block_prev_t"))
    return (joined.withColumn("replay_offset_ms", F.col("_block_offset") + within)
            .withColumn("gap_ms", F.abs(F.col("trade_time_ms") - prev_t))
            .drop("_blk", "_prev_t", "_delay_local", "_first_delay", "_block_offset", "_block_prev_t"))


def replay_tick_files(spark: SparkSession, base: str, speed: int = 1, static: bool = False,
                      start_ms: int = 0, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Keyed wire records of the kept lines with their replay offsets, as the feed publishes them."""
    ticks = kept_ticks(tick_lines(spark, base), keep_fields=True)
    # Only the fields of the payload travel through the schedule's shuffles.
    sent = sorted((SYMBOL, SEC_TYPE, LAST_PRICE, TRADING_DATE))
    ticks = ticks.withColumn("fields", F.filter("fields", lambda _, at: at.isin(*sent)))
    timed = replay_schedule(ticks, speed, static, start_ms, block_size)
    symbol, sec_type, price, date = (F.get("fields", sent.index(k)) for k in (SYMBOL, SEC_TYPE, LAST_PRICE, TRADING_DATE))
    payload = F.concat_ws(",", symbol, sec_type, price,
                          (F.lit(start_ms) + F.col("replay_offset_ms")).cast("string"),
                          F.coalesce(date, F.lit("")))
    return timed.select("file_name", "line_no", F.col("symbol").alias("symbol_key"), payload.alias("payload"),
                        "replay_offset_ms")


def publish_replay(records: DataFrame, out_dir: str) -> str:
    """Write replay records keyed by symbol to a folder, ordered by replay time within each file."""
    path = f"{out_dir}/replayed_ticks"
    (records.select(F.col("symbol_key").alias("key"), F.col("payload").alias("value"), "file_name",
                    "line_no", "replay_offset_ms")
     .repartition("key").sortWithinPartitions("replay_offset_ms", "file_name", "line_no")
     .write.parquet(path))
    return path


def symbol_distribution(lines: DataFrame) -> DataFrame:
    """Rows per first-field ID over all lines except each file's header and blank lines."""
    ids = (lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
           .select(first_field(F.col("line")).alias("id"))
           .filter(F.col("id") != ""))
    # One row per ID: materialised once, so the total and the shares read the same counts.
    checkpoint_root(lines.sparkSession)
    counts = ids.groupBy("id").agg(F.count(F.lit(1)).alias("count")).checkpoint(eager=True)
    total = counts.agg(F.sum("count")).first()[0] or 0
    shares = counts.withColumn("percentage", F.col("count") / F.lit(total) * 100.0)
    return global_row_number(shares, [F.desc("count"), F.asc("id")], "rank").select("id", "count", "percentage", "rank")


def symbol_distribution_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows per first-field ID over all day files, with share and rank."""
    return symbol_distribution(tick_lines(spark, base))


def write_distribution(dist: DataFrame, path: str) -> str:
    """Save the distribution as headed CSV, ordered by rank across part files."""
    (dist.select(F.col("id").alias("ID"), F.col("count").alias("Count"),
                 F.col("percentage").alias("Percentage"), F.col("rank").alias("Rank"))
     .orderBy("Rank").write.option("header", True).csv(path))
    return path


def top_ids(dist: DataFrame, k: int = 10) -> DataFrame:
    """The k top-ranked IDs."""
    return dist.filter(F.col("rank") <= k).orderBy("rank")


def file_signals(spark: SparkSession, base: str, size_minutes: int = 5,
                 date_format: str = "dd-MM-yyyy") -> DataFrame:
    """Signal rules straight over raw day files, windowed on trading date and time."""
    ticks = kept_ticks(tick_lines(spark, base))
    day_ms = utc_midnight_ms(F.col("trading_date"), date_format)
    timed = ticks.withColumn("event_ms", day_ms + F.col("trade_time_ms")).filter(F.col("event_ms").isNotNull())
    closes = window_closes(timed, size_minutes * MINUTE_MS, time_col="event_ms", order_time="event_ms",
                           tie_cols=("file_name", "line_no"))
    return ema_signals(closes).select(*SIGNAL_COLUMNS)


def top_ten_ids(spark: SparkSession, base: str) -> DataFrame:
    """The ten top-ranked IDs of the raw-row distribution."""
    return top_ids(symbol_distribution(tick_lines(spark, base)), 10)
