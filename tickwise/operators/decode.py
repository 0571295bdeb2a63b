"""Decoding of the tick and EMA message-log payloads into typed columns.

Each payload is validated by one anchored regular expression over the whole
text and then split once; typed values are plain casts of the parts.  Keeping
the per-row expressions this small keeps whole-stage code generation compact
even when downstream predicates reference the decoded columns many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.parse import FLOAT_BODY_RE

TICK_COLUMNS = ["log_shard", "log_offset", "record_ts", "symbol", "sec_type", "price",
                "trade_time_ms", "trading_date", "valid"]
EMA_VALUE_COLUMNS = ["ema_short", "prev_short", "ema_long", "prev_long",
                     "updated_ms", "window_start_ms", "window_end_ms"]
EMA_COLUMNS = ["log_shard", "log_offset", "symbol"] + EMA_VALUE_COLUMNS + ["valid"]

_INT = r"[+-]?[0-9]+"
# symbol,sec_type,price,trade_time_ms[,...] after trailing empty fields are dropped;
# blanks may surround the price.
TICK_PAYLOAD_RE = rf"^[^,]*,[^,]*, *{FLOAT_BODY_RE} *,{_INT}(?s:,.*)?\z"
# Exactly seven fields: four floating-point literals, then three integers.
EMA_PAYLOAD_RE = rf"^{FLOAT_BODY_RE},{FLOAT_BODY_RE},{FLOAT_BODY_RE},{FLOAT_BODY_RE},{_INT},{_INT},{_INT}\z"


def decode_ticks(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode ``symbol,sec_type,price,trade_time_ms[,trading_date,...]`` payloads.

    A payload decodes when, after dropping trailing empty fields, it has at
    least four fields, field 3 is a floating-point literal (blanks around it
    allowed) and field 4 a 64-bit integer.  ``symbol`` is always the record
    key.  Extra columns named in ``keep`` are carried through.
    """
    stripped = F.regexp_replace(F.col("payload"), r",+\z", "")
    staged = records.select(
        "log_shard", "log_offset", "record_ts", F.col("symbol_key").alias("symbol"), *keep,
        F.coalesce(stripped.rlike(TICK_PAYLOAD_RE), F.lit(False)).alias("_shape"),
        F.split(stripped, ",", -1).alias("_p"))
    trade = F.get("_p", 3).try_cast("bigint")
    valid = F.col("_shape") & trade.isNotNull()
    typed = staged.select(
        "log_shard", "log_offset", "record_ts", "symbol", *keep, valid.alias("valid"),
        F.get("_p", 1).alias("_sec"), F.trim(F.get("_p", 2)).try_cast("double").alias("_price"),
        trade.alias("_trade"), F.when(F.size("_p") >= 5, F.get("_p", 4)).alias("_date"))
    return typed.select(
        "log_shard", "log_offset", "record_ts", "symbol",
        F.when(F.col("valid"), F.col("_sec")).alias("sec_type"),
        F.when(F.col("valid"), F.col("_price")).alias("price"),
        F.when(F.col("valid"), F.col("_trade")).alias("trade_time_ms"),
        F.when(F.col("valid"), F.col("_date")).alias("trading_date"),
        "valid", *keep)


def valid_ticks(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded ticks that can enter windowing: payload decodes and key is present."""
    return decode_ticks(records, keep).filter(F.col("valid") & F.col("symbol").isNotNull())


def decode_ema(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode seven-field EMA payloads.

    Exactly seven comma-separated fields: four floating-point literals then
    three 64-bit integers.  Otherwise ``valid`` is false and the typed
    columns are null.
    """
    staged = records.select(
        "log_shard", "log_offset", F.col("symbol_key").alias("symbol"), *keep,
        F.coalesce(F.col("payload").rlike(EMA_PAYLOAD_RE), F.lit(False)).alias("_shape"),
        F.split(F.col("payload"), ",", -1).alias("_p"))
    doubles = [F.get("_p", i).try_cast("double") for i in range(4)]
    longs = [F.get("_p", i).try_cast("bigint") for i in range(4, 7)]
    valid = F.col("_shape")
    for c in longs:
        valid = valid & c.isNotNull()
    typed = staged.select("log_shard", "log_offset", "symbol", *keep, valid.alias("valid"),
                          *[c.alias(f"_{n}") for c, n in zip(doubles + longs, EMA_VALUE_COLUMNS)])
    return typed.select("log_shard", "log_offset", "symbol",
                        *[F.when(F.col("valid"), F.col(f"_{n}")).alias(n) for n in EMA_VALUE_COLUMNS],
                        "valid", *keep)


def valid_ema(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded EMA updates whose seven fields parsed."""
    return decode_ema(records, keep).filter("valid")
