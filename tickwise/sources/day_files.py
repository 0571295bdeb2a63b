"""Raw quote day files: positional fields, validity rules, typed ticks.

Lines arrive as a table of (file_name, line_no, line).  Fields are split at
commas outside double quotes in the JVM (see :func:`split_fields`), so the
whole scan stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.parse import (FLOAT_RE, float32_literal, float_literal, split_fields,
                                      trading_time_ms)

# Positions (0-based) of the fields a trade line uses.
SYMBOL, SEC_TYPE, LAST_PRICE, TRADING_TIME, TRADING_DATE = 0, 1, 21, 23, 26
FIELD_COUNT = 40
TICK_FILE_COLUMNS = ["file_name", "line_no", "symbol", "sec_type", "price", "trade_time_ms", "trading_date"]
# Rejection reasons, in the order the rules are applied.
REASONS = ["field_count", "price_missing", "price_invalid", "price_zero", "time_invalid"]


def scan_fields(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(file_name, line_no, n_fields, fields, well_formed) for every line."""
    fields = split_fields(F.col("line"))
    return lines.select("file_name", "line_no", fields.alias("fields"), *keep).select(
        "file_name", "line_no", F.size("fields").cast("int").alias("n_fields"), "fields",
        (F.size("fields") == FIELD_COUNT).alias("well_formed"), *keep)


def classify_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with its typed tick columns and ``reason`` (null when kept)."""
    scanned = scan_fields(lines, keep)
    f = F.col("fields")
    price_text = F.trim(F.get(f, LAST_PRICE))
    time_text = F.get(f, TRADING_TIME)
    t_ms = trading_time_ms(time_text)
    f32 = float32_literal(price_text)
    reason = (F.when(F.col("n_fields") != FIELD_COUNT, F.lit("field_count"))
              .when(price_text == "", F.lit("price_missing"))
              .when(~price_text.rlike(FLOAT_RE) | f32.isNull(), F.lit("price_invalid"))
              .when(f32 == 0.0, F.lit("price_zero"))
              .when(t_ms.isNull(), F.lit("time_invalid")))
    return scanned.select(
        "file_name", "line_no", "fields",
        F.get(f, SYMBOL).alias("symbol"), F.get(f, SEC_TYPE).alias("sec_type"),
        float_literal(price_text).alias("price"), t_ms.alias("trade_time_ms"),
        F.get(f, TRADING_DATE).alias("trading_date"), reason.alias("reason"), *keep)


def kept_ticks(lines: DataFrame, keep_fields: bool = False) -> DataFrame:
    """Valid trade lines as typed ticks; repeated lines stay separate rows."""
    cols = TICK_FILE_COLUMNS + (["fields"] if keep_fields else [])
    return classify_lines(lines).filter(F.col("reason").isNull()).select(*cols)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine view: file, line number, reason and the line itself."""
    return (classify_lines(lines, keep=("line",)).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))
