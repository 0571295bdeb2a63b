"""Land raw text files (quote day files, latency logs) as (file_name, line_no, line).

Text scans carry no row index, and a large file is read as several splits.
Each split's lines are contiguous inside one task, so a line's index within
its split is ``monotonically_increasing_id`` minus the split's smallest id;
a tiny table of per-split line counts, ordered by split start within each
file, gives every split's first line number.  Whole files are never loaded
into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators.joins import small_side


def land_text_files(spark: SparkSession, paths: str | list[str], root: str | None = None) -> DataFrame:
    """Every line of the files under ``paths`` with its 1-based line number.

    ``file_name`` is the path relative to ``root`` when given (as the landed
    tables name files), else the full path.
    """
    scan = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    splits = scan.groupBy("path", "_split").agg(F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "_split", "_first_id",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    lines = scan.join(small_side(offsets), ["path", "_split"])
    line_no = F.col("_offset") + (F.col("_id") - F.col("_first_id")) + 1
    name = F.col("path")
    if root is not None:
        prefix = root.rstrip("/") + "/"
        name = F.regexp_replace(name, "^(file:)?/*" + _escape(prefix.lstrip("/")), "")
    return lines.select(name.alias("file_name"), line_no.cast("bigint").alias("line_no"), "line")


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
