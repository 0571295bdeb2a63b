"""Batch and streaming readers for the landed Parquet tables.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of files).
Readers never name a data folder themselves; the caller passes ``base``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The three message-log landings share this layout.
RECORD_SCHEMA = ("log_shard INT, log_offset BIGINT, record_ts TIMESTAMP, symbol_key STRING, "
                 "payload STRING, received_ts TIMESTAMP")
LINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def table_path(base: str, name: str) -> str:
    """Where a landed table lives under ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(base, name))


def spread_scan(df: DataFrame) -> DataFrame:
    """Guarantee the cluster's default parallelism for per-row heavy work.

    A table stored as a few large row groups scans as a few tasks; when that
    is fewer than the cluster's default parallelism the rows are spread
    round-robin first.  At scale a scan has far more splits than cores and
    this is a no-op.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def read_lines(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A line table (file_name, line_no, line) prepared for text parsing."""
    return spread_scan(read_table(spark, base, name))


def read_table_stream(spark: SparkSession, base: str, name: str, schema: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed table.

    The landing is a folder of Parquet files (or a single file, which is read
    through its parent folder with a file-name filter); each new file is new
    input for the next micro-batch.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return reader.load(path)


def one_per_record(records: DataFrame) -> DataFrame:
    """Collapse landing copies: rows equal in (log_shard, log_offset) are one record.

    Copies of a record are identical rows, so a row-level ``distinct`` keeps
    exactly one per record.  It plans as a hash aggregate on grouping keys
    with map-side combine (no sort, unlike first-value de-duplication).
    """
    return records.distinct()
