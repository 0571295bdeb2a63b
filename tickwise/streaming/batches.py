"""Append-only, batch-versioned folders for streaming jobs.

A micro-batch writes every table it produces into a fresh attempt folder
(``<table>/v=<batch>/attempt=<id>``) and then appends one row to a commit
log.  Readers take, per batch, the newest committed attempt.  A batch that
is executed again after a failure or a restart writes a new attempt instead
of deleting the old one, so nothing is ever removed and a half-written
attempt is never read.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_COMMITS = "version BIGINT, attempt STRING, committed_ns BIGINT"


class BatchStore:
    """Tables written per batch under ``root`` with one shared commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.commit_path = os.path.join(root, "_commits")

    @staticmethod
    def new_attempt() -> str:
        # A letter first keeps partition discovery from reading the id as a number.
        return "a" + uuid.uuid4().hex[:16]

    def folder(self, table: str, version: int, attempt: str) -> str:
        return os.path.join(self.root, table, f"v={version}", f"attempt={attempt}")

    def write(self, df: DataFrame, table: str, version: int, attempt: str, fmt: str = "parquet",
              **options) -> None:
        df.write.format(fmt).options(**options).save(self.folder(table, version, attempt))

    def commit(self, version: int, attempt: str) -> None:
        self.spark.createDataFrame([(version, attempt, time.time_ns())], _COMMITS).write.mode("append").parquet(
            self.commit_path)

    def commits(self) -> DataFrame:
        """The newest committed attempt of every version."""
        try:
            log = self.spark.read.schema(_COMMITS).parquet(self.commit_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise  # an unreadable log must not pass for an empty one
            return self.spark.createDataFrame([], _COMMITS)
        newest = Window.partitionBy("version").orderBy(F.desc("committed_ns"))
        return log.withColumn("_r", F.row_number().over(newest)).filter("_r = 1").drop("_r")

    def latest(self, before: int | None = None) -> tuple[int, str] | None:
        log = self.commits()
        if before is not None:
            log = log.filter(F.col("version") < before)
        row = log.orderBy(F.desc("version")).select("version", "attempt").first()
        return None if row is None else (row.version, row.attempt)

    def read(self, table: str, schema: str, ref: tuple[int, str] | None) -> DataFrame:
        """One committed version of a table (empty with ``schema`` when there is none)."""
        if ref is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.folder(table, *ref))

    def read_all(self, table: str) -> DataFrame:
        """Every committed batch of an append-style table."""
        data = self.spark.read.parquet(os.path.join(self.root, table))
        keep = self.commits().select(F.col("version").alias("v"), "attempt")
        return data.join(F.broadcast(keep), ["v", "attempt"], "left_semi").drop("v", "attempt")
