"""Live message logs (Kafka topics) as the same columns as the landed tables.

``log_stream`` maps a topic's records to (log_shard, log_offset, record_ts,
symbol_key, payload, received_ts), so every job and streaming consumer runs
unchanged on the live log.  ``publish`` writes keyed records (``key``,
``value``) back to a topic.  Both need Spark's Kafka connector on the
classpath (``spark-sql-kafka``); without it Spark reports the missing data
source when the stream starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def log_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream of landed-log rows; ``received_ts`` is when the micro-batch read it."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(F.col("partition").alias("log_shard"), F.col("offset").alias("log_offset"),
                      F.col("timestamp").alias("record_ts"), F.col("key").cast("string").alias("symbol_key"),
                      F.col("value").cast("string").alias("payload"), F.current_timestamp().alias("received_ts"))


def publish(records: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Write a stream of (key, value) records to a topic, keyed so a symbol stays in one partition."""
    return (records.select(F.col("key").cast("string"), F.col("value").cast("string"))
            .writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
