"""Kafka streaming source for the CDC topics. Requires the spark-sql-kafka package on the classpath."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.messages import TOPICS

_MESSAGES_PER_BATCH = 20_000_000


def read_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the three topics from the earliest offsets in bounded batches, passing `options` to the Kafka source."""
    default_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(TOPICS),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(_MESSAGES_PER_BATCH),
    }
    return as_messages(
        spark.readStream.format("kafka")
        .options(**{**default_options, **(options or {})})
        .load()
    )


def as_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message archive schema."""
    return records.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("log_offset"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
        F.col("timestamp").alias("broker_time"),
    )
