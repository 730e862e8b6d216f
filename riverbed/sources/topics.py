"""Keyed record topics: offset, partition, timestamp, key and value.

A topic is read either from Kafka or from a folder of Parquet files holding
records with the same five columns (how topics are exported to and replayed
from a lake). Both give the same frame, so every job runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from riverbed.sources.tables import stream_table
from riverbed.streaming.runner import SERVICE_TRIGGER, with_trigger

TOPIC_SCHEMA = StructType([
    StructField("offset", LongType()),
    StructField("partition", IntegerType()),
    StructField("ts", TimestampNTZType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
])


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the records of a topic folder, oldest file first."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str = "earliest") -> DataFrame:
    """The same five columns from a Kafka topic, key and value read as UTF-8 text."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(
        F.col("offset"), F.col("partition"),
        F.col("timestamp").cast("timestamp_ntz").alias("ts"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def table_topic_stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A stored topic table replayed as a stream."""
    return stream_table(spark, tables_dir, table, TOPIC_SCHEMA)


def start_kafka_publisher(records: DataFrame, servers: str, topic: str, checkpoint: str,
                          trigger: str = SERVICE_TRIGGER, output_mode: str = "append") -> StreamingQuery:
    """Publish a stream's ``key`` and ``value`` texts to a Kafka topic; a restart resumes from ``checkpoint``."""
    writer = (records.select("key", "value").writeStream.outputMode(output_mode).format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()
