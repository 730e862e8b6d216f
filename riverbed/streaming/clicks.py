"""Streaming click pipeline: producer, counter and consumer.

* The producer turns request bodies into click events ``(key, 'click')`` and
  appends them to an events topic folder (exactly-once Parquet sink).
* The counter streams the events topic, keeps a count per user in state and,
  in update mode, publishes only the keys that changed in each batch as text
  records on a changelog folder, one folder per batch id (rewriting a batch's
  folder on replay keeps it idempotent, so a restart never double counts).
* The consumer reads a changelog from its start, skips invalid values and
  keeps each key's latest valid count - the view and its total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from riverbed.operators import clicks as ops
from riverbed.sources.lake import path_exists
from riverbed.streaming.runner import SERVICE_TRIGGER, state_settings, with_trigger

EVENT_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("received_at", TimestampNTZType()),
])
CHANGELOG_SCHEMA = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("batch", LongType()),
])


def start_click_producer(requests: DataFrame, events_out: str, checkpoint: str,
                         trigger: str = SERVICE_TRIGGER) -> StreamingQuery:
    writer = (ops.click_events(requests).writeStream.outputMode("append").format("parquet")
              .option("path", events_out).option("checkpointLocation", checkpoint))
    with state_settings(requests.sparkSession):
        return with_trigger(writer, trigger).start()


def event_stream(spark: SparkSession, events_out: str) -> DataFrame:
    return spark.readStream.schema(EVENT_SCHEMA).parquet(events_out)


def start_click_counter(spark: SparkSession, events: DataFrame, changelog_out: str, checkpoint: str,
                        trigger: str = SERVICE_TRIGGER) -> StreamingQuery:
    counts = ops.clicks_per_user(events)

    def publish(batch: DataFrame, batch_id: int) -> None:
        ops.changelog_records(batch).write.mode("overwrite").parquet(f"{changelog_out}/batch={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    with state_settings(spark):
        return with_trigger(writer, trigger).start()


def read_changelog(spark: SparkSession, changelog_out: str) -> DataFrame:
    """The changelog from its start as records with a per-key order column ``batch``."""
    return spark.read.schema(CHANGELOG_SCHEMA).parquet(changelog_out)


def changelog_view(spark: SparkSession, changelog_out: str) -> DataFrame:
    """Each key's latest valid count on a counter changelog."""
    records = read_changelog(spark, changelog_out).select(
        "key", "value", F.lit(0).alias("partition"), F.col("batch").alias("offset"))
    return ops.latest_counts(ops.parse_counts(records))


def start_count_view(spark: SparkSession, records: DataFrame, view_out: str, checkpoint: str,
                     trigger: str = SERVICE_TRIGGER) -> StreamingQuery:
    """Consume a count changelog stream and keep the latest valid count per key.

    The state holds the greatest-offset valid record per key; each batch
    writes the keys whose latest count changed.
    """
    latest = ops.parse_counts(records).groupBy("key").agg(
        F.max_by(F.struct("offset", "count"), "offset").alias("r"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.select("key", F.col("r.offset").alias("offset"), F.col("r.count").alias("count"))
         .write.mode("overwrite").parquet(f"{view_out}/batch={batch_id}"))

    writer = (latest.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    with state_settings(spark):
        return with_trigger(writer, trigger).start()


VIEW_SCHEMA = StructType([
    StructField("key", StringType()),
    StructField("offset", LongType()),
    StructField("count", LongType()),
    StructField("batch", LongType()),
])


def read_count_view(spark: SparkSession, view_out: str) -> DataFrame:
    """The view as it stands; empty before the first record."""
    if not path_exists(spark, view_out):
        return spark.createDataFrame([], "key string, count long")
    changes = spark.read.schema(VIEW_SCHEMA).parquet(view_out)
    return changes.groupBy("key").agg(F.max_by("count", "batch").alias("count"))


def read_count_total(spark: SparkSession, view_out: str) -> DataFrame:
    """One row with the sum of all latest counts, 0 for an empty view."""
    return ops.total_clicks(read_count_view(spark, view_out))
