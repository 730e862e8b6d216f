"""Results of the text, weather and click jobs published as keyed text records on topics.

Each function that makes records works on a stream and gives ``topic``, ``key``
and ``value``. A publisher sends every batch to a message broker or to a folder.
It resumes from its checkpoint. The batch that an interruption cut off is sent
again: a folder replaces it, and a broker's readers may see its records twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.operators import clicks, text, weather
from riverbed.streaming.runner import SERVICE_TRIGGER, state_settings, with_trigger

TEXT_TOPICS = {text.CLEAN: "text-clean", text.DEAD_LETTER: "text-dead-letter"}
AVERAGES_TOPIC = "station-averages"
COUNTS_TOPIC = "click-counts"
RECORD = "topic string, key string, value string, batch long"


def _records(rows: DataFrame, topic: Column, key: str, value: str) -> DataFrame:
    return rows.select(topic.alias("topic"), F.col(key).alias("key"), F.col(value).alias("value"))


def text_records(messages: DataFrame) -> DataFrame:
    """Every message, normalized, for the clean or the dead-letter topic."""
    topic = F.when(F.col("route") == text.CLEAN, TEXT_TOPICS[text.CLEAN]).otherwise(TEXT_TOPICS[text.DEAD_LETTER])
    return _records(text.text_routes(messages), topic, "key", "normalized")


def average_records(lines: DataFrame) -> DataFrame:
    """The formatted means of each station with hot readings."""
    averages = weather.station_averages(weather.fahrenheit(weather.hot_readings(weather.weather_parse(lines))))
    return _records(weather.changelog_view(averages), F.lit(AVERAGES_TOPIC), "key", "value")


def count_records(requests: DataFrame) -> DataFrame:
    """Each user's count of clicks."""
    counts = clicks.changelog_records(clicks.clicks_per_user(clicks.click_events(requests)))
    return _records(counts, F.lit(COUNTS_TOPIC), "key", "value")


def to_broker(servers: str) -> Callable[[DataFrame, int], None]:
    """Send batches to the Kafka topics that their records name."""
    def send(batch: DataFrame, batch_id: int) -> None:
        batch.write.format("kafka").option("kafka.bootstrap.servers", servers).save()

    return send


def to_folder(path: str) -> Callable[[DataFrame, int], None]:
    """Keep batches as Parquet, one folder for each."""
    def send(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return send


def start_publisher(records: DataFrame, send: Callable[[DataFrame, int], None], checkpoint: str,
                    trigger: str = SERVICE_TRIGGER) -> StreamingQuery:
    """Publish new records, and of running means and counts those that changed."""
    writer = records.writeStream.outputMode("update").foreachBatch(send).option("checkpointLocation", checkpoint)
    with state_settings(records.sparkSession):
        return with_trigger(writer, trigger).start()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records in a publisher's folder, with the number of their batch."""
    return spark.read.schema(RECORD).parquet(path)


def last_records(records: DataFrame) -> DataFrame:
    """The last record of each key."""
    return records.groupBy("topic", "key").agg(F.max_by("value", "batch").alias("value"))
