"""Streaming weather analysis: running means per station published as a changelog.

Parsed hot readings feed a streaming aggregation in update mode, so each
micro-batch emits only the stations whose means changed. Every batch's changed
messages are written under their batch id (overwriting that batch's folder
keeps a replayed batch idempotent); the latest message per station is the
changelog's current view. Aggregation state and source progress live in the
checkpoint, so a restart resumes with the running state intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from riverbed.operators import weather as ops
from riverbed.streaming.runner import SERVICE_TRIGGER, state_settings, with_trigger

CHANGELOG_SCHEMA = StructType([
    StructField("station", StringType()),
    StructField("count", LongType()),
    StructField("avg_temperature_f", DoubleType()),
    StructField("avg_humidity", DoubleType()),
    StructField("message", StringType()),
    StructField("batch", LongType()),
])


def start_weather_analysis(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str,
                           trigger: str = SERVICE_TRIGGER) -> StreamingQuery:
    averages = ops.station_averages(ops.fahrenheit(ops.hot_readings(ops.weather_parse(lines))))

    def publish(batch: DataFrame, batch_id: int) -> None:
        ops.with_message(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = (averages.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    with state_settings(spark):
        return with_trigger(writer, trigger).start()


def latest_messages(spark: SparkSession, out: str) -> DataFrame:
    """The current value per station: the row of its latest batch."""
    log = spark.read.schema(CHANGELOG_SCHEMA).parquet(out)
    latest = log.groupBy("station").agg(F.max_by(F.struct(*[c for c in log.columns if c != "station"]),
                                                 F.col("batch")).alias("r"))
    return latest.select("station", "r.count", "r.avg_temperature_f", "r.avg_humidity", "r.message")
