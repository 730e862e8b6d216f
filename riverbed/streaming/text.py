"""Streaming text cleaning: every record routed to a clean or a dead-letter output.

The routed records go to one append-only Parquet sink partitioned by route,
so ``route=clean`` and ``route=dead_letter`` are the two outputs; the sink's
commit log and the source checkpoint make each record land in exactly one of
them once, and a restart resumes after the last committed batch. The
block-list variant re-reads the word table in every micro-batch, so edits to
the list apply to later batches without a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from riverbed.operators import text as ops
from riverbed.streaming.runner import SERVICE_TRIGGER, with_trigger

ROUTED_SCHEMA = StructType([
    StructField("offset", LongType()),
    StructField("key", StringType()),
    StructField("normalized", StringType()),
    StructField("reason", StringType()),
    StructField("route", StringType()),
])


def start_text_cleaning(records: DataFrame, out: str, checkpoint: str,
                        trigger: str = SERVICE_TRIGGER) -> StreamingQuery:
    writer = (ops.text_routes(records).writeStream.outputMode("append").format("parquet")
              .partitionBy("route").option("path", out).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def read_routed(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.schema(ROUTED_SCHEMA).parquet(out)
            .select("offset", "key", "normalized", "route", "reason"))


def start_blocklist_cleaning(spark: SparkSession, records: DataFrame, read_words, out: str,
                             checkpoint: str, trigger: str = SERVICE_TRIGGER, since: str | None = None) -> StreamingQuery:
    """Validate each batch against the current block list; ``read_words()`` returns the word table.

    ``since`` names that table's column with the time from which a word is in force.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = ops.text_blocklist_validate(batch, read_words(), since)
        # overwriting the batch's own folder keeps a replayed batch idempotent
        checked.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = (records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


BLOCKLIST_SCHEMA = StructType([
    StructField("offset", LongType()),
    StructField("normalized", StringType()),
    StructField("is_valid", BooleanType()),
    StructField("reason", StringType()),
])


def read_blocklist_checked(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(BLOCKLIST_SCHEMA).parquet(out).select(*BLOCKLIST_SCHEMA.fieldNames())
