"""A lasting history of students' grades, kept up to date as enrolment files arrive.

What is stored are the grades as they were sent. Periods follow from these when
read, so a file that arrives late corrects earlier periods, and one that is
processed again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.streaming.runner import SERVICE_TRIGGER, state_settings, with_trigger

STUDENT = ["nom", "filiere"]
SENT = "nom string, filiere string, sent_at timestamp_ntz, place struct<file_id: bigint, line_no: int>, moyenne double"


def latest_of_each_time(sent: DataFrame) -> DataFrame:
    """Of a student's lines with one time, the last by file and line."""
    return sent.groupBy(*STUDENT, "sent_at").agg(F.max("place").alias("place"), F.max_by("moyenne", "place").alias("moyenne"))


def start_grade_history(students: DataFrame, history: str, checkpoint: str, trigger: str = SERVICE_TRIGGER) -> StreamingQuery:
    """Add cleaned student lines with the time ``sent_at`` of their file. A repeated batch replaces its own."""
    def add(batch: DataFrame, batch_id: int) -> None:
        sent = batch.where("nom IS NOT NULL AND filiere IS NOT NULL").select(*STUDENT, "sent_at", F.struct("file_id", "line_no").alias("place"), "moyenne")
        latest_of_each_time(sent).write.mode("overwrite").parquet(f"{history}/batch={batch_id}")

    with state_settings(students.sparkSession):
        return with_trigger(students.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), trigger).start()


def read_grade_history(spark: SparkSession, history: str) -> DataFrame:
    """One row per student and unbroken period with the same grade; ``valid_to`` is NULL for the current one."""
    in_time = Window.partitionBy(*STUDENT).orderBy("sent_at")
    sent = latest_of_each_time(spark.read.schema(SENT).parquet(history).select(*STUDENT, "sent_at", "place", "moyenne"))
    before = F.lag(F.struct("moyenne")).over(in_time)
    periods = sent.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before.moyenne").eqNullSafe(F.col("moyenne")))
    return periods.select(*STUDENT, "moyenne", F.col("sent_at").alias("valid_from"), F.lead("sent_at").over(in_time).alias("valid_to"))
