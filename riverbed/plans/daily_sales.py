"""Sales booked day by day: each run adds the files landed on one day, and no file counts twice.

The books are append-only tables partitioned by day: the revenue of each
accepted file by city, and the rejected files with their reason. A run leaves
out the files that the books hold already, so it can be repeated after a
failure, or when more files of its day have come.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators import sales as ops
from riverbed.operators.zones import REJECTED, accepted_lines
from riverbed.session import work_dir
from riverbed.sources.lake import path_exists
from riverbed.sources.tables import write_once

REVENUE = "file_id long, ville string, n_lines long, revenue double, day date"
REJECTIONS = "file_id long, path string, reason string, n_bad_lines long, day date"


def _book(spark: SparkSession, books: str, name: str, schema: str) -> DataFrame:
    path = f"{books}/{name}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def landed_on(listing: DataFrame) -> DataFrame:
    """Raw sales files of a listing with the ``day`` they landed on."""
    return ops.sales_files(listing).withColumn("day", F.to_date("modified_at"))


def book_day(listing: DataFrame, lines: DataFrame, books: str, day: date) -> None:
    """Add the sales files landed on ``day`` to the books.

    ``lines`` has the lines of landed files with their ``day``. Stored in
    partitions by day, only those of this day are read.
    """
    spark = listing.sparkSession
    today = F.col("day") == F.lit(day)
    files = landed_on(listing).where(today)
    for name, schema in (("revenue", REVENUE), ("rejections", REJECTIONS)):
        files = files.join(_book(spark, books, name, schema).where(today).select("file_id"), "file_id", "left_anti")
    todays = lines.where(today)
    validation = write_once(ops.validate_files(files, todays), f"{work_dir(spark, 'sales-day')}/validation")
    rejected = validation.where(F.col("status") == REJECTED).select("file_id", "path", "reason", "n_bad_lines")
    revenue = (ops.amounts(accepted_lines(validation, todays)).groupBy("file_id", "ville")
               .agg(F.count("*").alias("n_lines"), F.sum("montant").alias("revenue")))
    for name, rows in (("rejections", rejected), ("revenue", revenue)):
        rows.withColumn("day", F.lit(day)).write.partitionBy("day").mode("append").parquet(f"{books}/{name}")


def running_totals(spark: SparkSession, books: str) -> DataFrame:
    """Lines and revenue per day and city, with the city's revenue up to and including that day."""
    daily = (_book(spark, books, "revenue", REVENUE).groupBy("day", "ville")
             .agg(F.sum("n_lines").alias("n_lines"), F.sum("revenue").alias("revenue")))
    so_far = Window.partitionBy("ville").orderBy("day")
    return daily.withColumn("total_revenue", F.sum("revenue").over(so_far))


def book_all_days(listing: DataFrame, lines: DataFrame, books: str) -> DataFrame:
    """One run for each day on which sales files landed, oldest first, then the running totals."""
    for row in landed_on(listing).select("day").distinct().orderBy("day").collect():
        book_day(listing, lines, books, row["day"])
    return running_totals(listing.sparkSession, books)
