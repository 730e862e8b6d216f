"""The sales and enrolment jobs run on landed CSV files, each checked by its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators import enrolment, sales
from riverbed.operators.zones import EXPECTED_HEADERS, RAW, accepted_lines, quarantine
from riverbed.sources.csv import csv_headers, read_csv_text, write_csv
from riverbed.sources.tables import write_once


def _accepted(spark: SparkSession, folder: str, dataset: str, validate, out: str) -> DataFrame:
    """Lines of the accepted files; the others are recorded with their reason."""
    headers = csv_headers(spark, folder)
    listing = headers.select(F.col("path").alias("file_id"), "path", "header", F.lit(RAW).alias("zone"), F.lit(dataset).alias("dataset"))
    lines = read_csv_text(spark, folder, EXPECTED_HEADERS[dataset]).withColumnRenamed("path", "file_id")
    validation = write_once(validate(listing, lines), f"{out}/{dataset}/validation")
    quarantine(validation, f"{out}/{dataset}/quarantine")
    return accepted_lines(validation, lines)


def run_landed_csv(spark: SparkSession, sales_folder: str, students_folder: str, out: str) -> DataFrame:
    """Revenue per city and mean grade per programme, from files alone.

    Under ``out`` go, for each dataset, the rejected files with their reason and
    the cleaned lines as CSV. Result: ``dataset``, ``name``, ``n_lines``, ``value``.
    """
    sold = write_once(sales.amounts(_accepted(spark, sales_folder, sales.DATASET, sales.validate_files, out)), f"{out}/amounts")
    students = write_once(enrolment.cleaned_students(
        _accepted(spark, students_folder, enrolment.DATASET, enrolment.validate_files, out)), f"{out}/students")
    write_csv(sold.select(*sales.CLEANED_COLUMNS), f"{out}/{sales.DATASET}/cleaned")
    write_csv(students.select(*enrolment.CLEANED_COLUMNS), f"{out}/{enrolment.DATASET}/cleaned")
    revenue = sold.groupBy(F.col("ville").alias("name")).agg(F.count("*").alias("n_lines"), F.sum("montant").alias("value"))
    grades = students.groupBy(F.col("filiere").alias("name")).agg(F.count("*").alias("n_lines"), F.avg("moyenne").alias("value"))
    return (revenue.select(F.lit(sales.DATASET).alias("dataset"), "*")
            .unionByName(grades.select(F.lit(enrolment.DATASET).alias("dataset"), "*")))
