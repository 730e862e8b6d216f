"""Staging landed sales CSV files through the lake zones: raw, then archive and export copies.

The raw ingest refuses an existing target unless ``overwrite`` is asked. The
archive and export zones are copies of the raw rows (rows, not file bytes),
written by Spark tasks in parallel. Every zone is listed recursively (files
and sizes) and read back; text fields stay exactly as landed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from riverbed.sources.csv import read_csv_by_position, write_csv
from riverbed.sources.lake import list_files

SALES_LINE_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("line_no", IntegerType())]
    + [StructField(c, StringType()) for c in ["id_vente", "ville", "produit", "prix", "quantite"]])
ZONES = ["raw", "archive", "export"]


def zone_path(lake: str, zone: str, dataset: str = "ventes") -> str:
    return f"{lake}/{zone}/{dataset}"


def ingest_raw(spark: SparkSession, source: str, lake: str, overwrite: bool = False) -> str:
    target = zone_path(lake, "raw")
    write_csv(read_csv_by_position(spark, source, SALES_LINE_SCHEMA), target,
              mode="overwrite" if overwrite else "errorifexists")
    return target


def copy_zone(spark: SparkSession, lake: str, source_zone: str, target_zone: str) -> str:
    target = zone_path(lake, target_zone)
    write_csv(read_csv_by_position(spark, zone_path(lake, source_zone), SALES_LINE_SCHEMA), target,
              mode="overwrite")
    return target


def zone_listing(spark: SparkSession, lake: str) -> DataFrame:
    """Files and sizes per zone, from a recursive listing of the lake."""
    files = list_files(spark, lake)
    zone = F.regexp_extract("path", rf"^.*?/{_last(lake)}/([^/]+)/", 1)
    return files.withColumn("zone", zone).groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("n_bytes"))


def _last(path: str) -> str:
    return re.escape(path.rstrip("/").rsplit("/", 1)[-1])


def read_zones(spark: SparkSession, lake: str) -> DataFrame:
    parts = [read_csv_by_position(spark, zone_path(lake, z), SALES_LINE_SCHEMA)
             .select(F.lit(z).alias("zone"), "*") for z in ZONES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_zone_staging(spark: SparkSession, source: str, lake: str, overwrite: bool = False) -> DataFrame:
    """Ingest, copy to archive and export, check every zone holds files, and read the zones back.

    The check reads only the per-zone listing (three small rows), never file
    contents, on the driver.
    """
    ingest_raw(spark, source, lake, overwrite)
    copy_zone(spark, lake, "raw", "archive")
    copy_zone(spark, lake, "raw", "export")
    held = {r["zone"]: r["n_files"] for r in zone_listing(spark, lake).collect()}
    missing = [z for z in ZONES if not held.get(z)]
    if missing:
        raise RuntimeError(f"zones without files after staging: {missing}")
    return read_zones(spark, lake)
