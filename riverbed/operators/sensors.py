"""Sensor readings: threshold alerts, name-based status and per-sensor statistics.

The functions work on batch and streaming frames alike. Spark orders NaN above
every number, so ``valeur > threshold`` is true for NaN, ``max`` returns NaN
when any value is NaN and ``avg`` becomes NaN, exactly the rules the jobs need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

# The fixed five-column schema of a sensor CSV file.
READING_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("capteur", StringType()),
    StructField("valeur", DoubleType()),
    StructField("unite", StringType()),
])
READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]

ALERT_THRESHOLD = 35.0
MEAN_MINIMUM = 25.0
# Name-based thresholds, checked in order: the first name part found decides.
TYPE_THRESHOLDS = [("TEMP", 35.0), ("HUM", 80.0)]
ABNORMAL = "ANORMAL"
NORMAL = "NORMAL"


def alerts(readings: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Readings above the threshold, whatever the sensor; NaN is above, NULL is not."""
    return readings.where(F.col("valeur") > F.lit(threshold)).select(*READING_COLUMNS)


def is_abnormal(capteur: Column, valeur: Column) -> Column:
    expr = None
    for part, limit in TYPE_THRESHOLDS:
        cond = capteur.contains(part)
        check = F.coalesce(valeur > F.lit(limit), F.lit(False))
        expr = F.when(cond, check) if expr is None else expr.when(cond, check)
    return F.coalesce(expr, F.lit(False))


def with_status(readings: DataFrame) -> DataFrame:
    statut = F.when(is_abnormal(F.col("capteur"), F.col("valeur")), F.lit(ABNORMAL)).otherwise(F.lit(NORMAL))
    return readings.select(*READING_COLUMNS, statut.alias("statut"))


def typed_alerts(readings: DataFrame) -> DataFrame:
    return with_status(readings).where(F.col("statut") == ABNORMAL)


def stats_columns() -> list[Column]:
    return [
        F.avg("valeur").alias("moyenne_valeur"),
        F.min("valeur").alias("valeur_min"),
        F.max("valeur").alias("valeur_max"),
        F.count(F.lit(1)).alias("nombre_mesures"),
    ]


def running_stats(readings: DataFrame) -> DataFrame:
    """Mean, extremes and count per sensor; partial aggregates are combined map-side."""
    return readings.groupBy("capteur").agg(*stats_columns())


def above_mean(stats: DataFrame, minimum: float = MEAN_MINIMUM) -> DataFrame:
    return stats.where(F.col("moyenne_valeur") > F.lit(minimum))


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Per sensor and hour of reading time: count, mean, minimum and maximum, for trend charts.

    Hours are those of the readings' own wall time, whatever the session's zone.

    Readings without a timestamp form their own NULL hour. Partial aggregates are
    combined map-side, so a sensor holding a tenth of all rows costs one row per
    (sensor, hour) and task before the shuffle.
    """
    day, hour = F.to_date("timestamp"), F.hour("timestamp")
    start = F.col("_day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("_hour"))
    profile = readings.groupBy("capteur", day.alias("_day"), hour.alias("_hour")).agg(
        F.count(F.lit(1)).alias("nombre_mesures"),
        F.avg("valeur").alias("moyenne_valeur"),
        F.min("valeur").alias("valeur_min"),
        F.max("valeur").alias("valeur_max"),
    )
    return profile.select("capteur", start.alias("hour"), "nombre_mesures", "moyenne_valeur", "valeur_min", "valeur_max")


def status_summary(readings: DataFrame) -> DataFrame:
    return readings.groupBy("capteur").agg(
        F.count(F.lit(1)).alias("nombre_mesures"),
        F.count_if(is_abnormal(F.col("capteur"), F.col("valeur"))).alias("nb_anormal"),
        F.count_if(F.col("valeur") > F.lit(ALERT_THRESHOLD)).alias("nb_above_35"),
        F.avg("valeur").alias("moyenne_valeur"),
        F.min("valeur").alias("valeur_min"),
        F.max("valeur").alias("valeur_max"),
    )
