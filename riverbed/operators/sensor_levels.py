"""Lasting shifts in a sensor's level, found in running sums of its distance from the mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.sensors import READING_COLUMNS

#: About one steady sensor in a hundred is stronger by chance.
SHIFT_STRENGTH = 1.628
#: Sums closer than this are equal; they differ by rounding alone.
SUM_DECIMALS = 6
#: Readings are dealt out over this many tasks, however few could hold them, so that each needs little memory.
READING_PARTITIONS = 200


def finite_readings(readings: DataFrame) -> DataFrame:
    """Readings with a sensor, a time and a number as value."""
    return readings.where((F.abs("valeur") < float("inf")) & F.col("capteur").isNotNull() & F.col("timestamp").isNotNull())


def level_shifts(readings: DataFrame, strength: float = SHIFT_STRENGTH) -> DataFrame:
    """Sensors whose level has shifted, with the first time at the new level and the means before and after.

    Repeated readings count once. The running sum is built within each day and
    starts from the sum of the days before, so a sensor with very many readings
    is spread over its days. Readings are dealt out by sensor and day before
    repeated ones are dropped: nearly all differ, and a task that reads a large
    file would otherwise hold all of its readings in memory.
    """
    by_day = (finite_readings(readings).select(F.to_date("timestamp").alias("day"), *READING_COLUMNS)
              .repartition(READING_PARTITIONS, "capteur", "day"))
    instants = (by_day.distinct().groupBy("capteur", "day", "timestamp")
                .agg(F.count("*").alias("n"), F.avg("valeur").alias("mean"), F.var_pop("valeur").alias("spread")))
    sensor = Window.partitionBy("capteur")
    days = (instants.groupBy("capteur", "day")
            .agg(F.sum("n").alias("day_n"), F.sum(F.col("n") * F.col("mean")).alias("day_total"), F.min("timestamp").alias("first"))
            .withColumns({"all_n": F.sum("day_n").over(sensor), "all_total": F.sum("day_total").over(sensor)}))
    days = days.withColumn("level", F.col("all_total") / F.col("all_n"))
    before = sensor.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("capteur", "day", "all_n", "all_total", "level", F.coalesce(F.sum("day_n").over(before), F.lit(0)).alias("n_before"),
                       F.coalesce(F.sum("day_total").over(before), F.lit(0.0)).alias("total_before"),
                       F.coalesce(F.sum(F.col("day_total") - F.col("day_n") * F.col("level")).over(before), F.lit(0.0)).alias("sum_before"),
                       F.lead("first").over(sensor.orderBy("day")).alias("next_day"))
    in_day = Window.partitionBy("capteur", "day").orderBy("timestamp")
    away = F.col("n") * (F.col("mean") - F.col("level"))
    sums = instants.join(days, ["capteur", "day"]).select(
        "capteur", "timestamp", "all_n", "all_total",
        F.abs(F.col("sum_before") + F.sum(away).over(in_day)).alias("distance"),
        (F.col("n") * (F.col("spread") + (F.col("mean") - F.col("level"))**2)).alias("squares"),
        F.struct((F.col("n_before") + F.sum("n").over(in_day)).alias("n"),
                 (F.col("total_before") + F.sum(F.col("n") * F.col("mean")).over(in_day)).alias("total"),
                 F.coalesce(F.lead("timestamp").over(in_day), "next_day").alias("next"), "distance").alias("old"))
    order = F.struct(-F.round("distance", SUM_DECIMALS), F.col("timestamp"))
    found = sums.groupBy("capteur").agg(F.min_by("old", order).alias("old"), F.sum("squares").alias("squares"),
                                        F.first("all_n").alias("n"), F.first("all_total").alias("total"))
    return (found.withColumn("strength", F.try_divide(F.col("old.distance"), F.sqrt("squares")))
            .where((F.col("strength") > strength) & (F.round("old.distance", SUM_DECIMALS) > 0))
            .select("capteur", F.col("old.next").alias("shifted_at"), (F.col("old.total") / F.col("old.n")).alias("mean_before"),
                    ((F.col("total") - F.col("old.total")) / (F.col("n") - F.col("old.n"))).alias("mean_after"), "strength"))
