"""Looking back over sensor readings: each reading once, alert episodes and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.sensors import READING_COLUMNS, is_abnormal

#: Five standard deviations of normally spread readings, in median distances from the median.
OUTLIER_DISTANCE = 7.413


def readings_once(readings: DataFrame) -> DataFrame:
    """One row per reading with its day, how often it was received and the first file that held it.

    Readings are equal if all their columns are, NULL and NaN included.
    """
    return (readings.groupBy(F.to_date("timestamp").alias("day"), *READING_COLUMNS)
            .agg(F.count("*").alias("n_received"), F.min("source_file").alias("first_file")))


def alert_episodes(readings: DataFrame) -> DataFrame:
    """Unbroken series of a sensor's abnormal instants, with start, end, length and peak.

    Series of equal status are found within each hour. Only an hour's first and
    last series can go on in another hour, so only these are compared over a
    sensor's whole time, and a sensor with very many readings stays spread.
    """
    abnormal = is_abnormal(F.col("capteur"), F.col("valeur"))
    instants = (readings.where("capteur IS NOT NULL AND timestamp IS NOT NULL")
                .groupBy("capteur", F.to_date("timestamp").alias("day"), F.hour("timestamp").alias("hour"), "timestamp")
                .agg(F.max(abnormal).alias("abnormal"), F.max(F.when(abnormal, F.col("valeur"))).alias("valeur_max")))
    hour = Window.partitionBy("capteur", "day", "hour")
    in_order = hour.orderBy("timestamp")
    changed = F.col("abnormal") != F.lag("abnormal").over(in_order)
    series = (instants.withColumn("changed", F.coalesce(changed, F.lit(False)).cast("int"))
              .withColumn("number", F.sum("changed").over(in_order))
              .groupBy("capteur", "day", "hour", "number", "abnormal")
              .agg(F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"),
                   F.count("*").alias("n_instants"), F.max("valeur_max").alias("valeur_max"))
              .withColumn("at_edge", (F.col("number") == 0) | (F.col("number") == F.max("number").over(hour))))

    by_sensor = Window.partitionBy("capteur").orderBy("start_time")
    before = F.lag(F.struct("day", "hour", "abnormal")).over(by_sensor)
    goes_on = before["abnormal"] & ((before["day"] != F.col("day")) | (before["hour"] != F.col("hour")))
    joined = (series.where("at_edge").withColumn("opens", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
              .withColumn("episode", F.sum("opens").over(by_sensor)).where("abnormal")
              .groupBy("capteur", "episode")
              .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                   F.sum("n_instants").alias("n_instants"), F.max("valeur_max").alias("valeur_max")))
    return joined.drop("episode").unionByName(series.where("abnormal AND NOT at_edge").select(*joined.drop("episode").columns))


def medians(counts: DataFrame, value: str, name: str) -> DataFrame:
    """The exact median of ``value`` per sensor, from distinct values that occur ``n`` times each."""
    sensor = Window.partitionBy("capteur")
    ranked = counts.withColumns({"_upto": F.sum("n").over(sensor.orderBy(value)), "_all": F.sum("n").over(sensor)})
    # The middle value, or the two middle ones, have the ranks next to half the number of values.
    middle = (2 * F.col("_upto") >= F.col("_all")) & (2 * (F.col("_upto") - F.col("n")) <= F.col("_all"))
    return ranked.where(middle).groupBy("capteur").agg(((F.min(value) + F.max(value)) / 2).alias(name))


def outliers(readings: DataFrame, distance: float = OUTLIER_DISTANCE) -> DataFrame:
    """Readings far from their sensor's median, measured by the median distance from it.

    Values are counted before they are ranked, so a sensor with many readings
    brings only its distinct values together.
    """
    used = readings.where("capteur IS NOT NULL AND abs(valeur) < double('infinity')").select(*READING_COLUMNS)
    counts = used.groupBy("capteur", "valeur").agg(F.count("*").alias("n"))
    centre = medians(counts, "valeur", "mediane")
    off = F.abs(F.col("valeur") - F.col("mediane"))
    spread = medians(counts.join(centre, "capteur").groupBy("capteur", off.alias("off")).agg(F.sum("n").alias("n")),
                     "off", "ecart")
    return (used.join(centre.join(spread, "capteur"), "capteur").where(off > distance * F.col("ecart"))
            .select(*READING_COLUMNS, "mediane", "ecart"))
