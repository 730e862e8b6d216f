"""Ready-to-run sensor jobs over the readings table, with SQL statements stating their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.operators import sensor_history, sensor_levels, sensor_summaries
from riverbed.operators import sensors as ops
from riverbed.session import work_dir
from riverbed.sources.tables import read_table, stream_table
from riverbed.streaming import sensors as streams
from riverbed.streaming.runner import AVAILABLE_NOW, finish


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings").select(*ops.READING_COLUMNS)


def sensor_alerts(spark, tables_dir):
    return ops.alerts(readings(spark, tables_dir))


def sensor_status(spark, tables_dir):
    return ops.with_status(readings(spark, tables_dir))


def sensor_typed_alerts(spark, tables_dir):
    return ops.typed_alerts(readings(spark, tables_dir))


def sensor_running_stats(spark, tables_dir):
    return ops.running_stats(readings(spark, tables_dir))


def sensors_above_mean(spark, tables_dir):
    return ops.above_mean(ops.running_stats(readings(spark, tables_dir)))


def sensor_hourly_profile(spark, tables_dir):
    return ops.hourly_profile(readings(spark, tables_dir))


def sensor_status_summary(spark, tables_dir):
    return ops.status_summary(readings(spark, tables_dir))


def sensor_alert_episodes(spark, tables_dir):
    return sensor_history.alert_episodes(readings(spark, tables_dir))


def sensor_outliers(spark, tables_dir):
    return sensor_history.outliers(readings(spark, tables_dir))


def sensor_history_build(spark, tables_dir):
    """Add the readings to a new history as they arrive, and read it back."""
    out = work_dir(spark, "sensor-history")
    finish(streams.start_history(stream_table(spark, tables_dir, "sensor_readings"), f"{out}/history",
                                 f"{out}/_checkpoint", AVAILABLE_NOW))
    return streams.read_history(spark, f"{out}/history")


def sensor_level_shifts(spark, tables_dir):
    """Sensors whose level has shifted lastingly, and since when."""
    return sensor_levels.level_shifts(readings(spark, tables_dir))


def sensor_span_quantiles(spark, tables_dir, spans=None):
    """Store daily summaries as readings arrive, and answer spans of days from these alone."""
    out = work_dir(spark, "sensor-summaries")
    finish(streams.start_summaries(stream_table(spark, tables_dir, "sensor_readings"), f"{out}/summaries",
                                   f"{out}/_checkpoint", AVAILABLE_NOW))
    return sensor_summaries.span_quantiles(streams.read_summaries(spark, f"{out}/summaries"), spans)


# DuckDB orders NaN above every number too, and its avg of a NaN is NaN.
_STATUS = ("CASE WHEN contains(capteur, 'TEMP') THEN coalesce(valeur > 35, false) "
           "WHEN contains(capteur, 'HUM') THEN coalesce(valeur > 80, false) ELSE false END")
SENSOR_ALERTS_SQL = "SELECT id, timestamp, capteur, valeur, unite FROM sensor_readings WHERE valeur > 35"
SENSOR_STATUS_SQL = (f"SELECT id, timestamp, capteur, valeur, unite, "
                     f"CASE WHEN coalesce({_STATUS}, false) THEN 'ANORMAL' ELSE 'NORMAL' END AS statut "
                     f"FROM sensor_readings")
SENSOR_TYPED_ALERTS_SQL = f"SELECT * FROM ({SENSOR_STATUS_SQL}) WHERE statut = 'ANORMAL'"
SENSOR_RUNNING_STATS_SQL = ("SELECT capteur, avg(valeur) AS moyenne_valeur, min(valeur) AS valeur_min, "
                            "max(valeur) AS valeur_max, count(*) AS nombre_mesures "
                            "FROM sensor_readings GROUP BY capteur")
SENSORS_ABOVE_MEAN_SQL = f"SELECT * FROM ({SENSOR_RUNNING_STATS_SQL}) WHERE moyenne_valeur > 25"
SENSOR_HOURLY_PROFILE_SQL = ("SELECT capteur, date_trunc('hour', \"timestamp\") AS hour, count(*) AS nombre_mesures, "
                             "avg(valeur) AS moyenne_valeur, min(valeur) AS valeur_min, max(valeur) AS valeur_max "
                             "FROM sensor_readings GROUP BY 1, 2")
SENSOR_STATUS_SUMMARY_SQL = (f"SELECT capteur, count(*) AS nombre_mesures, "
                             f"count(*) FILTER (WHERE coalesce({_STATUS}, false)) AS nb_anormal, "
                             f"count(*) FILTER (WHERE valeur > 35) AS nb_above_35, avg(valeur) AS moyenne_valeur, "
                             f"min(valeur) AS valeur_min, max(valeur) AS valeur_max "
                             f"FROM sensor_readings GROUP BY capteur")
SENSOR_HISTORY_BUILD_SQL = ("SELECT CAST(\"timestamp\" AS DATE) AS day, id, \"timestamp\", capteur, valeur, unite, "
                            "count(*) AS n_received, min(source_file) AS first_file FROM sensor_readings GROUP BY ALL")
SENSOR_ALERT_EPISODES_SQL = f"""
WITH i AS (SELECT capteur, "timestamp" AS moment, bool_or(coalesce({_STATUS}, false)) AS bad,
                  max(valeur) FILTER (WHERE {_STATUS}) AS peak
           FROM sensor_readings WHERE capteur IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2),
e AS (SELECT *, count(*) FILTER (WHERE NOT bad) OVER (PARTITION BY capteur ORDER BY moment) AS n_normal FROM i)
SELECT capteur, min(moment) AS start_time, max(moment) AS end_time, count(*) AS n_instants, max(peak) AS valeur_max
FROM e WHERE bad GROUP BY capteur, n_normal
"""
SENSOR_OUTLIERS_SQL = """
WITH r AS (SELECT id, "timestamp", capteur, valeur, unite FROM sensor_readings WHERE capteur IS NOT NULL AND isfinite(valeur)),
m AS (SELECT capteur, median(valeur) AS mediane FROM r GROUP BY capteur),
d AS (SELECT capteur, any_value(mediane) AS mediane, median(abs(valeur - mediane)) AS ecart
      FROM r JOIN m USING (capteur) GROUP BY capteur)
SELECT id, "timestamp", capteur, valeur, unite, mediane, ecart FROM r JOIN d USING (capteur)
WHERE abs(valeur - mediane) > 7.413 * ecart
"""
SENSOR_LEVEL_SHIFTS_SQL = """
WITH r AS (SELECT DISTINCT id, "timestamp" AS moment, capteur, valeur, unite FROM sensor_readings
           WHERE capteur IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(valeur)),
s AS (SELECT capteur, count(*) AS n, avg(valeur) AS m, stddev_pop(valeur) AS s FROM r GROUP BY capteur),
d AS (SELECT DISTINCT capteur, moment, n, s, abs(sum(valeur - m) OVER (PARTITION BY capteur ORDER BY moment)) AS distance FROM r JOIN s USING (capteur)),
t AS (SELECT capteur, arg_min(moment, (-round(distance, 6), moment)) AS last_old, max(distance) / (any_value(s) * sqrt(any_value(n))) AS strength
      FROM d WHERE s > 0 GROUP BY capteur)
SELECT capteur, min(moment) FILTER (WHERE moment > last_old) AS shifted_at, avg(valeur) FILTER (WHERE moment <= last_old) AS mean_before,
       avg(valeur) FILTER (WHERE moment > last_old) AS mean_after, any_value(strength) AS strength
FROM r JOIN t USING (capteur) WHERE strength > 1.628 GROUP BY capteur
"""
