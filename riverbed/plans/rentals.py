"""Ready-to-run rental jobs: each takes (spark, tables_dir) and reads the trips table.

Each job has, beside it, an SQL statement over the same tables that states its
result independently; the tests run those statements in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.operators import rentals as ops
from riverbed.operators import stations, trip_network, trip_weather
from riverbed.plans.rentals_report import rentals_sql_report as _report
from riverbed.sources.tables import read_table

FEATURED_STATION = "Esplanade du Belvédère"


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rentals")


def long_rentals(spark, tables_dir):
    return ops.long_rentals(trips(spark, tables_dir))


def rentals_from_station(spark, tables_dir, station: str = FEATURED_STATION):
    return ops.rentals_from_station(trips(spark, tables_dir), station)


def rental_start_hours(spark, tables_dir):
    return ops.rental_start_hours(trips(spark, tables_dir))


def rental_count(spark, tables_dir):
    return ops.rental_count(trips(spark, tables_dir))


def trips_with_weather(spark, tables_dir):
    """Every trip with the latest weather reading at or before its start."""
    return trip_weather.with_weather(trips(spark, tables_dir), read_table(spark, tables_dir, "weather_lines"))


def station_influence(spark, tables_dir):
    """How much of the trip network flows through each station."""
    return trip_network.influence(trips(spark, tables_dir))


def overnight_rebalancing(spark, tables_dir):
    """Which bikes to carry between stations each night."""
    return trip_network.overnight_moves(trips(spark, tables_dir))


def total_revenue(spark, tables_dir):
    return ops.total_revenue(trips(spark, tables_dir))


def rentals_per_station(spark, tables_dir):
    return ops.rentals_per_station(trips(spark, tables_dir))


def avg_duration_per_station(spark, tables_dir):
    return ops.avg_duration_per_station(trips(spark, tables_dir))


def rentals_station_flows(spark, tables_dir):
    return ops.station_flows(trips(spark, tables_dir))


def rentals_per_hour(spark, tables_dir):
    return ops.rentals_per_hour(trips(spark, tables_dir))


def morning_stations(spark, tables_dir):
    return ops.morning_stations(trips(spark, tables_dir))


def average_age(spark, tables_dir):
    return ops.average_age(trips(spark, tables_dir))


def users_by_gender(spark, tables_dir):
    return ops.users_by_gender(trips(spark, tables_dir))


def users_by_gender_approx(spark, tables_dir):
    return ops.users_by_gender_approx(trips(spark, tables_dir))


def rentals_by_age_group(spark, tables_dir):
    return ops.rentals_by_age_group(trips(spark, tables_dir))


def busiest_station(spark, tables_dir):
    return ops.busiest_station(trips(spark, tables_dir))


def top_stations(spark, tables_dir):
    return ops.top_stations(trips(spark, tables_dir))


def rentals_preview(spark, tables_dir):
    return ops.rentals_preview(trips(spark, tables_dir))


def rentals_station_profile(spark, tables_dir):
    return ops.rentals_station_profile(trips(spark, tables_dir))


def rentals_demographics(spark, tables_dir):
    return ops.rentals_demographics(trips(spark, tables_dir))


def rider_retention(spark, tables_dir):
    return ops.rider_retention(trips(spark, tables_dir))


def station_stock_plan(spark, tables_dir):
    return stations.stock_plan(trips(spark, tables_dir))


def station_demand_forecast(spark, tables_dir):
    return stations.demand_forecast(trips(spark, tables_dir))


def rentals_sql_report(spark, tables_dir):
    return _report(spark, trips(spark, tables_dir))


_AGE_BAND = ("CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 40 THEN '31-40' "
             "WHEN age BETWEEN 41 AND 50 THEN '41-50' WHEN age >= 51 THEN '51+' ELSE 'under 18' END")

LONG_RENTALS_SQL = "SELECT * FROM rentals WHERE duration_minutes > 30"
RENTALS_FROM_STATION_SQL = "SELECT * FROM rentals WHERE start_station = 'Esplanade du Belvédère'"
RENTAL_START_HOURS_SQL = "SELECT rental_id, start_time, CAST(hour(start_time) AS INTEGER) AS start_hour FROM rentals"
RENTAL_COUNT_SQL = "SELECT count(*) AS total_rentals FROM rentals"
TOTAL_REVENUE_SQL = "SELECT round(sum(price), 2) AS total_revenue FROM rentals"
RENTALS_PER_STATION_SQL = ("SELECT start_station, count(*) AS nb_rentals FROM rentals GROUP BY start_station "
                           "ORDER BY nb_rentals DESC, start_station")
AVG_DURATION_PER_STATION_SQL = ("SELECT start_station, round(avg(duration_minutes), 2) AS avg_duration_minutes "
                                "FROM rentals GROUP BY start_station ORDER BY 2 DESC NULLS LAST, 1")
RENTALS_STATION_FLOWS_SQL = ("SELECT start_station, end_station, count(*) AS nb_rentals, "
                             "round(avg(duration_minutes), 2) AS avg_duration_minutes FROM rentals "
                             "GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS LAST, 2 NULLS LAST")
RENTALS_PER_HOUR_SQL = ("SELECT CAST(hour(start_time) AS INTEGER) AS start_hour, count(*) AS nb_rentals "
                        "FROM rentals GROUP BY 1 ORDER BY 2 DESC, 1")
MORNING_STATIONS_SQL = ("SELECT start_station, count(*) AS nb_rentals FROM rentals "
                        "WHERE hour(start_time) BETWEEN 7 AND 12 GROUP BY 1 ORDER BY 2 DESC, 1")
AVERAGE_AGE_SQL = "SELECT round(avg(age), 2) AS avg_age FROM rentals"
USERS_BY_GENDER_SQL = ("SELECT gender, count(DISTINCT user_id) AS nb_users, count(*) AS nb_rentals "
                       "FROM rentals GROUP BY gender ORDER BY nb_rentals DESC, gender")
RENTALS_BY_AGE_GROUP_SQL = (f"SELECT {_AGE_BAND} AS age_group, count(*) AS nb_rentals FROM rentals "
                            "GROUP BY 1 ORDER BY 2 DESC, 1")
BUSIEST_STATION_SQL = ("SELECT start_station, count(*) AS nb_rentals FROM rentals GROUP BY 1 "
                       "ORDER BY 2 DESC, 1 NULLS LAST LIMIT 1")
TOP_STATIONS_SQL = ("SELECT CAST(row_number() OVER (ORDER BY nb_rentals DESC, start_station NULLS LAST) AS INTEGER) "
                    "AS rank, start_station, nb_rentals FROM (SELECT start_station, count(*) AS nb_rentals "
                    "FROM rentals GROUP BY 1) ORDER BY nb_rentals DESC, start_station NULLS LAST LIMIT 10")
RENTALS_PREVIEW_SQL = ("SELECT * FROM rentals ORDER BY rental_id NULLS LAST, user_id NULLS LAST, age NULLS LAST, "
                       "gender NULLS LAST, start_time NULLS LAST, end_time NULLS LAST, start_station NULLS LAST, "
                       "end_station NULLS LAST, duration_minutes NULLS LAST, price NULLS LAST LIMIT 5")
RENTALS_STATION_PROFILE_SQL = (
    "SELECT start_station, count(*) AS nb_rentals, "
    "count(*) FILTER (WHERE hour(start_time) BETWEEN 7 AND 12) AS morning_rentals, "
    "round(avg(duration_minutes), 2) AS avg_duration_minutes, round(sum(price), 2) AS revenue "
    "FROM rentals GROUP BY start_station")
RENTALS_DEMOGRAPHICS_SQL = (f"SELECT gender, {_AGE_BAND} AS age_group, count(DISTINCT user_id) AS nb_users, "
                            "count(*) AS nb_rentals FROM rentals GROUP BY 1, 2")
RENTALS_SQL_REPORT_SQL = f"""
SELECT 'total_rentals' AS analysis, NULL::VARCHAR AS item, count(*) AS nb_rentals, NULL::DOUBLE AS value FROM rentals
UNION ALL SELECT 'total_revenue', NULL, NULL, round(sum(price), 2) FROM rentals
UNION ALL SELECT 'per_station', start_station, count(*), NULL FROM rentals GROUP BY start_station
UNION ALL SELECT 'avg_duration', start_station, NULL, round(avg(duration_minutes), 2) FROM rentals GROUP BY start_station
UNION ALL SELECT 'per_hour', CAST(hour(start_time) AS VARCHAR), count(*), NULL FROM rentals GROUP BY 2
UNION ALL SELECT 'morning', start_station, count(*), NULL FROM rentals WHERE hour(start_time) BETWEEN 7 AND 12 GROUP BY 2
UNION ALL SELECT 'average_age', NULL, NULL, round(avg(age), 2) FROM rentals
UNION ALL SELECT 'gender', gender, count(*), count(DISTINCT user_id) FROM rentals GROUP BY 2
UNION ALL SELECT 'age_group', {_AGE_BAND}, count(*), NULL FROM rentals GROUP BY 2
"""
RIDER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', start_time) AS DATE) AS week
           FROM rentals WHERE user_id IS NOT NULL AND start_time IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS cohort_riders FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no, any_value(cohort_riders) AS cohort_riders,
       count(*) AS active_riders, count(*) / any_value(cohort_riders) AS retention
FROM w JOIN c USING (user_id) JOIN n USING (cohort_week) GROUP BY cohort_week, week
"""
STATION_STOCK_PLAN_SQL = """
WITH m AS (SELECT start_station AS station, start_time AS moment, 1 AS out FROM rentals
           UNION ALL SELECT end_station, end_time, -1 FROM rentals),
b AS (SELECT station, CAST(moment AS DATE) AS day, out,
             sum(out) OVER (PARTITION BY station, CAST(moment AS DATE) ORDER BY moment) AS balance
      FROM m WHERE station IS NOT NULL AND moment IS NOT NULL)
SELECT station, day, count(*) FILTER (WHERE out = 1) AS departures, count(*) FILTER (WHERE out = -1) AS arrivals,
       CAST(greatest(max(balance), 0) AS BIGINT) AS bikes_needed
FROM b GROUP BY station, day
"""
