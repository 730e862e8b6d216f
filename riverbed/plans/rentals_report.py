"""The whole rental analysis as one SQL job over a view of the loaded trips.

The trips are bound to the fixed schema once and exposed as a temporary view.
The per-station, per-hour and per-age-band figures come out of one scan: a
single ``GROUPING SETS`` aggregation computes them with map-side partial
aggregation, and a generator turns each aggregated row into its report rows. The
overall figures are a global aggregation of their own, which has a row for an
empty table too. So are the distinct riders per gender, because a distinct count
inside grouping sets would multiply every input row once per set before the
shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riverbed.functions.bands import AGE_BANDS, DEFAULT_BAND, OLDEST_BAND
from riverbed.operators.rentals import MORNING_FIRST_HOUR, MORNING_LAST_HOUR, bind_trip_schema


def _age_band_sql(column: str) -> str:
    cases = " ".join(f"WHEN {column} BETWEEN {lo} AND {hi} THEN '{label}'" for label, lo, hi in AGE_BANDS)
    label, low = OLDEST_BAND
    return f"CASE {cases} WHEN {column} >= {low} THEN '{label}' ELSE '{DEFAULT_BAND}' END"


REPORT_SQL = """
WITH t AS (
  SELECT start_station, hour(start_time) AS start_hour, {age_band} AS age_group,
         price, duration_minutes, age
  FROM {view}
),
agg AS (
  SELECT grouping_id(start_station, start_hour, age_group) AS gid,
         start_station, start_hour, age_group,
         count(*) AS n,
         round(sum(price), 2) AS revenue,
         round(avg(duration_minutes), 2) AS avg_duration,
         round(avg(age), 2) AS avg_age,
         count_if(start_hour BETWEEN {first} AND {last}) AS n_morning
  FROM t
  GROUP BY GROUPING SETS ((start_station), (start_hour), (age_group))
  UNION ALL
  SELECT 7, NULL, NULL, NULL, count(*), round(sum(price), 2), NULL, round(avg(age), 2), NULL FROM t
),
rows AS (
  SELECT r.* FROM agg
  LATERAL VIEW inline(
    CASE gid
      WHEN 7 THEN array(
        named_struct('analysis', 'total_rentals', 'item', CAST(NULL AS STRING), 'nb_rentals', n, 'value', CAST(NULL AS DOUBLE)),
        named_struct('analysis', 'total_revenue', 'item', CAST(NULL AS STRING), 'nb_rentals', CAST(NULL AS BIGINT), 'value', revenue),
        named_struct('analysis', 'average_age', 'item', CAST(NULL AS STRING), 'nb_rentals', CAST(NULL AS BIGINT), 'value', avg_age))
      WHEN 3 THEN filter(array(
        named_struct('analysis', 'per_station', 'item', start_station, 'nb_rentals', n, 'value', CAST(NULL AS DOUBLE)),
        named_struct('analysis', 'avg_duration', 'item', start_station, 'nb_rentals', CAST(NULL AS BIGINT), 'value', avg_duration),
        named_struct('analysis', 'morning', 'item', start_station, 'nb_rentals', n_morning, 'value', CAST(NULL AS DOUBLE))),
        x -> x.analysis <> 'morning' OR x.nb_rentals > 0)
      WHEN 5 THEN array(
        named_struct('analysis', 'per_hour', 'item', CAST(start_hour AS STRING), 'nb_rentals', n, 'value', CAST(NULL AS DOUBLE)))
      ELSE array(
        named_struct('analysis', 'age_group', 'item', age_group, 'nb_rentals', n, 'value', CAST(NULL AS DOUBLE)))
    END) r
),
genders AS (
  SELECT 'gender' AS analysis, gender AS item, count(*) AS nb_rentals,
         CAST(count(DISTINCT user_id) AS DOUBLE) AS value
  FROM {view}
  GROUP BY gender
)
SELECT analysis, item, nb_rentals, value FROM rows
UNION ALL
SELECT analysis, item, nb_rentals, value FROM genders
"""


def rentals_sql_report(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Every rental analysis as rows of (analysis, item, nb_rentals, value)."""
    view = f"trips_{uuid.uuid4().hex[:8]}"
    bind_trip_schema(trips).createOrReplaceTempView(view)
    return spark.sql(REPORT_SQL.format(view=view, age_band=_age_band_sql("age"),
                                       first=MORNING_FIRST_HOUR, last=MORNING_LAST_HOUR))
