"""Bike-rental analytics: filters, counts and rankings over trip rows.

Every function takes a trips DataFrame with the ten trip columns and returns a
DataFrame. Grouped results aggregate map-side first (partial aggregation), so
a station holding a large share of the trips costs one partial row per input
partition rather than one overloaded task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from riverbed.functions.bands import age_group

# The fixed ten-column trip schema, bound by position.
TRIP_SCHEMA = StructType([
    StructField("rental_id", LongType()),
    StructField("user_id", StringType()),
    StructField("age", IntegerType()),
    StructField("gender", StringType()),
    StructField("start_time", TimestampNTZType()),
    StructField("end_time", TimestampNTZType()),
    StructField("start_station", StringType()),
    StructField("end_station", StringType()),
    StructField("duration_minutes", IntegerType()),
    StructField("price", DoubleType()),
])

LONG_TRIP_MINUTES = 30
MORNING_FIRST_HOUR = 7
MORNING_LAST_HOUR = 12


def bind_trip_schema(df: DataFrame) -> DataFrame:
    """Bind any ten-column frame to the trip schema by position; unfit values become NULL."""
    if len(df.columns) != len(TRIP_SCHEMA.fields):
        raise ValueError(f"expected {len(TRIP_SCHEMA.fields)} trip columns, got {len(df.columns)}")
    return df.select(*[
        F.col(f"`{src}`").try_cast(field.dataType).alias(field.name)
        for src, field in zip(df.columns, TRIP_SCHEMA.fields)
    ])


def start_hour(trips: DataFrame) -> Column:
    return F.hour(trips["start_time"])


def is_morning(hour: Column) -> Column:
    return hour.between(MORNING_FIRST_HOUR, MORNING_LAST_HOUR)


def long_rentals(trips: DataFrame, minutes: int = LONG_TRIP_MINUTES) -> DataFrame:
    return trips.where(F.col("duration_minutes") > F.lit(minutes))


def rentals_from_station(trips: DataFrame, station: str) -> DataFrame:
    return trips.where(F.col("start_station") == F.lit(station))


def rental_start_hours(trips: DataFrame) -> DataFrame:
    return trips.select("rental_id", "start_time", F.hour("start_time").alias("start_hour"))


def rental_count(trips: DataFrame) -> DataFrame:
    return trips.agg(F.count(F.lit(1)).alias("total_rentals"))


def total_revenue(trips: DataFrame) -> DataFrame:
    return trips.agg(F.round(F.sum("price"), 2).alias("total_revenue"))


def rentals_per_station(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("start_station").agg(F.count(F.lit(1)).alias("nb_rentals"))
            .orderBy(F.desc("nb_rentals"), F.asc_nulls_last("start_station")))


def avg_duration_per_station(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("start_station")
            .agg(F.round(F.avg("duration_minutes"), 2).alias("avg_duration_minutes"))
            .orderBy(F.desc_nulls_last("avg_duration_minutes"), F.asc_nulls_last("start_station")))


def station_flows(trips: DataFrame) -> DataFrame:
    """Trips and mean duration for each (start, end) station pair, busiest pair first.

    Names are kept as written and NULL is a station of its own, as in the
    per-station counts. Partial counts and sums are combined map-side, so a
    station that starts a tenth of all trips costs one row per pair and task.
    """
    return (trips.groupBy("start_station", "end_station")
            .agg(F.count(F.lit(1)).alias("nb_rentals"),
                 F.round(F.avg("duration_minutes"), 2).alias("avg_duration_minutes"))
            .orderBy(F.desc("nb_rentals"), F.asc_nulls_last("start_station"), F.asc_nulls_last("end_station")))


def rentals_per_hour(trips: DataFrame) -> DataFrame:
    return (trips.groupBy(F.hour("start_time").alias("start_hour"))
            .agg(F.count(F.lit(1)).alias("nb_rentals"))
            .orderBy(F.desc("nb_rentals"), F.asc_nulls_last("start_hour")))


def morning_stations(trips: DataFrame, first: int = MORNING_FIRST_HOUR,
                     last: int = MORNING_LAST_HOUR) -> DataFrame:
    return (trips.where(F.hour("start_time").between(first, last))
            .groupBy("start_station").agg(F.count(F.lit(1)).alias("nb_rentals"))
            .orderBy(F.desc("nb_rentals"), F.asc_nulls_last("start_station")))


def average_age(trips: DataFrame) -> DataFrame:
    return trips.agg(F.round(F.avg("age"), 2).alias("avg_age"))


def users_by_gender(trips: DataFrame) -> DataFrame:
    """Exact distinct riders per gender.

    Spark plans the distinct count as two aggregations: first (gender, user_id)
    pairs are de-duplicated map-side and shuffled on both columns, so a gender
    with most of the riders is spread over many tasks; then the per-gender count
    is a tiny final aggregation.
    """
    return (trips.groupBy("gender")
            .agg(F.count_distinct("user_id").alias("nb_users"), F.count(F.lit(1)).alias("nb_rentals"))
            .orderBy(F.desc("nb_rentals"), F.asc_nulls_last("gender")))


def users_by_gender_approx(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct riders per gender, one sketch per partial aggregate."""
    return (trips.groupBy("gender")
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"),
                 F.count(F.lit(1)).alias("nb_rentals"))
            .orderBy(F.desc("nb_rentals"), F.asc_nulls_last("gender")))


def rentals_by_age_group(trips: DataFrame) -> DataFrame:
    return (trips.groupBy(age_group(F.col("age")).alias("age_group"))
            .agg(F.count(F.lit(1)).alias("nb_rentals"))
            .orderBy(F.desc("nb_rentals"), F.asc("age_group")))


def busiest_station(trips: DataFrame) -> DataFrame:
    return top_stations(trips, 1).drop("rank")


def top_stations(trips: DataFrame, n: int = 10) -> DataFrame:
    """The n busiest start stations, ranked 1..n.

    ``orderBy().limit(n)`` plans as a top-k: each partition keeps its n best
    rows and only those meet in one task, so the ranking window runs on at
    most n rows.
    """
    counts = trips.groupBy("start_station").agg(F.count(F.lit(1)).alias("nb_rentals"))
    order = [F.desc("nb_rentals"), F.asc_nulls_last("start_station")]
    top = counts.orderBy(*order).limit(n)
    return (top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "start_station", "nb_rentals")
            .orderBy("rank"))


def rentals_preview(trips: DataFrame, n: int = 5) -> DataFrame:
    order = [F.asc_nulls_last(c) for c in trips.columns]
    return trips.orderBy(*order).limit(n)


def rentals_station_profile(trips: DataFrame) -> DataFrame:
    """Count, morning trips, mean duration and revenue per station in one aggregation."""
    return (trips.groupBy("start_station")
            .agg(F.count(F.lit(1)).alias("nb_rentals"),
                 F.count_if(is_morning(F.hour("start_time"))).alias("morning_rentals"),
                 F.round(F.avg("duration_minutes"), 2).alias("avg_duration_minutes"),
                 F.round(F.sum("price"), 2).alias("revenue"))
            .orderBy(F.desc("nb_rentals"), F.asc_nulls_last("start_station")))


def rentals_demographics(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("gender", age_group(F.col("age")).alias("age_group"))
            .agg(F.count_distinct("user_id").alias("nb_users"),
                 F.count(F.lit(1)).alias("nb_rentals"))
            .orderBy(F.asc_nulls_last("gender"), F.asc("age_group")))


def rider_retention(trips: DataFrame) -> DataFrame:
    """Riders by the week of their first trip, and how many of them ride in each week since.

    Trips become one row per rider and week before riders are brought together,
    so a pass that many riders share is a few rows.
    """
    day = F.to_date("start_time")
    weeks = (trips.where("user_id IS NOT NULL AND start_time IS NOT NULL")
             .select("user_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct())
    cohort = Window.partitionBy("cohort_week")
    active = (weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"))
              .agg(F.count("*").alias("active_riders")))
    riders = F.max(F.when(F.col("week_no") == 0, F.col("active_riders"))).over(cohort)
    return (active.withColumn("cohort_riders", riders)
            .select("cohort_week", "week_no", "cohort_riders", "active_riders",
                    (F.col("active_riders") / F.col("cohort_riders")).alias("retention")))
