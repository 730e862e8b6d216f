"""Station planning: bikes needed at midnight, and a forecast of the coming week's trips."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FORECAST_DAYS = 7
#: Whole weeks before the forecast that rates are learned from.
HISTORY_WEEKS = 8
FORECAST = "start_station string, day date, actual long, forecast double"


def stock_plan(trips: DataFrame) -> DataFrame:
    """Per station and day: departures, arrivals and the bikes that must stand there at midnight.

    The running balance is built within each hour first, then over the day's
    hours, so a busy station is spread over tasks. The window's default frame
    takes rows of equal time together: a bike that arrives can leave at once.
    """
    moves = trips.select(F.explode(F.array(
        F.struct(F.col("start_station").alias("station"), F.col("start_time").alias("at"), F.lit(1).alias("out")),
        F.struct(F.col("end_station").alias("station"), F.col("end_time").alias("at"), F.lit(-1).alias("out")),
    )).alias("move")).select("move.*").where("station IS NOT NULL AND at IS NOT NULL")
    moves = moves.withColumns({"day": F.to_date("at"), "hour": F.hour("at")})
    hours = (moves.withColumn("balance", F.sum("out").over(Window.partitionBy("station", "day", "hour").orderBy("at")))
             .groupBy("station", "day", "hour")
             .agg(F.count_if(F.col("out") > 0).alias("departures"), F.count_if(F.col("out") < 0).alias("arrivals"),
                  F.max("balance").alias("peak")))
    earlier = Window.partitionBy("station", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("departures") - F.col("arrivals")).over(earlier), F.lit(0))
    return (hours.withColumn("peak", F.col("peak") + before).groupBy("station", "day")
            .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
                 F.greatest(F.max("peak"), F.lit(0)).alias("bikes_needed")))


def poisson_median(mean: Column) -> Column:
    """The number that a Poisson count is as often above as below; it has the least absolute error."""
    return F.when(mean > 0, F.greatest(F.lit(0.0), F.floor(mean + 1 / 3 - 0.02 / mean).cast("double"))).otherwise(0.0)


def demand_forecast(trips: DataFrame, days: int = FORECAST_DAYS, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Trips of each known station on each of the last ``days`` days, with a forecast from the time before.

    A station's daily rate over the last ``weeks`` weeks (fewer, if trips don't
    go back so far) is scaled by how busy all stations are on that day of the week.
    """
    starts = (trips.where("start_station IS NOT NULL AND start_time IS NOT NULL")
              .groupBy("start_station", F.to_date("start_time").alias("day")).agg(F.count("*").alias("actual")))
    oldest, latest = starts.agg(F.min("day"), F.max("day")).first()
    if latest is None:
        return trips.sparkSession.createDataFrame([], FORECAST)
    first = latest - timedelta(days - 1)
    weeks = max(1, min(weeks, -(-(first - oldest).days // 7)))
    past = starts.where(F.col("day") < F.lit(first))
    recent = F.col("day") >= F.lit(first - timedelta(7 * weeks))
    per_weekday = past.where(recent).groupBy(F.weekday("day").alias("weekday")).agg(F.sum("actual").alias("n"))
    busy = {r["weekday"]: r["n"] for r in per_weekday.collect()}
    factors = F.array(*[F.lit(7 * busy.get(d, 0) / max(1, sum(busy.values()))) for d in range(7)])

    rates = past.groupBy("start_station").agg(
        (F.coalesce(F.sum(F.when(recent, F.col("actual"))), F.lit(0)) / (7 * weeks)).alias("rate"))
    wanted = rates.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(latest))))
    mean = F.col("rate") * F.get(factors, F.weekday("day"))
    return (wanted.join(starts.where(F.col("day") >= F.lit(first)), ["start_station", "day"], "left")
            .select("start_station", "day", F.coalesce("actual", F.lit(0)).alias("actual"),
                    poisson_median(mean).alias("forecast")))
