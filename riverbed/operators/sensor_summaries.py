"""Daily summaries of sensor values that merge into quantiles over any span of days.

A summary is a sketch of a few kilobytes, whatever the number of readings. Days
are summarised once, as files arrive; every span is then answered from them.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.sensor_levels import finite_readings

#: Larger sketches are more exact: at this size ranks are off by about 0.2 %.
SKETCH_SIZE = 1600
QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95}
SUMMARY = "day date, capteur string, n_readings long, sketch binary"


def day_summaries(readings: DataFrame) -> DataFrame:
    """One row per day and sensor with finite readings. Tasks summarise what they have before anything is shuffled."""
    return (finite_readings(readings).groupBy(F.to_date("timestamp").alias("day"), "capteur")
            .agg(F.count("*").alias("n_readings"), F.kll_sketch_agg_double("valeur", F.lit(SKETCH_SIZE)).alias("sketch")))


def weeks_and_months(summaries: DataFrame) -> DataFrame:
    """All weeks from Monday to Sunday and all calendar months that have a summary."""
    week, month = F.date_trunc("week", "day").cast("date"), F.trunc("day", "month")
    spans = F.array(F.struct(week.alias("first_day"), F.date_add(week, 6).alias("last_day")),
                    F.struct(month.alias("first_day"), F.last_day("day").alias("last_day")))
    return summaries.select("day").distinct().select(F.explode(spans).alias("span")).select("span.*").distinct()


def span_quantiles(summaries: DataFrame, spans: Iterable[tuple[date, date]] | None = None) -> DataFrame:
    """Number of readings and quantiles per sensor and span, both days of a span included; weeks and months by default."""
    wanted = (weeks_and_months(summaries) if spans is None
              else summaries.sparkSession.createDataFrame(list(spans), "first_day date, last_day date").distinct())
    days = wanted.where("first_day <= last_day").withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = (summaries.join(days, "day").groupBy("capteur", "first_day", "last_day")
              .agg(F.sum("n_readings").alias("n_readings"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")))
    return merged.select("capteur", "first_day", "last_day", "n_readings",
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in QUANTILES.items()])
