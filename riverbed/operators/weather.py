"""Weather lines: parsing raw CSV values, hot-reading filters, Fahrenheit means and messages.

Parsing is done with Spark string functions and a regular expression for the
JVM floating-point literal grammar, so it stays inside generated code; the
same functions serve the batch jobs and the streaming analysis.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.numbers import jvm_double, one_decimal_text
from riverbed.functions.text import control_trim

HOT_CELSIUS = 30.0
MESSAGE_FORMAT = "%s : Temperature moyenne = %s F , Humidite moyenne = %s %%"


def _fields(value: Column) -> Column:
    """Split on every comma after trimming, dropping trailing empty fields."""
    return F.split(F.regexp_replace(control_trim(value), ",+$", ""), ",", -1)


def with_parsed(lines: DataFrame) -> DataFrame:
    """Add station, temperature, humidity and ``_ok`` (the line parsed) to each record."""
    fields = _fields(F.col("value"))
    ok_shape = F.coalesce(F.size(fields) == 3, F.lit(False))
    temperature = F.when(ok_shape, jvm_double(F.get(fields, 1)))
    humidity = F.when(ok_shape, jvm_double(F.get(fields, 2)))
    return lines.select(
        "*",
        F.when(ok_shape, control_trim(F.get(fields, 0))).alias("station"),
        temperature.alias("temperature"),
        humidity.alias("humidity"),
    ).withColumn("_ok", F.col("temperature").isNotNull() & F.col("humidity").isNotNull())


def weather_parse(lines: DataFrame) -> DataFrame:
    return (with_parsed(lines).where("_ok")
            .select("offset", "partition", "station", "temperature", "humidity"))


def weather_dead_letter(lines: DataFrame) -> DataFrame:
    return with_parsed(lines).where(~F.col("_ok")).select("offset", "partition", "key", "value")


def hot_readings(parsed: DataFrame, celsius: float = HOT_CELSIUS) -> DataFrame:
    # Spark orders NaN above every number, so NaN is excluded explicitly
    return parsed.where((F.col("temperature") > F.lit(celsius)) & ~F.isnan("temperature"))


def to_fahrenheit(celsius: Column) -> Column:
    return celsius * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def fahrenheit(hot: DataFrame) -> DataFrame:
    return hot.withColumn("temperature", to_fahrenheit(F.col("temperature")))


def station_averages(readings_f: DataFrame) -> DataFrame:
    return readings_f.groupBy("station").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("temperature").alias("avg_temperature_f"),
        F.avg("humidity").alias("avg_humidity"),
    )


def message(station: Column, avg_t: Column, avg_h: Column) -> Column:
    return F.format_string(MESSAGE_FORMAT, station, one_decimal_text(avg_t), one_decimal_text(avg_h))


def with_message(averages: DataFrame) -> DataFrame:
    return averages.withColumn("message", message(F.col("station"), F.col("avg_temperature_f"),
                                                  F.col("avg_humidity")))


def changelog_view(averages: DataFrame) -> DataFrame:
    return with_message(averages).select(F.col("station").alias("key"), F.col("message").alias("value"))


def station_extremes(lines: DataFrame) -> DataFrame:
    """Per station, the lowest and highest parsed Celsius temperature and when each was read.

    Only finite temperatures count: the bound ``abs(t) < Infinity`` drops both
    infinities and NaN (Spark orders NaN above Infinity). Each extreme is the minimum
    of a (temperature, ts) struct, with the temperature negated for
    the maximum, so a tie goes to the earliest reading and repeated copies of a record
    change nothing. The lines are hash-aggregated to the earliest time of each station
    and temperature; only these rows go through the minimum of structs, for which Spark
    sorts.
    """
    readings = (with_parsed(lines).where(F.col("_ok") & (F.abs("temperature") < F.lit(float("inf"))))
                .groupBy("station", "temperature").agg(F.min("ts").alias("ts")))
    low = F.min(F.struct(F.col("temperature").alias("celsius"), "ts"))
    high = F.min(F.struct((-F.col("temperature")).alias("celsius"), "ts"))
    return (readings.groupBy("station").agg(low.alias("low"), high.alias("high"))
            .select("station",
                    F.col("low.celsius").alias("min_celsius"), F.col("low.ts").alias("min_at"),
                    (-F.col("high.celsius")).alias("max_celsius"), F.col("high.ts").alias("max_at")))
