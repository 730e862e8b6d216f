"""Ready-to-run weather jobs over the weather topic table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.operators import weather as ops
from riverbed.session import work_dir
from riverbed.sources.tables import read_table
from riverbed.sources.topics import table_topic_stream
from riverbed.streaming import weather as streams
from riverbed.streaming.runner import AVAILABLE_NOW, finish


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_lines")


def weather_parse(spark, tables_dir):
    return ops.weather_parse(lines(spark, tables_dir))


def weather_dead_letter(spark, tables_dir):
    return ops.weather_dead_letter(lines(spark, tables_dir))


def weather_hot_readings(spark, tables_dir):
    return ops.hot_readings(ops.weather_parse(lines(spark, tables_dir)))


def weather_fahrenheit(spark, tables_dir):
    return ops.fahrenheit(ops.hot_readings(ops.weather_parse(lines(spark, tables_dir))))


def weather_station_averages(spark, tables_dir):
    return ops.station_averages(weather_fahrenheit(spark, tables_dir))


def weather_changelog(spark, tables_dir):
    return ops.changelog_view(weather_station_averages(spark, tables_dir))


def weather_station_extremes(spark, tables_dir):
    """Each station's coldest and hottest parsed reading, with the time it was read."""
    return ops.station_extremes(lines(spark, tables_dir))


def weather_analysis_stream(spark, tables_dir):
    """Replay the weather topic through the streaming analysis and read the changelog's latest view."""
    out = work_dir(spark, "weather-analysis")
    finish(streams.start_weather_analysis(spark, table_topic_stream(spark, tables_dir, "weather_lines"),
                                          f"{out}/changelog", f"{out}/_checkpoint", trigger=AVAILABLE_NOW))
    return streams.latest_messages(spark, f"{out}/changelog")
