"""Results on small made-up rows at the boundaries of each rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riverbed.functions.numbers import two_decimal_text
from riverbed.operators import rentals, sales, sensors
from riverbed.plans.rentals_report import rentals_sql_report
from riverbed.plans.zone_staging import SALES_LINE_SCHEMA


def trip(i, start, minutes=10, age=30, station="A", gender="F"):
    return (i, f"U{i}", age, gender, start, start + dt.timedelta(minutes=minutes), station, "B", minutes, 1.0)


def test_rental_boundaries(spark):
    day = dt.datetime(2026, 1, 5)
    at = lambda h, m=0, s=0: day + dt.timedelta(hours=h, minutes=m, seconds=s)
    rows = [trip(1, at(6, 59, 59), 30, 17), trip(2, at(7), 31, 18), trip(3, at(12, 59, 59), 1, 30), trip(4, at(13), 1, 31)]
    frame = spark.createDataFrame(rows, rentals.TRIP_SCHEMA)
    assert [r["rental_id"] for r in rentals.long_rentals(frame).collect()] == [2]
    assert [tuple(r)[:2] for r in rentals.morning_stations(frame).collect()] == [("A", 2)]
    groups = {tuple(r) for r in rentals.rentals_by_age_group(frame).collect()}
    assert sum(n for _, n in groups) == 4 and sorted(n for _, n in groups) == [1, 1, 2]


def test_most_first(spark):
    day = dt.datetime(2026, 1, 5)
    rows = [trip(1, day, 5, station="short"), trip(2, day, 50, station="long"), trip(3, day, 20, gender="M"), trip(4, day, 20)]
    frame = spark.createDataFrame(rows, rentals.TRIP_SCHEMA)
    assert [r[0] for r in rentals.avg_duration_per_station(frame).collect()] == ["long", "A", "short"]
    assert [r["gender"] for r in rentals.users_by_gender(frame).collect()] == ["F", "M"]


def test_report_on_an_empty_table(spark):
    got = {r["analysis"]: r["nb_rentals"] for r in rentals_sql_report(spark, spark.createDataFrame([], rentals.TRIP_SCHEMA)).collect()}
    assert got == {"total_rentals": 0, "total_revenue": None, "average_age": None}


def test_hours_are_wall_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = [(1, dt.datetime(2026, 3, 29, h, 10), "s", 1.0, "C") for h in (2, 3)] + [(1, None, "s", 1.0, "C")]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        got = sensors.hourly_profile(spark.createDataFrame(rows, sensors.READING_SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r["hour"] for r in got} == {dt.datetime(2026, 3, 29, 2), dt.datetime(2026, 3, 29, 3), None}


@pytest.mark.parametrize("value,text", [(23500.0, "23500.0"), (1234.5, "1234.5"), (1234.567, "1234.57"), (0.0, "0.0"), (-2.25, "-2.25"),
                                        (1e37, "1" + "0" * 37 + ".0"), (float("inf"), "Infinity"), (float("nan"), "NaN")])
def test_amounts_print_in_full(spark, value, text):
    assert spark.createDataFrame([(value,)], "v double").select(two_decimal_text(F.col("v"))).first()[0] == text


def test_revenue_and_report_lines(spark):
    # One quantity is beyond 64 bits: its amount counts all the same.
    rows = [(1, 2, "v1", "Tunis", "p", " 2.5 ", "2"), (1, 3, "v2", "Sfax", "q", "1e2", "99999999999999999999"),
            (2, 2, "v3", "Tunis", "q", "1.25", "1"), (0, 9, "v4", "Sousse", "p", ".5", "+3")]
    lines = sales.amounts(spark.createDataFrame(rows, SALES_LINE_SCHEMA))
    cities = sales.in_first_appearance_order(sales.revenue_by(lines, "ville"), "ville")
    report = [r["line"] for r in sales.linear_report(spark, cities).orderBy("position").collect()]
    assert report[3:] == ["Sousse : 1.5 DH", "Tunis : 6.25 DH", "Sfax : 10000000000000000000000.0 DH"]
