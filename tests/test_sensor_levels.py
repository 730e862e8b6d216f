"""Level shifts and quantiles from stored summaries, against SQL and plain Python."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from riverbed.operators import sensor_levels, sensor_summaries
from riverbed.plans import sensors
from tests.compare import assert_same_rows

READING = "id long, timestamp timestamp_ntz, capteur string, valeur double, unite string"
START = datetime(2026, 1, 5)


@pytest.mark.parametrize("tables", ["tables_tiny", "tables_small", "tables_odd"])
def test_shifts_against_sql(spark, request, tables):
    tables = request.getfixturevalue(tables)
    assert_same_rows(sensors.sensor_level_shifts(spark, tables), sensors.SENSOR_LEVEL_SHIFTS_SQL, tables, tol=1e-6)


def test_a_shift_is_found_where_it_begins(spark):
    # Made-up readings, one each hour: a sensor that jumps, the same one 1,000 higher, a steady one and a constant one.
    rng = np.random.default_rng(1)
    noise = rng.normal(0, 1, 400).round(1).tolist()
    rows = [(k, START + timedelta(hours=k), name, base + v * (name != "constant") + 2.0 * (k >= 250) * (name in ("jump", "high")), None)
            for name, base in (("jump", 20.0), ("high", 1020.0), ("steady", 20.0), ("constant", 20.0)) for k, v in enumerate(noise)]
    odd = [(1, None, "jump", 900.0, None), (1, START, None, 900.0, None), (1, START, "jump", float("nan"), None), (1, START, "jump", None, None)]
    got = {r["capteur"]: r for r in sensor_levels.level_shifts(spark.createDataFrame(rows + rows[:99] + odd, READING)).collect()}
    assert got.keys() == {"jump", "high"}
    assert abs(got["jump"]["shifted_at"] - START - timedelta(hours=250)) <= timedelta(hours=5)
    assert got["high"]["shifted_at"] == got["jump"]["shifted_at"] and got["high"]["strength"] == pytest.approx(got["jump"]["strength"])
    assert got["jump"]["mean_after"] - got["jump"]["mean_before"] == pytest.approx(2, abs=0.3)


def test_a_constant_value_is_no_shift_whatever_its_rounding(spark):
    # Made-up readings: all lines of a sensor but the last at one instant, each with a value that sums can't hold exactly.
    rows = [(k, START + timedelta(hours=k // (n - 1)), f"{value}-{n}", value, None) for value in (0.1, 20.3, 0.7) for n in range(5, 40) for k in range(n)]
    assert sensor_levels.level_shifts(spark.createDataFrame(rows, READING)).count() == 0


def check_quantiles(found, values):
    assert found
    for r in found:
        inside = np.array([v for day, v in values[r["capteur"]] if r["first_day"] <= day <= r["last_day"]])
        assert r["n_readings"] == len(inside) and inside.min() <= r["q05"] <= r["q50"] <= r["q95"] <= inside.max()
        for name, p in sensor_summaries.QUANTILES.items():
            assert (inside < r[name]).mean() <= p + 0.01 and (inside <= r[name]).mean() >= p - 0.01


def test_quantiles_of_weeks_months_and_any_span(spark, tables_small):
    values = {}
    for r in sensor_levels.finite_readings(sensors.readings(spark, tables_small)).collect():
        values.setdefault(r["capteur"], []).append((r["timestamp"].date(), r["valeur"]))
    got = sensors.sensor_span_quantiles(spark, tables_small).collect()
    check_quantiles(got, values)
    spans = {(d - timedelta(d.weekday()), d + timedelta(6 - d.weekday())) for of in values.values() for d, _ in of}
    assert spans < {(r["first_day"], r["last_day"]) for r in got}
    one = [(date(2026, 1, 20), date(2026, 2, 2))]
    check_quantiles(sensors.sensor_span_quantiles(spark, tables_small, one).collect(), values)


def test_readings_are_dealt_out_before_repeated_ones_are_dropped(spark):
    # A made-up reading; the plan is what counts: no task may hold the different readings of a whole file.
    shifts = sensor_levels.level_shifts(spark.createDataFrame([(1, START, "s", 1.0, None)], READING))
    plan = shifts._jdf.queryExecution().executedPlan().toString()
    lowest = [line for line in plan.splitlines() if "HashAggregate" in line or "Exchange" in line][-1]
    assert "hashpartitioning(capteur" in lowest and str(sensor_levels.READING_PARTITIONS) in lowest
