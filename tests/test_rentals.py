import pytest

from riverbed.operators.rentals import TRIP_SCHEMA
from riverbed.operators.stations import demand_forecast
from riverbed.plans import rentals as plans
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    ("long_rentals", plans.LONG_RENTALS_SQL, False),
    ("rentals_from_station", plans.RENTALS_FROM_STATION_SQL, False),
    ("rental_start_hours", plans.RENTAL_START_HOURS_SQL, False),
    ("rental_count", plans.RENTAL_COUNT_SQL, False),
    ("total_revenue", plans.TOTAL_REVENUE_SQL, False),
    ("rentals_per_station", plans.RENTALS_PER_STATION_SQL, True),
    ("avg_duration_per_station", plans.AVG_DURATION_PER_STATION_SQL, False),
    ("rentals_station_flows", plans.RENTALS_STATION_FLOWS_SQL, True),
    ("rentals_per_hour", plans.RENTALS_PER_HOUR_SQL, True),
    ("morning_stations", plans.MORNING_STATIONS_SQL, True),
    ("average_age", plans.AVERAGE_AGE_SQL, False),
    ("users_by_gender", plans.USERS_BY_GENDER_SQL, False),
    ("rentals_by_age_group", plans.RENTALS_BY_AGE_GROUP_SQL, True),
    ("busiest_station", plans.BUSIEST_STATION_SQL, True),
    ("top_stations", plans.TOP_STATIONS_SQL, True),
    ("rentals_preview", plans.RENTALS_PREVIEW_SQL, True),
    ("rentals_station_profile", plans.RENTALS_STATION_PROFILE_SQL, False),
    ("rentals_demographics", plans.RENTALS_DEMOGRAPHICS_SQL, False),
    ("rider_retention", plans.RIDER_RETENTION_SQL, False),
    ("station_stock_plan", plans.STATION_STOCK_PLAN_SQL, False),
    ("rentals_sql_report", plans.RENTALS_SQL_REPORT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_rentals_match_sql(spark, request, which, name, sql, ordered):
    tables = request.getfixturevalue(which)
    # rounded means may differ in the last cent where binary and decimal halves disagree
    assert_same_rows(getattr(plans, name)(spark, tables), sql, tables, tol=1e-6, ordered=ordered)


def test_users_by_gender_approx_error_bound(spark, tables_small):
    approx = {r["gender"]: r for r in plans.users_by_gender_approx(spark, tables_small).collect()}
    exact = {r["gender"]: r for r in plans.users_by_gender(spark, tables_small).collect()}
    assert approx.keys() == exact.keys()
    for g, row in exact.items():
        est = approx[g]["approx_users"]
        assert approx[g]["nb_rentals"] == row["nb_rentals"]
        if row["nb_users"] >= 1000:
            assert abs(est - row["nb_users"]) <= 0.05 * row["nb_users"]
        else:
            assert abs(est - row["nb_users"]) <= 10


def test_forecast_beats_last_week(spark, tables_small):
    rows = plans.station_demand_forecast(spark, tables_small).collect()
    assert len({(r["start_station"], r["day"]) for r in rows}) == len(rows) and len({r["day"] for r in rows}) == 7
    _, last_week = duckdb_result("""
        SELECT start_station, CAST(start_time AS DATE) + 7, count(*) FROM rentals
        WHERE start_time IS NOT NULL GROUP BY 1, 2""", tables_small)
    before = {(station, str(day)[:10]): n for station, day, n in last_week}
    ours = sum(abs(r["forecast"] - r["actual"]) for r in rows)
    naive = sum(abs(before.get((r["start_station"], str(r["day"])), 0) - r["actual"]) for r in rows)
    assert ours <= 0.9 * naive


def test_forecast_without_trips(spark):
    assert demand_forecast(spark.createDataFrame([], TRIP_SCHEMA)).count() == 0
