import pytest

from riverbed.plans import sensors as plans
from tests.compare import assert_same_rows

CASES = [
    ("sensor_alerts", plans.SENSOR_ALERTS_SQL),
    ("sensor_status", plans.SENSOR_STATUS_SQL),
    ("sensor_typed_alerts", plans.SENSOR_TYPED_ALERTS_SQL),
    ("sensor_running_stats", plans.SENSOR_RUNNING_STATS_SQL),
    ("sensor_hourly_profile", plans.SENSOR_HOURLY_PROFILE_SQL),
    ("sensors_above_mean", plans.SENSORS_ABOVE_MEAN_SQL),
    ("sensor_alert_episodes", plans.SENSOR_ALERT_EPISODES_SQL),
    ("sensor_outliers", plans.SENSOR_OUTLIERS_SQL),
    ("sensor_history_build", plans.SENSOR_HISTORY_BUILD_SQL),
    ("sensor_status_summary", plans.SENSOR_STATUS_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_sensors_match_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(getattr(plans, name)(spark, tables), sql, tables, tol=1e-9)


def test_status_rules_on_built_rows(spark):
    from riverbed.operators import sensors as ops
    rows = [
        (1, None, "CAPTEUR_TEMP_A", 35.0, "C"),
        (2, None, "CAPTEUR_TEMP_A", 35.1, "C"),
        (3, None, "CAPTEUR_HUM_TEMP_B", 50.0, "%"),
        (4, None, "CAPTEUR_HUM_B", 80.5, "%"),
        (5, None, "capteur_temp_c", 99.0, "C"),
        (6, None, "CAPTEUR_PRES_D", float("nan"), "hPa"),
        (7, None, "CAPTEUR_HUM_B", float("nan"), "%"),
        (8, None, None, 99.0, None),
        (9, None, "CAPTEUR_TEMP_A", None, "C"),
    ]
    df = spark.createDataFrame(rows, ops.READING_SCHEMA)
    got = {r["id"]: r["statut"] for r in ops.with_status(df).collect()}
    assert got == {1: "NORMAL", 2: "ANORMAL", 3: "ANORMAL", 4: "ANORMAL", 5: "NORMAL",
                   6: "NORMAL", 7: "ANORMAL", 8: "NORMAL", 9: "NORMAL"}
    alert_ids = sorted(r["id"] for r in ops.alerts(df).collect())
    assert alert_ids == [2, 3, 4, 5, 6, 7, 8]
