import json

import pytest

from riverbed.operators import clicks as ops
from riverbed.plans import clicks as plans
from riverbed.streaming import clicks as streams
from riverbed.streaming.runner import AVAILABLE_NOW, finish
from tests.compare import assert_same_rows

CASES = [
    ("click_events", plans.CLICK_EVENTS_SQL),
    ("clicks_per_user", plans.CLICKS_PER_USER_SQL),
    ("clicks_global", plans.CLICKS_GLOBAL_SQL),
    ("click_changelog", plans.CLICK_CHANGELOG_SQL),
    ("click_counts_parse", plans.CLICK_COUNTS_PARSE_SQL),
    ("latest_click_counts", plans.LATEST_CLICK_COUNTS_SQL),
    ("click_counter_recovery", plans.CLICK_COUNTER_RECOVERY_SQL),
    ("click_total", plans.CLICK_TOTAL_SQL),
    ("click_counter_stream", plans.CLICK_COUNTER_STREAM_SQL),
    ("click_count_view", plans.CLICK_COUNT_VIEW_SQL),
    ("click_end_to_end", plans.CLICK_END_TO_END_SQL),
    ("click_sessions", plans.CLICK_SESSIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_clicks_match_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(getattr(plans, name)(spark, tables), sql, tables)


def py_key(body):
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return "none"
    if not isinstance(obj, dict):
        return "none"
    if "userId" not in obj:
        return "user1"
    v = obj["userId"]
    return v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def test_events_match_python(spark, tables_odd):
    raw = plans.requests(spark, tables_odd).collect()
    got = {r["request_id"]: r["key"] for r in plans.click_events(spark, tables_odd).collect()}
    for r in raw:
        want = py_key(r["body"])
        if want == "none":
            assert r["request_id"] not in got, r
        else:
            assert got[r["request_id"]] == want, r


def test_approx_users_error_bound(spark, tables_small):
    from pyspark.sql import functions as F
    from riverbed.operators import clicks as ops
    events = ops.click_events(plans.requests(spark, tables_small)).where("key IS NOT NULL")
    exact = {r["day"]: r for r in events.groupBy(F.to_date("received_at").alias("day"))
             .agg(F.count_distinct("key").alias("n"), F.count(F.lit(1)).alias("c")).collect()}
    approx = {r["day"]: r for r in plans.click_users_approx(spark, tables_small).collect()}
    assert approx.keys() == exact.keys()
    for d, r in exact.items():
        assert approx[d]["n_clicks"] == r["c"]
        bound = 0.05 * r["n"] if r["n"] >= 1000 else 10
        assert abs(approx[d]["approx_users"] - r["n"]) <= bound


def py_sessions(clicks, gap_seconds):
    """Sessions by walking each user's clicks in time order."""
    by_user = {}
    for key, at in clicks:
        if key is not None:
            by_user.setdefault(key, []).append(at)
    out = []
    for key, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap_seconds:
                out.append((key, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((key, start, prev, n))
    return sorted(out)


def test_click_sessions_match_a_walk_over_each_user(spark):
    import datetime as dt
    import random

    from riverbed.operators.clicks import click_sessions

    # Made-up clicks: a busy user whose sessions cross hour and day boundaries, clicks
    # exactly one gap apart, repeated times, a NULL user, and clicks around the
    # March daylight-saving change of the session's time zone.
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 10, 0, 50)
    clicks = []
    t = base
    for _ in range(400):
        t += dt.timedelta(seconds=rng.choice([1, 60, 600, 1799, 1800, 1801, 3600, 7200]))
        clicks.append(("busy", t))
    clicks += [("busy", clicks[10][1]), ("busy", clicks[10][1])]
    clicks += [("quiet", base), ("quiet", base + dt.timedelta(seconds=1800)),
               ("quiet", base + dt.timedelta(seconds=3600, microseconds=1)), (None, base)]
    frame = spark.createDataFrame(clicks, "key string, received_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = sorted((r.key, r.first_click, r.last_click, r.n_clicks)
                     for r in click_sessions(frame, gap_seconds=1800).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == py_sessions(clicks, 1800)


def test_only_strict_json_objects_are_events(spark):
    # Made-up bodies: each of the first group is one valid JSON object, none of the second is.
    good = ['{"userId":"a"}', ' { } ', '{"userId":{"x":[1,"]"]}}', '{"userId":"a, \\"end\\"]"}']
    bad = ["{'userId':'a'}", '{"userId":"a"}xyz', '{"a":1} ]', '{"a":1},{"b":2}', '{"a":1}{"b":2}', "[1,2]", "null", "", None,
           '{"a":NaN}', '{"a":1},"end"]']
    rows = [(i, None, body) for i, body in enumerate(good + bad)]
    frame = spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, body string")
    assert sorted(r["request_id"] for r in ops.click_events(frame).collect()) == list(range(len(good)))


def test_counts_hold_digits_only(spark):
    values = ["5", "+7", "-1", "5\n", "6\r\n", "5\u2028", " 5", "5.0", "", "12a", None, "99999999999999999999"]
    frame = spark.createDataFrame([(i, 0, "k", v) for i, v in enumerate(values)], "offset long, partition int, key string, value string")
    assert [r["count"] for r in ops.parse_counts(frame).orderBy("offset").collect()] == [5, 7, -1]


def test_total_of_the_view(spark, tables_small, tmp_path):
    assert streams.read_count_total(spark, str(tmp_path / "nothing-yet")).first()[0] == 0
    assert plans.click_count_view_total(spark, tables_small).first()[0] == plans.click_total(spark, tables_small).first()[0]


def test_counter_restarts_with_its_counts(spark, tmp_path):
    out = str(tmp_path)
    for i in (1, 2):
        spark.createDataFrame([(i, "a", "click", None)], streams.EVENT_SCHEMA).write.mode("append").parquet(f"{out}/events")
        finish(streams.start_click_counter(spark, streams.event_stream(spark, f"{out}/events"), f"{out}/log", f"{out}/checkpoint",
                                           AVAILABLE_NOW))
    assert [tuple(r) for r in streams.changelog_view(spark, f"{out}/log").collect()] == [("a", 2)]


@pytest.mark.parametrize("slot", [1, 2, 3, 1_000_000])
def test_recovery_is_the_same_for_any_slot(spark, slot):
    rows = [("a", n, 0, k) for k, n in enumerate([3, 3, 5, 2, 4, 0, 1])] + [("b", 7, 0, 9), ("b", -1, 0, 10)]
    parsed = spark.createDataFrame(rows, "key string, count long, partition int, offset long")
    assert {tuple(r) for r in ops.recovered_clicks(parsed, slot).collect()} == {("a", 10, 2, 1), ("b", 7, 0, 7)}
