import math
import re

import pytest

from riverbed.operators import weather as ops
from riverbed.plans import weather as plans
from riverbed.sources.topics import TOPIC_SCHEMA

CONTROL = "".join(chr(c) for c in range(0x21))
DEC = re.compile(r"[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?)")
HEX = re.compile(r"[+-]?0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?\d+[fFdD]?")


def py_float(t):
    t = t.strip(CONTROL)
    if HEX.fullmatch(t):
        return float.fromhex(t.rstrip("fFdD"))
    if DEC.fullmatch(t):
        body = t if t.lstrip("+-") in ("NaN", "Infinity") else t.rstrip("fFdD")
        return float(body.replace("Infinity", "inf").replace("NaN", "nan"))
    return None


def py_parse(value):
    if value is None:
        return None
    fields = value.strip(CONTROL).split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) != 3:
        return None
    t, h = py_float(fields[1]), py_float(fields[2])
    if t is None or h is None:
        return None
    return fields[0].strip(CONTROL), t, h


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_parse_and_dead_letter_match_python(spark, request, which):
    tables = request.getfixturevalue(which)
    raw = plans.lines(spark, tables).collect()
    parsed = {(r["partition"], r["offset"]): r for r in plans.weather_parse(spark, tables).collect()}
    dead = {(r["partition"], r["offset"]) for r in plans.weather_dead_letter(spark, tables).collect()}
    for r in raw:
        k = (r["partition"], r["offset"])
        want = py_parse(r["value"])
        if want is None:
            assert k in dead and k not in parsed, r
        else:
            got = parsed[k]
            assert k not in dead
            assert got["station"] == want[0] and same(got["temperature"], want[1]) \
                and same(got["humidity"], want[2]), (r, got)


def test_literal_rules_on_built_rows(spark):
    values = ["S,35,50,,", "S,1.,.5", "S,+NaN,-Infinity", "S,0x1p3,1e2", "S,31.5d,6e1F",
              "S,inf,1", "S,nan,1", "S,,1", "S,31.5 C,1", " \"Q\" , 40 ,\t7\t", "S,1,2,3", "", "  ", None,
              ",20,30", "S,.,1", "S,1e,1"]
    rows = [(i, 0, None, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    got = {r["offset"]: (r["station"], r["temperature"], r["humidity"]) for r in ops.weather_parse(df).collect()}
    for i, v in enumerate(values):
        want = py_parse(v)
        if want is None:
            assert i not in got, v
        else:
            assert got[i][0] == want[0] and all(same(a, b) for a, b in zip(got[i][1:], want[1:])), v


def test_averages_and_stream_agree(spark, tables_small):
    raw = plans.lines(spark, tables_small).collect()
    acc = {}
    for r in raw:
        p = py_parse(r["value"])
        if p and p[1] > 30 and not math.isnan(p[1]):
            s = acc.setdefault(p[0], [0, 0.0, 0.0])
            s[0] += 1
            s[1] += p[1] * 9.0 / 5.0 + 32
            s[2] += p[2]
    batch = {r["station"]: r for r in plans.weather_station_averages(spark, tables_small).collect()}
    assert batch.keys() == acc.keys()
    for k, (n, t, h) in acc.items():
        assert batch[k]["count"] == n
        assert math.isclose(batch[k]["avg_temperature_f"], t / n, rel_tol=1e-9)
    stream = {r["station"]: r for r in plans.weather_analysis_stream(spark, tables_small).collect()}
    log = {r["key"]: r["value"] for r in plans.weather_changelog(spark, tables_small).collect()}
    assert stream.keys() == batch.keys() == log.keys()
    for k, r in stream.items():
        assert r["count"] == batch[k]["count"] and r["message"] == log[k]
        assert log[k].startswith(f"{k} : Temperature moyenne = ") and log[k].endswith(" %")


def test_message_format(spark):
    df = spark.createDataFrame([("A", 1, 95.25, 0.05), ("B", 1, float("nan"), float("inf")),
                                ("C", 1, -3.04, 1234567.0)],
                               "station string, count long, avg_temperature_f double, avg_humidity double")
    got = {r["key"]: r["value"] for r in ops.changelog_view(df).collect()}
    assert got["A"] == "A : Temperature moyenne = 95.3 F , Humidite moyenne = 0.1 %"
    assert got["B"] == "B : Temperature moyenne = NaN F , Humidite moyenne = Infinity %"
    assert got["C"] == "C : Temperature moyenne = -3.0 F , Humidite moyenne = 1234567.0 %"


def py_extremes(raw):
    """Per station: (min, time of min, max, time of max) over finite parsed temperatures."""
    best = {}
    for r in raw:
        p = py_parse(r["value"])
        if p is None or not math.isfinite(p[1]):
            continue
        station, t = p[0], p[1]
        where = (r["ts"], r["partition"], r["offset"])
        lo, hi = best.get(station, ((t, where), (-t, where)))
        best[station] = (min(lo, (t, where)), min(hi, (-t, where)))
    return {s: (lo[0], lo[1][0], -hi[0], hi[1][0]) for s, (lo, hi) in best.items()}


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_station_extremes_match_python(spark, request, which):
    tables = request.getfixturevalue(which)
    raw = plans.lines(spark, tables).collect()
    got = {r["station"]: (r["min_celsius"], r["min_at"], r["max_celsius"], r["max_at"])
           for r in plans.weather_station_extremes(spark, tables).collect()}
    assert got == py_extremes(raw)


def test_station_extremes_on_built_rows(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    at = [t0 + dt.timedelta(hours=i) for i in range(8)]
    # Made-up lines: ties on the extremes at different times, infinities and NaN that
    # must not count, a repeated copy of a record, and a station with only NaN.
    rows = [(0, 0, at[3], None, "A,10,50"), (1, 0, at[1], None, "A,10,50"), (2, 0, at[2], None, "A,-5,50"),
            (3, 0, at[4], None, "A,Infinity,50"), (4, 0, at[5], None, "A,-Infinity,50"),
            (5, 0, at[6], None, "A,NaN,50"), (6, 0, at[0], None, "A,-5,50"), (6, 0, at[0], None, "A,-5,50"),
            (7, 1, at[7], None, "B,NaN,1"), (8, 1, at[7], None, "C,0x1p3,1")]
    got = {r["station"]: tuple(r)[1:] for r in ops.station_extremes(spark.createDataFrame(rows, TOPIC_SCHEMA)).collect()}
    assert got == {"A": (-5.0, at[0], 10.0, at[1]), "C": (8.0, at[7], 8.0, at[7])}
