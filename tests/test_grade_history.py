"""The history of grades against plain Python, and while files arrive in any order."""

from datetime import datetime
from itertools import groupby

import pytest
from riverbed.streaming import grades
from riverbed.streaming.runner import AVAILABLE_NOW, finish

LINE = "file_id long, line_no int, nom string, filiere string, moyenne double, sent_at timestamp_ntz"


def plain_history(lines):
    """``lines`` are (nom, filiere, sent_at, file_id, line_no, moyenne) with grades as text, so that NaN equals NaN."""
    last = {line[:3]: line[5] for line in sorted(lines)}
    rows = []
    for student, of in groupby(sorted(last.items()), key=lambda x: x[0][:2]):
        periods = []
        for (_, _, at), grade in of:
            if not periods or periods[-1][0] != grade:
                periods.append((grade, at))
        rows += [(*student, grade, at, end) for (grade, at), (_, end) in zip(periods, [*periods[1:], (None, None)])]
    return rows


def found(history):
    return sorted(((r["nom"], r["filiere"], str(r["moyenne"]), r["valid_from"], r["valid_to"]) for r in history.collect()), key=str)


def test_late_and_repeated_files(spark, tmp_path):
    # Made-up files, sent on the 1st to 6th of a month and processed in another order, one of them twice.
    day = {k: datetime(2026, 1, k) for k in range(1, 7)}
    files = {1: 12.0, 5: 12.0, 3: 15.0, 2: 12.0, 6: float("nan"), 4: 15.0}
    for number in [*files, 3]:
        rows = [(number, 2, "Al", "Info", files[number], day[number]), (number, 3, None, "Info", 1.0, day[number])]
        spark.createDataFrame(rows, LINE).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(LINE).parquet(f"{tmp_path}/in")
        finish(grades.start_grade_history(stream, f"{tmp_path}/history", f"{tmp_path}/checkpoint", AVAILABLE_NOW))
        if number == 5:
            assert found(grades.read_grade_history(spark, f"{tmp_path}/history")) == [("Al", "Info", "12.0", day[1], None)]
    periods = sorted(found(grades.read_grade_history(spark, f"{tmp_path}/history")), key=lambda r: r[3])
    assert [r[2:] for r in periods] == [("12.0", day[1], day[3]), ("15.0", day[3], day[5]), ("12.0", day[5], day[6]), ("nan", day[6], None)]
