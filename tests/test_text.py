import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from riverbed.operators import text as ops
from riverbed.plans import text as plans
from riverbed.sources.topics import TOPIC_SCHEMA, topic_stream
from riverbed.streaming import text as streams
from riverbed.streaming.runner import AVAILABLE_NOW, finish

ASCII_RUN = re.compile(r"[ \t\n\x0b\f\r]+")
CONTROL = "".join(chr(c) for c in range(0x21))


def py_normalize(v):
    v = "" if v is None else v
    return ASCII_RUN.sub(" ", v.strip(CONTROL)).upper()


def py_reason(n, words):
    if n == "":
        return "empty"
    if len(n.encode("utf-16-le")) // 2 > 100:
        return "too_long"
    if any(w in n for w in words):
        return "forbidden_word"
    return None


def messages_rows(spark, tables):
    return plans.messages(spark, tables).collect()


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_validate_matches_python(spark, request, which):
    tables = request.getfixturevalue(which)
    raw = {r["offset"]: r["value"] for r in messages_rows(spark, tables)}
    got = {r["offset"]: r for r in plans.text_validate(spark, tables).collect()}
    assert got.keys() == raw.keys()
    for off, v in raw.items():
        n = py_normalize(v)
        assert got[off]["normalized"] == n, (off, v)
        why = py_reason(n, ops.FORBIDDEN_WORDS)
        assert got[off]["reason"] == why and got[off]["is_valid"] == (why is None), off


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_blocklist_matches_python(spark, request, which):
    tables = request.getfixturevalue(which)
    words = {w["word"].strip(CONTROL).upper() for w in
             spark.read.parquet(f"{tables}/blocked_words.parquet").collect()} - {""}
    raw = {r["offset"]: r["value"] for r in messages_rows(spark, tables)}
    got = {r["offset"]: r for r in plans.text_blocklist_filter(spark, tables).collect()}
    assert got.keys() == raw.keys()
    for off, v in raw.items():
        assert got[off]["reason"] == py_reason(py_normalize(v), words), (off, v)


@pytest.mark.parametrize("extra", [None, 0, 6000])
def test_blocklist_of_any_size(spark, tables_tiny, extra):
    msgs = plans.messages(spark, tables_tiny)
    words = spark.createDataFrame([(f" filler{i}word",) for i in range(extra)] if extra else [], "word string")
    if extra is None:
        words = words.union(spark.createDataFrame([], "word string"))
    else:
        words = words.union(spark.read.parquet(f"{tables_tiny}/blocked_words.parquet").select("word"))
    known = {w["word"].strip(CONTROL).upper() for w in words.collect()} - {""}
    got = {r["offset"]: r["reason"] for r in ops.text_blocklist_validate(msgs, words).collect()}
    assert got == {r["offset"]: py_reason(py_normalize(r["value"]), known) for r in msgs.collect()}


def test_added_word_applies_to_later_batches(spark, tmp_path):
    # Made-up messages, one file per batch; the word list grows after the first batch.
    source, out = str(tmp_path / "topic"), str(tmp_path / "out")
    words = ["spam"]

    def deliver(offset):
        spark.createDataFrame([(offset, 0, None, None, "fresh eggs")], TOPIC_SCHEMA).write.mode("append").parquet(source)

    def run():
        finish(streams.start_blocklist_cleaning(
            spark, topic_stream(spark, source), lambda: spark.createDataFrame([(w,) for w in words], "word string"),
            f"{out}/checked", f"{out}/checkpoint", AVAILABLE_NOW))

    deliver(1)
    run()
    words.append("Eggs")
    deliver(2)
    run()
    got = {r["offset"]: r["reason"] for r in streams.read_blocklist_checked(spark, f"{out}/checked").collect()}
    assert got == {1: None, 2: "forbidden_word"}


def test_cleaning_restarts_without_loss_or_repeats(spark, tmp_path):
    source, out = str(tmp_path / "topic"), str(tmp_path / "out")
    for offset in (1, 2):
        spark.createDataFrame([(offset, 0, None, None, f"text {offset}")], TOPIC_SCHEMA).write.mode("append").parquet(source)
        finish(streams.start_text_cleaning(topic_stream(spark, source), f"{out}/routed", f"{out}/checkpoint", AVAILABLE_NOW))
    assert sorted(r["offset"] for r in streams.read_routed(spark, f"{out}/routed").collect()) == [1, 2]


def test_normalize_rules_on_built_rows(spark):
    rows = [(1, 0, None, "k", None), (2, 0, None, None, " \t a \n\n b\u00a0 "),
            (3, 0, None, None, "straße ﬁle"), (4, 0, None, None, "\U0001F600" * 50),
            (5, 0, None, None, "\U0001F600" * 51), (6, 0, None, None, "hackathon"),
            (7, 0, None, None, "\x01\x00 x \x0b\t")]
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    got = {r["offset"]: (r["normalized"], r["reason"]) for r in ops.text_validate(df).collect()}
    assert got[1] == ("", "empty")
    assert got[2] == ("A B\u00a0", None)
    assert got[3] == ("STRASSE FILE", None)
    assert got[4][1] is None and got[5][1] == "too_long"
    assert got[6] == ("HACKATHON", "forbidden_word")
    assert got[7] == ("X", None)
    again = ops.normalize(F.col("normalized"))
    assert ops.text_normalize(df).where(again != F.col("normalized")).count() == 0


def test_summary_and_stream_agree(spark, tables_small):
    routes = plans.text_cleaning_stream(spark, tables_small)
    batch = ops.text_routes(plans.messages(spark, tables_small))
    assert routes.exceptAll(batch).count() == 0 and batch.exceptAll(routes).count() == 0
    summary = plans.text_rejection_summary(spark, tables_small).collect()
    assert sum(r["n_records"] for r in summary) == plans.messages(spark, tables_small).count()


def test_words_apply_from_their_time_on(spark):
    day = dt.datetime(2026, 2, 1)
    later = day + dt.timedelta(microseconds=1)
    # Made-up messages and words.
    messages = spark.createDataFrame([(1, 0, day, None, "a spammer"), (2, 0, later, None, "a spammer"), (3, 0, day, None, "old")],
                                     "offset long, partition int, ts timestamp_ntz, key string, value string")
    words = spark.createDataFrame([("Spam ", later), ("old", later), ("OLD", day), (" ", day)], "word string, since timestamp_ntz")
    got = ops.text_blocklist_validate(messages, words, "since").collect()
    assert {r["offset"]: r["reason"] for r in got} == {1: None, 2: "forbidden_word", 3: "forbidden_word"}


def test_words_that_begin_alike_and_records_that_share_an_offset(spark):
    day = dt.datetime(2026, 2, 1)
    # Made-up messages and words.
    rows = [(1, 0, day, "my cat"), (2, 0, day, "concatenate"), (3, 0, day, "ca"), (4, 0, day, "\U0001F600 catalogue \U0001F600"),
            (5, 0, day, "catalog"), (5, 0, day, "fine"), (6, None, day, "catalog"), (None, 0, day, "catalog"), (7, 0, None, "catalog"),
            (8, 0, day, None), (9, 0, day, "x" * 93 + "catalog"), (10, 0, day, "x" * 94 + "catalog"), (11, 0, day, "never")]
    messages = spark.createDataFrame([(*r[:3], None, r[3]) for r in rows],
                                     "offset long, partition int, ts timestamp_ntz, key string, value string")
    words = spark.createDataFrame([("catalog", day), ("catenate", day), ("my cats", day), ("never", None), ("z" * 101, day)],
                                  "word string, since timestamp_ntz")
    bad = "forbidden_word"
    want = [(1, None), (2, bad), (3, None), (4, bad), (5, bad), (5, bad), (6, None), (None, None), (7, None), (8, "empty"),
            (9, bad), (10, "too_long"), (11, None)]
    got = ops.text_blocklist_validate(messages, words, "since").collect()
    assert sorted(((r["offset"], r["reason"]) for r in got), key=str) == sorted(want, key=str)


def test_blocklist_normalises_a_text_once_for_matching_and_once_for_the_result(spark):
    messages = spark.createDataFrame([], TOPIC_SCHEMA)
    words = spark.createDataFrame([("spam",), ("scams",)], "word string")
    plan = ops.text_blocklist_validate(messages, words)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 2
