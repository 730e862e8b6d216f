"""Message search and name spellings against plain Python."""

from collections import Counter
from math import log

import pytest
import regex

from riverbed.operators import message_index, spellings
from riverbed.plans import names, text

SEARCHES = ["retard livraison", "Facture client", "support  Ticket weather support", "straße", "nosuchword", "", "?"]


@pytest.mark.parametrize("tables", ["tables_tiny", "tables_small", "tables_odd"])
def test_search_against_scores_of_all_messages(spark, request, tables):
    tables = request.getfixturevalue(tables)
    normal = {r["offset"]: r["normalized"] for r in text.text_normalize(spark, tables).collect()}
    found = {k: Counter(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", v)) for k, v in normal.items()}
    found = {k: v for k, v in found.items() if v}
    mean = sum(v.total() for v in found.values()) / len(found)
    having = Counter(w for v in found.values() for w in v)
    want = []
    for search in SEARCHES:
        words = set(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", search.upper()))
        scores = {k: sum(log(1 + (len(found) - having[w] + 0.5) / (having[w] + 0.5)) * 2.2 * v[w] / (v[w] + 1.2 * (0.25 + 0.75 * v.total() / mean))
                         for w in words if w in v) for k, v in found.items() if words & v.keys()}
        best = sorted(scores.items(), key=lambda s: (-round(s[1], 6), s[0]))[:20]
        want += [(search, k + 1, offset, pytest.approx(score, abs=2e-6)) for k, (offset, score) in enumerate(best)]
    got = sorted(map(tuple, text.message_search(spark, tables, SEARCHES).collect()), key=lambda r: (SEARCHES.index(r[0]), r[1]))
    assert got == want and len(got) > 20


def test_a_search_without_known_words_or_messages(spark, tmp_path):
    frame = spark.createDataFrame([(1, "Hello"), (2, None), (3, "...")], "offset long, value string")
    message_index.write_index(frame, f"{tmp_path}/some")
    message_index.write_index(frame.limit(0), f"{tmp_path}/none")
    for path, searches in (("some", ["other"]), ("some", []), ("some", ["."]), ("none", ["hello"])):
        assert message_index.search(spark, f"{tmp_path}/{path}", searches).count() == 0
    assert [tuple(r)[:3] for r in message_index.search(spark, f"{tmp_path}/some", ["hello"]).collect()] == [("hello", 1, 1)]


def test_words_are_counted_within_messages_and_over_repeated_offsets(spark):
    # Made-up messages; some share an offset or have none.
    once = [(1, "b a B ab a A"), (2, None), (3, "ok " * 30_000), (4, "e\u0301 \u00e9 1 11 1 aa a aaa aa"), (5, "x" * 50_000 + " x"), (None, "a a")]
    for rows in (once, once + [(1, "a b c d e f"), (1, "a"), (2, "a"), (2, "a"), (None, "b a")]):
        want = Counter()
        for offset, text_value in rows:
            words = regex.findall(r"[\p{L}\p{M}\p{Nd}]+", (text_value or "").upper())
            for word in words:
                want[offset, word, len(words)] += 1
        found = message_index.postings(spark.createDataFrame(rows, "offset long, value string"))
        assert sorted((tuple(r) for r in found.select("offset", "word", "n_words", "n").collect()), key=str) == sorted(((*k, n) for k, n in want.items()), key=str)
        assert ("Aggregate" in found._jdf.queryExecution().optimizedPlan().toString()) == (rows is not once)


def one_change(a, b):
    if len(a) == len(b):
        differ = [k for k in range(len(a)) if a[k] != b[k]]
        return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_spellings(counts):
    form = {name: name.upper().strip() for _, name in counts}
    want = {}
    for (kind, name), n in counts.items():
        alike = [(-m, other) for (k, other), m in counts.items() if k == kind and other != name and (-m, other) < (-n, name)
                 and (form[other] == form[name] or one_change(form[other], form[name]))]
        if alike:
            best = min(alike)[1]
            want[kind, name] = n, best, int(form[best] != form[name])
    return want


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_spellings_against_all_pairs(spark, request, tables):
    tables = request.getfixturevalue(tables)
    counts = Counter()
    for kind, table, columns in (("station", "rentals", ["start_station", "end_station"]), ("ville", "sales_rows", ["ville"])):
        for row in spark.read.parquet(f"{tables}/{table}.parquet").select(*columns).collect():
            counts.update((kind, name) for name in row if name is not None)
    got = {(r["kind"], r["name"]): tuple(r)[2:] for r in names.name_spellings(spark, tables).collect()}
    assert got == plain_spellings(counts) != {}


def test_spellings_of_short_and_swapped_names(spark):
    # Made-up names, many of them one change apart.
    counts = {("x", name): n for n, name in enumerate(["", " ", "a", "b", "A ", "ab", "ba", "abc", "acb", "cab", "ß", "SS", "abcd", "badc", "é", "🙂a", "a🙂"], 3)}
    frame = spark.createDataFrame([(k, name, n) for (k, name), n in counts.items()], "kind string, name string, n_rows long")
    got = {(r["kind"], r["name"]): tuple(r)[2:] for r in spellings.usual_spellings(frame).collect()}
    assert got == plain_spellings(counts)
