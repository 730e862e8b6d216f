"""Language identification, quality classifier and learned rules on made-up and stored texts."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.llm import language, queries, quality, rules

SCHEMA = "doc_id long, text string, lang string, quality int, n_chars long"
# Made-up texts: two languages, good prose and shouted junk, and rows with odd content.
ENGLISH = "the cat and the dog went to the house with a friend of theirs"
GERMAN = "der hund und die katze gehen mit einem freund in das kleine haus"
ODD = [(900, None, None, None, None), (901, "", "en", 1, 0), (902, "123 !!", None, 0, 6), (903, "x " * 30_000, "en", None, 60_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for i in range(120):
        lang, text = (("en", ENGLISH), ("de", GERMAN))[i % 2]
        words = text.split()
        words = words[i % 5:] + words[:i % 5]
        bad = i % 3 == 0
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if bad else " ".join(words), lang, int(not bad), 60))
    return spark.createDataFrame(rows + ODD, SCHEMA)


def test_language_of_known_and_unseen_words(spark, docs):
    model = language.fit_languages(docs)
    asked = spark.createDataFrame([(1, "the friend", "old"), (2, "hundchen katzen", "old"), (3, None, "old"), (4, "12 %", "old"),
                                   (5, "", "old")], "id long, text string, lang_pred string")
    got = {r["id"]: r for r in language.identify_language(asked, model).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert got[1]["lang_score"] > 0.5 and got[3]["lang_score"] == 0


def test_each_language_has_its_own_share_of_the_vocabulary(spark):
    # Made-up words: one language repeats a few, the other has many rare ones.
    rows = [("aa", "ga bu zo meu " * 20)] * 5 + [("bb", " ".join("lo" + "abcdefghij"[i % 10] * (i // 10 + 1) for i in range(60)))]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    model = language.fit_languages(labelled, vocabulary=3)
    assert set(model.words) == {"bu", "ga", "meu", "loa", "loaa", "loaaa"}
    assert language.language_scores(["ga meu", "loj lob"], model)[0] == ["aa", "bb"]


def test_language_without_training_rows(spark, docs):
    model = language.fit_languages(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify_language(docs, model).collect()} == {"und"}
    assert language.identify_language(docs.limit(0), model).count() == 0


def test_language_on_held_out_documents(spark, tables_small):
    truth = spark.read.parquet(f"{tables_small}/documents.parquet").select("doc_id", "lang")
    held = queries.document_languages(spark, tables_small).where("held_out").join(truth, "doc_id").where("lang IS NOT NULL")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()


def test_interactions_in_linear_time_equal_all_pairs():
    rng = np.random.default_rng(1)
    size = quality.WORD_BUCKETS + 3
    model = quality.QualityModel(0.1, rng.normal(size=size), rng.normal(size=(size, quality.FACTORS)), np.zeros(3), np.ones(3))
    buckets, values = np.array([5, 70, 900]), np.array([0.5, -1.0, 2.0])
    at = np.concatenate([buckets, quality.WORD_BUCKETS + np.arange(3)])
    x = np.concatenate([np.full(3, 1 / np.sqrt(3)), values])
    pairs = sum(model.factors[at[i]] @ model.factors[at[j]] * x[i] * x[j] for i in range(6) for j in range(i))
    want = 1 / (1 + np.exp(-(0.1 + model.weights[at] @ x + pairs)))
    assert model.score(buckets, values, (model.factors**2).sum(axis=1)) == pytest.approx(want)


def test_quality_scores(spark, docs):
    model = quality.fit_quality(docs, metadata=["n_chars"])
    scored = quality.score_quality(docs.withColumn("quality_score", F.lit("old")), model, metadata=["n_chars"]).collect()
    assert len(scored) == docs.count() and all(0 <= r["quality_score"] <= 1 for r in scored)
    known = [r for r in scored if r["doc_id"] < 900]
    assert np.mean([(r["quality_score"] >= 0.5) == r["quality"] for r in known]) > 0.95
    untrained = quality.fit_quality(docs.limit(0))
    assert quality.score_quality(docs, untrained).count() == docs.count()


def test_quality_on_held_out_documents(spark, tables_small):
    labels = spark.read.parquet(f"{tables_small}/labels.parquet")
    held = queries.document_quality(spark, tables_small).where("held_out").join(labels, "doc_id").where("quality IS NOT NULL")
    assert held.where("predicted = quality").count() >= 0.85 * held.count()


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


@pytest.mark.parametrize("text", [None, "", " \n\t", "a b c d e f a b c d e", "a " * 40, "é\u2003ü x\n \nx\nx", "a|b <c> #\n#\n#",
                                  " ".join(map(str, range(80))) + " " + " ".join(map(str, range(3, 20)))])
def test_counts_match_plain_python(text):
    assert rules.count_text(text) == plain_counts(text)


def test_learned_rules_separate_and_keep(spark, docs):
    learned = rules.fit_rules(docs)
    assert learned
    counted = rules.with_counts(docs.withColumn("n_words", F.lit("old")))
    got = {r["doc_id"]: r for r in counted.select("*", rules.passes(learned).alias("kept")).collect()}
    known = [r for r in got.values() if r["doc_id"] < 900]
    assert np.mean([r["kept"] == bool(r["quality"]) for r in known]) > 0.95
    assert not got[900]["kept"] and not got[901]["kept"] and not got[903]["kept"]
    assert rules.fit_rules(docs.limit(0)) == []


def test_first_condition_is_that_of_a_plain_search():
    rng = np.random.default_rng(3)
    for _ in range(60):
        table = {name: rng.integers(0, 9, 40).astype(float) for name in ("a", "b")}
        bad = rng.random(40) < 0.2 + 0.6 * (table["a"] > 5)

        def gain(name, above, threshold):
            held = [b for v, b in zip(table[name], bad) if (v > threshold) == above]
            return sum(held) * (np.log2(sum(held) / len(held)) - np.log2(bad.mean())) if any(held) else -1.0

        best = max(gain(name, above, x) for name in table for above in (False, True) for x in range(9))
        rule = rules.grow(table, bad)
        assert gain(rule[0].statistic, rule[0].above, rule[0].threshold) == pytest.approx(best)
        short = rules.merged(rule)
        assert len({(c.statistic, c.above) for c in short}) == len(short)
        inside = lambda conditions: np.logical_and.reduce([c.holds(table) for c in conditions])
        assert (inside(short) == inside(rule)).all()


def test_rules_learn_nothing_that_the_base_rules_cover(spark):
    rows = [(i, "again and again it says " * 9 if i % 2 else " ".join(f"word{i + k}" for k in range(20)), 1 - i % 2) for i in range(200)]
    assert rules.fit_rules(spark.createDataFrame(rows, "doc_id long, text string, quality int")) == []
