"""Quality rules learned from labelled text statistics and applied as a Spark conditional expression.

Fixed base rules reject first, and the learner sees only what they let pass. It
covers the rejected class rule by rule: it grows a conjunction of thresholds on
two thirds of the rows, prunes it on the rest, keeps it while it is precise
enough, then goes on without the rows that the rule covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riverbed.llm.samples import bounded_sample, once

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_DOCUMENTS = 20_000
MAX_RULES = 12
MAX_CONDITIONS = 4
THRESHOLDS = 64
MIN_PRECISION = 0.8
MIN_COVERED = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    runs, size = ids[:n], len(number)
    for k in range(1, window):
        if int(runs.max()) + 1 > (1 << 62) // size:
            runs = np.unique(runs, return_inverse=True)[1]
        runs = runs * size + ids[k:k + n]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(n + 1, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return int((change.cumsum() > 0).sum())


def count_text(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def _counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows = np.array([count_text(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
        yield pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(len(COUNTS))], COUNTS)


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``COUNTS`` of each whole text (NULL: all 0); columns of these names are replaced."""
    counted = "_counted"
    return (docs.withColumn(counted, once(_counted)(F.col(text)))
            .withColumns({c: F.col(counted)[c] for c in COUNTS}).drop(counted))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def statistics() -> dict[str, Column]:
    """What conditions may test: the counts, as they are or for each word."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_lines": F.col("n_dup_lines").cast("double"),
        "repeated_share": F.col("n_repeat_words") / words,
    }


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = statistics()[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        value = table[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule]) if rule else np.ones(len(next(iter(table.values()))), bool)


def merged(rule: Rule) -> Rule:
    """The same rule with one bound on each side of a statistic: the last one added, which is the tightest."""
    return tuple({(c.statistic, c.above): c for c in rule}.values())


def grow(table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the most information gained over the bad rows, until only these are left."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < MAX_CONDITIONS and (inside & ~bad).any():
        p0, n0 = (inside & bad).sum(), inside.sum()
        best, gain = None, 1e-9
        for name, values in table.items():
            cuts = np.unique(np.quantile(values[inside], np.linspace(0, 1, THRESHOLDS), method="lower"))
            place = np.searchsorted(cuts, values[inside])  # a value lies at or below cuts[place]
            p = np.bincount(place, bad[inside], len(cuts) + 1)[:-1].cumsum()
            n = np.bincount(place, minlength=len(cuts) + 1)[:-1].cumsum()
            for above, (pp, nn) in ((False, (p, n)), (True, (p0 - p, n0 - n))):
                with np.errstate(divide="ignore", invalid="ignore"):
                    g = np.where(pp > 0, pp * (np.log2(pp / nn) - np.log2(p0 / n0)), -1.0)
                if g.max() > gain:
                    best, gain = Condition(name, above, float(cuts[g.argmax()])), g.max()
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(table)
    return rule


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The shortest prefix with the best balance of bad and good rows among those held out."""
    def worth(k: int) -> float:
        inside = _covered(rule[:k], table)
        return ((inside & bad).sum() - (inside & ~bad).sum()) / max(1, inside.sum())
    return rule[:max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))] if rule else rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, seed: int = 7) -> list[Rule]:
    """Ordered rules that reject; deterministic for the same rows in the same order."""
    rules: list[Rule] = []
    rng = np.random.default_rng(seed)
    while len(rules) < MAX_RULES and bad.sum() >= MIN_COVERED:
        grows = rng.random(len(bad)) < 2 / 3
        part = lambda mask: {k: v[mask] for k, v in table.items()}
        rule = grow(part(grows), bad[grows])
        if (~grows).any():
            rule = _prune(rule, part(~grows), bad[~grows])
        rule = merged(rule)
        inside = _covered(rule, table)
        if not rule or (inside & bad).sum() < MIN_COVERED or (inside & bad).sum() < MIN_PRECISION * inside.sum():
            break
        rules.append(rule)
        table, bad = part(~inside), bad[~inside]
    return rules


def fit_rules(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
              max_documents: int = MAX_DOCUMENTS) -> list[Rule]:
    """Learn from the texts of about ``max_documents`` rows (all, if fewer) labelled 0 (bad) or 1.

    Texts that fail the base rules teach nothing. Without enough bad texts among the others there are no rules.
    """
    rows = bounded_sample(labelled.where(F.col(label).isin(0, 1)), F.col(key), max_documents)
    rows = with_counts(rows.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"), F.col(text).alias("text")))
    got = rows.where(~base_failed()).select("key", "label", *[v.alias(k) for k, v in statistics().items()]).toArrow().sort_by("key")
    table = {k: got[k].to_numpy().astype(float) for k in statistics()}
    return learn_rules(table, got["label"].to_numpy() == 0)


def passes(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: the first rule that holds rejects."""
    verdict = F.when(base_failed(), F.lit(False))
    for rule in rules:
        held = rule[0].column()
        for condition in rule[1:]:
            held = held & condition.column()
        verdict = verdict.when(held, F.lit(False))
    return verdict.otherwise(F.lit(True))
