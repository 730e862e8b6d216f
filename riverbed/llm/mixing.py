"""Mixing a corpus to target weights for its sources, languages and topics.

Iterative proportional fitting gives each source, language and topic a factor,
so that the tokens kept of each add up to its target. A document is then kept
with the product of its three factors, 1 at most, as its probability.

Languages and topics are few, and the driver holds their factors. Sources may
be many: tasks fit each source's factor from its tokens by language and topic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbed.llm.samples import kept, once

KEPT_SHARE = 0.5
#: Target shares are the present ones to this power: 1 keeps the mix, 0 levels it.
FLATTEN = 0.7
ROUNDS = 15
TOLERANCE = 0.005
#: Bounds the factors of languages and topics whose target is out of reach even if all is kept.
MOST = 1e6
TOPICS = 16
#: A word of at least this many letters can name a topic.
TOPIC_LETTERS = 7
#: Factors of up to this many sources are sent to all tasks; more are joined by a shuffle.
BROADCAST_SOURCES = 200_000
SEED = 17
PAIR = "lang string, topic int, cell long"

_LONG_WORD = re.compile(rf"[^\W\d_]{{{TOPIC_LETTERS},}}")


def topic_of(text: str, topics: int = TOPICS) -> int:
    """The group, of 1 to ``topics``, that the most frequent long word falls into; 0 without one.

    Ties go to the word that comes first in the alphabet.
    """
    words = Counter(_LONG_WORD.findall(text.lower()))
    if not words:
        return 0
    most = max(words.values())
    return 1 + crc32(min(w for w, n in words.items() if n == most).encode()) % topics


@F.arrow_udf(StructType().add("topic", "integer").add("tokens", "long"))
def _measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        texts = (t.as_py() or "" for t in batch)
        made = [{"topic": topic_of(text), "tokens": len(text.split())} for text in texts]
        yield pa.array(made, pa.struct([("topic", pa.int32()), ("tokens", pa.int64())]))


def with_topic(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``topic`` and ``tokens`` (words) of each whole text; columns of these names are replaced."""
    return (docs.withColumn("_measured", once(_measured)(F.col(text)))
            .withColumns({c: F.col("_measured")[c] for c in ("topic", "tokens")}).drop("_measured"))


def target_tokens(present: Mapping, budget: float, shares: Mapping | None = None, flatten: float = FLATTEN) -> dict:
    """Tokens to keep of each value: ``budget`` dealt by ``shares``, or by the flattened present ones."""
    weight = {k: float(shares.get(k, 0)) if shares else float(n)**flatten if n else 0.0 for k, n in present.items()}
    total = sum(weight.values()) or 1.0
    return {k: budget * w / total for k, w in weight.items()}


def fill_up(tokens: np.ndarray, weight: np.ndarray, row: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each row the factor f with which the sum of tokens * min(1, f * weight) is its target.

    Where all tokens together don't reach the target, f lets all of them in.
    """
    def add(x: np.ndarray) -> np.ndarray:
        return np.bincount(row, x, len(target))

    full = np.zeros(len(tokens), bool)
    while True:
        part = add(np.where(full, 0, tokens * weight))
        left = target - add(np.where(full, tokens, 0))
        factor = np.divide(np.maximum(left, 0), part, out=np.full(len(target), np.inf), where=part > 0)
        more = full | (factor[row] * weight >= 1)
        if (more == full).all():
            return factor
        full = more


def _fit(batches: Iterable[pa.RecordBatch], factors: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        cells = batch["cells"]
        row = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
        flat = cells.flatten()
        cell, tokens = flat.field("cell").to_numpy(), flat.field("tokens").to_numpy().astype(float)
        factor = fill_up(tokens, factors[cell], row, batch["target"].to_numpy())
        with np.errstate(invalid="ignore"):
            share = np.nan_to_num(np.minimum(1, factor[row] * factors[cell]), nan=0.0)
        yield batch, factor, np.bincount(cell, tokens * share, len(factors))


def mixing_weights(measured: DataFrame, source: str = "source", lang: str = "lang", kept_share: float = KEPT_SHARE,
                   flatten: float = FLATTEN, languages: Mapping[str, float] | None = None,
                   topics: Mapping[int, float] | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit all factors: one frame with those of sources, one with the products for each language and topic.

    ``measured`` has ``topic`` and ``tokens``. ``languages`` and ``topics`` may
    state target shares; without them, and for sources, the present shares are
    flattened. NULL counts as an empty name.
    """
    spark = measured.sparkSession
    cells = kept(measured.groupBy(F.coalesce(source, F.lit("")).alias("source"), F.coalesce(lang, F.lit("")).alias("lang"),
                                  "topic").agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    table = cells.groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens")).orderBy("lang", "topic").collect()
    number = {(r["lang"], r["topic"]): k for k, r in enumerate(table)}
    budget = kept_share * sum(r["tokens"] for r in table)
    sides = []
    for name, shares in (("lang", languages), ("topic", topics)):
        present: Counter = Counter()
        for r in table:
            present[r[name]] += r["tokens"]
        order = {k: i for i, k in enumerate(present)}
        wanted = target_tokens(present, budget, shares, flatten)
        sides.append((np.array([order[r[name]] for r in table], np.int64), np.array([wanted[k] for k in order])))

    pairs = F.broadcast(spark.createDataFrame([(a, b, k) for (a, b), k in number.items()], PAIR))
    by_source = cells.join(pairs, ["lang", "topic"]).groupBy("source").agg(
        F.collect_list(F.struct("cell", "tokens")).alias("cells"), F.sum("tokens").alias("tokens"))
    power = F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(flatten))).otherwise(0.0)
    by_source = kept(by_source.withColumn("target", power), "mixing-sources")
    total = by_source.agg(F.sum("target")).first()[0] or 1.0
    by_source = by_source.withColumn("target", F.col("target") * (budget / total))

    factors = np.ones(len(table))
    for _ in range(ROUNDS if table else 0):
        def reached(batches: Iterable[pa.RecordBatch], factors: np.ndarray = factors) -> Iterator[pa.RecordBatch]:
            sums = sum((x for _, _, x in _fit(batches, factors)), np.zeros(len(factors)))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["cell", "tokens"])

        found = by_source.mapInArrow(reached, "cell long, tokens double").groupBy("cell").agg(F.sum("tokens")).collect()
        sums = np.zeros(len(table))
        for cell, tokens in found:
            sums[cell] = tokens
        off = 0.0
        for at, wanted in sides:
            have = np.bincount(at, sums, len(wanted))
            ratio = np.divide(wanted, have, out=np.ones(len(wanted)), where=have > 0)
            off = max(off, float(np.abs(wanted - have).sum()) / max(budget, 1.0))
            factors = np.clip(factors * ratio[at], 1 / MOST, MOST)
            sums = sums * ratio[at]
        if off < TOLERANCE:
            break

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, factor, _ in _fit(batches, factors):
            yield pa.RecordBatch.from_arrays([batch["source"], pa.array(factor)], names=["_source", "_source_factor"])

    by_pair = spark.createDataFrame([(a, b, float(factors[k])) for (a, b), k in number.items()],
                                    "_lang string, _topic int, _pair_factor double")
    return by_source.mapInArrow(finish, "_source string, _source_factor double"), by_pair


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang",
        seed: int = SEED, **targets) -> DataFrame:
    """Add ``topic``, ``tokens``, ``probability`` and ``sampled`` to every row of ``docs``.

    The draw depends on key, topic, length and ``seed`` only, so a repeated run
    keeps the same documents. Documents without words have no say in the fit,
    and are kept with the probability that their groups have. ``targets`` go to
    ``mixing_weights``. Columns that have the new names already are replaced.
    """
    measured = with_topic(docs, text)
    by_source, by_pair = mixing_weights(measured.select(source, lang, "topic", "tokens"), source, lang, **targets)
    by_source = kept(by_source, "mixing-factors")
    if by_source.count() <= BROADCAST_SOURCES:
        by_source = F.broadcast(by_source)
    draw = F.pmod(F.xxhash64(key, "topic", "tokens", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    probability = F.least(F.lit(1.0), F.col("_source_factor") * F.col("_pair_factor"))
    same_pair = (F.coalesce(lang, F.lit("")) == F.col("_lang")) & (F.col("topic") == F.col("_topic"))
    return (measured.join(F.broadcast(by_pair), same_pair, "left")
            .join(by_source, F.coalesce(source, F.lit("")) == F.col("_source"), "left")
            .withColumn("probability", F.coalesce(probability, F.lit(0.0))).withColumn("sampled", draw < F.col("probability"))
            .drop("_lang", "_topic", "_pair_factor", "_source", "_source_factor"))
