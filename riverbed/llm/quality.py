"""Text quality: a factorisation machine over hashed words, text statistics and metadata.

Every pair of features interacts through the product of two short vectors. The
sum over all pairs takes linear time: half of the squared sum of the vectors
less the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.samples import bounded_sample, once

MAX_DOCUMENTS = 12_000
WORD_BUCKETS = 1 << 15
FACTORS = 8
EPOCHS = 6
BATCH = 128
LEARNING_RATE = 0.05
PENALTY = 1e-4
GOOD_FROM = 0.7
STATISTICS = 10


def text_statistics(raw: bytes, words: list[bytes]) -> list[float]:
    """Shape of a text: length, word length, variety, repetition, and shares of kinds of characters."""
    n = max(1, len(words))
    size = max(1, len(raw))
    of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = of[65:91].sum() + of[97:123].sum() + of[128:].sum()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    marks = of[33:48].sum() + of[58:65].sum() + of[91:97].sum() + of[123:127].sum()
    return [
        np.log1p(len(words)), np.log1p((size - of[32]) / n), len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / max(1, len(lines)),
        of[65:91].sum() / max(1, letters), of[48:58].sum() / size, marks / n,
        (marks - of[44] - of[46]) / n, letters / size,
    ]


def word_buckets(words: Iterable[bytes]) -> np.ndarray:
    distinct = {w.lower() for w in words}
    return np.fromiter(map(crc32, distinct), np.int64, len(distinct)) % WORD_BUCKETS


@dataclass
class QualityModel:
    """Weights and factor vectors: word buckets first, then text statistics, then metadata."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def dense(self, values: np.ndarray) -> np.ndarray:
        return np.clip((np.nan_to_num(values, posinf=0, neginf=0) - self.centre) / self.spread, -4, 4)

    def score(self, buckets: np.ndarray, values: np.ndarray, squares: np.ndarray) -> float:
        """Probability of good quality; ``squares`` has the squared length of each factor vector."""
        x, share = self.dense(values), 1 / np.sqrt(max(1, len(buckets)))
        linear = self.weights[buckets].sum() * share + self.weights[WORD_BUCKETS:] @ x
        total = self.factors[buckets].sum(axis=0) * share + x @ self.factors[WORD_BUCKETS:]
        alone = squares[buckets].sum() * share**2 + squares[WORD_BUCKETS:] @ x**2
        return float(1 / (1 + np.exp(-(self.bias + linear + (total @ total - alone) / 2))))


def _features(text: str | None, metadata: Sequence[float | None]) -> tuple[np.ndarray, np.ndarray]:
    raw = (text or "").encode()
    words = raw.split()
    known = [np.log1p(abs(v)) if v is not None else 0.0 for v in metadata]
    return word_buckets(words), np.array([*text_statistics(raw, words), *known])


def _feature_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = [_features(t.as_py(), m) for t, m in zip(batch["text"], batch["metadata"].to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch["label"], pa.array([b.astype(np.int32) for b, _ in made], pa.list_(pa.int32())),
             pa.array([v for _, v in made], pa.list_(pa.float64()))], names=["label", "buckets", "dense"])


def _metadata(columns: Sequence[str]):
    return F.array(*[F.col(c).cast("double") for c in columns]).cast("array<double>")


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", metadata: Sequence[str] = (),
                key: str = "doc_id", max_documents: int = MAX_DOCUMENTS, seed: int = 7) -> QualityModel:
    """Train on about ``max_documents`` rows of ``labelled`` (all, if fewer) whose label is 0 or 1.

    Tasks turn the sampled texts into features; the driver gets these and
    takes small adaptive gradient steps. ``metadata`` names numeric columns;
    their NULLs count as 0.
    """
    rows = bounded_sample(labelled.where(F.col(label).isin(0, 1)), F.col(key), max_documents)
    table = (rows.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"),
                         _metadata(metadata).alias("metadata"))
             .mapInArrow(_feature_rows, "label int, buckets array<int>, dense array<double>").toArrow())
    n_dense = STATISTICS + len(metadata)
    rng = np.random.default_rng(seed)
    factors = rng.normal(0, 0.05, (WORD_BUCKETS + n_dense, FACTORS))
    model = QualityModel(0.0, np.zeros(len(factors)), factors, np.zeros(n_dense), np.ones(n_dense))
    if not table.num_rows:
        return model
    y = table["label"].to_numpy().astype(float)
    buckets = [np.asarray(x, np.int64) for x in table["buckets"].to_pylist()]
    dense = np.nan_to_num(np.array(table["dense"].to_pylist(), float).reshape(len(y), n_dense), posinf=0, neginf=0)
    model.centre, model.spread = dense.mean(axis=0), dense.std(axis=0) + 1e-6
    dense = model.dense(dense)

    params = np.concatenate([model.weights[:, None], model.factors], axis=1)
    history = np.full_like(params, 1e-2)
    bias, bias_history = 0.0, 1e-2
    for _ in range(EPOCHS):
        order = rng.permutation(len(y))
        for batch in np.split(order, range(BATCH, len(y), BATCH)):
            at = np.concatenate([buckets[i] for i in batch] or [np.zeros(0, np.int64)])
            n_words = np.array([len(buckets[i]) for i in batch])
            row = np.repeat(np.arange(len(batch)), n_words)
            x = (1 / np.sqrt(np.maximum(1, n_words)))[row]
            z, own = dense[batch], params[WORD_BUCKETS:]
            sums = np.stack([np.bincount(row, x * params[at, f], len(batch)) for f in range(FACTORS + 1)], axis=1) + z @ own
            alone = (np.bincount(row, x**2 * (params[at, 1:]**2).sum(axis=1), len(batch))
                     + z**2 @ (own[:, 1:]**2).sum(axis=1))
            margin = bias + sums[:, 0] + ((sums[:, 1:]**2).sum(axis=1) - alone) / 2
            error = (1 / (1 + np.exp(-margin)) - y[batch]) / len(batch)

            sums[:, 0] = 1  # the linear weight's slope is the feature itself
            slope = error[row, None] * x[:, None] * sums[row]
            slope[:, 1:] -= error[row, None] * (x**2)[:, None] * params[at, 1:]
            step = np.stack([np.bincount(at, slope[:, f], len(params)) for f in range(FACTORS + 1)], axis=1)
            step[WORD_BUCKETS:] = (error[:, None] * z).T @ sums
            step[WORD_BUCKETS:, 1:] -= (error @ z**2)[:, None] * own[:, 1:]
            step += PENALTY / len(batch) * params
            history += step**2
            params -= LEARNING_RATE * step / np.sqrt(history)
            bias_history += error.sum()**2
            bias -= LEARNING_RATE * error.sum() / np.sqrt(bias_history)
    model.bias, model.weights, model.factors = bias, params[:, 0].copy(), params[:, 1:].copy()
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", metadata: Sequence[str] = (),
                  score: str = "quality_score") -> DataFrame:
    """Add the probability that each whole text is of good quality.

    A NULL text counts as empty and gets a score too. ``metadata`` must name
    the same columns as in training. A column called ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def predict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        fitted = shared.value
        squares = (fitted.factors**2).sum(axis=1)
        for texts, values in batches:
            yield pa.array([fitted.score(*_features(t.as_py(), v), squares)
                            for t, v in zip(texts, values.to_pylist())], pa.float64())

    return docs.withColumn(score, once(predict)(F.col(text), _metadata(metadata)))
