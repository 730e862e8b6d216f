"""Language identification: whole words first, shorter and shorter character n-grams for the rest.

The model holds, for every known word and n-gram, its log frequency in each
language relative to the mean over the languages. A text's evidence is the sum
over its words. A word that the model doesn't know counts as the mean of its
longest known n-grams, with marks at its ends.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.samples import once

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
MAX_DOCUMENTS = 20_000
#: Words that the model knows of each language.
VOCABULARY = 15_000
LONGEST_GRAM = 4
SMOOTHING = 0.5
HELD_COUNTS = 100_000


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def grams(word: str, length: int) -> list[str]:
    marked = f"<{word}>" if length > 1 else word
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


@dataclass
class LanguageModel:
    """``evidence`` has a row per known word or n-gram and a column per language, most frequent first."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    evidence: np.ndarray

    def knows(self, text: str) -> bool:
        """Whether any word or n-gram of a text is known; the letters of those are known n-grams themselves."""
        return any(letter in self.grams for letter in text.lower())

    def rows_of_unseen(self, word: str) -> list[int]:
        """The longest known n-grams of a word, none if not even its letters are known."""
        for length in range(LONGEST_GRAM, 0, -1):
            known = [row for row in map(self.grams.get, grams(word, length)) if row is not None]
            if known:
                return known
        return []

    def of_text(self, text: str) -> np.ndarray:
        words = WORD.findall(text.lower())
        rows = [row for row in map(self.words.get, words) if row is not None]
        total = self.evidence[rows].sum(axis=0, dtype=np.float64)
        if len(rows) < len(words):
            unseen = [self.rows_of_unseen(word) for word in words if word not in self.words]
            count = np.array([len(known) for known in unseen])
            parts = np.fromiter(chain.from_iterable(unseen), np.int64, count.sum())
            total += (1 / np.repeat(count, count)) @ self.evidence[parts]
        return total


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words by language, sent on whenever a task holds ``HELD_COUNTS`` of them."""
    counts: Counter[tuple[str, str]] = Counter()

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([lang for lang, _ in counts], pa.string()), pa.array([word for _, word in counts], pa.string()),
             pa.array(counts.values(), pa.int64())], names=["lang", "word", "n"])

    for found in batches:
        for text, lang in zip(found["text"], found["lang"]):
            counts.update(zip(repeat(lang.as_py()), WORD.findall(text.as_py().lower())))
            if len(counts) > HELD_COUNTS:
                yield batch()
                counts.clear()
    yield batch()


def _relative(counts: np.ndarray) -> np.ndarray:
    """Smoothed log frequencies, each row less its mean over the languages."""
    logs = np.log((counts + SMOOTHING) / (counts.sum(axis=0) + SMOOTHING * len(counts)))
    return (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  max_documents: int = MAX_DOCUMENTS, vocabulary: int = VOCABULARY) -> LanguageModel:
    """Learn from the rows of ``labelled`` whose text and language are not NULL.

    At most about ``max_documents`` of each language are read. The driver gets
    the ``vocabulary`` most frequent words of each language, so that no language
    takes another's place; n-grams are counted over these words.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    found = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(found, key=lambda k: (-found[k], k))
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
    share = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(min(1.0, max_documents / found[k])))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    part = rows.where(draw < share[F.col("lang")])
    counts = (part.mapInArrow(_word_counts, "lang string, word string, n long")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = (counts.withColumn("place", place).where(F.col("place") <= vocabulary)
           .orderBy("place", "lang").select("lang", "word", "n").toArrow())

    column = {k: i for i, k in enumerate(languages)}
    words: dict[str, int] = {}
    pieces: dict[str, int] = {}
    cells: list[tuple[int, int, int]] = []
    piece_cells: dict[tuple[int, int], float] = defaultdict(float)
    for k, word, n in zip(*(top[c].to_pylist() for c in ("lang", "word", "n"))):
        cells.append((words.setdefault(word, len(words)), column[k], n))
        for length in range(1, LONGEST_GRAM + 1):
            for gram in grams(word, length):
                piece_cells[pieces.setdefault(gram, len(pieces)), column[k]] += np.log1p(n)
    word_counts = np.zeros((len(words), len(languages)))
    for i, j, n in cells:
        word_counts[i, j] = n
    piece_counts = np.zeros((len(pieces), len(languages)))
    for (i, j), n in piece_cells.items():
        piece_counts[i, j] = n
    return LanguageModel(languages, words, {k: i + len(words) for k, i in pieces.items()},
                         np.concatenate([_relative(word_counts), _relative(piece_counts)]))


def language_scores(texts: Iterable[str | None], model: LanguageModel, guess_unknown: bool = True) -> tuple[list[str], list[float]]:
    names, scores = [], []
    for text in texts:
        scores.append(0.0)
        if not text or not model.languages or not has_letter(text) or not (guess_unknown or model.knows(text)):
            names.append(UNDETERMINED)
            continue
        evidence = model.of_text(text)
        best = int(evidence.argmax())
        names.append(model.languages[best])
        scores[-1] = 1 / np.exp(evidence - evidence[best]).sum()
    return names, scores


def identify_language(docs: DataFrame, model: LanguageModel, text: str | Column = "text",
                      lang_pred: str = "lang_pred", score: str = "lang_score", guess_unknown: bool = True) -> DataFrame:
    """Add the most likely language of each whole text and its probability among the learned ones.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text if the model saw no labelled row. Without ``guess_unknown``, so is a
    text of which the model knows no word and no n-gram. Ties go to the language with more
    labelled rows. Columns that already have the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = language_scores((text.as_py() for text in batch), shared.value, guess_unknown)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    column = F.col(text) if isinstance(text, str) else text
    guess = "_language_guess"
    return (docs.withColumn(guess, once(predict)(column))
            .withColumns({lang_pred: F.col(guess)["lang"], score: F.col(guess)["score"]}).drop(guess))
