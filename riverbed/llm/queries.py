"""The operators applied to stored tables, with production settings.

Each function takes the session and the folder of the tables. It returns the
operator's result over the whole table, with long texts as lengths and digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbed.llm import (
    alignment, chat, clustering, language, mixing, neighbours, packing, pages, privacy, quality, rules, simhash, urls,
)
from riverbed.llm.samples import once
from riverbed.sources.tables import read_table

#: Rows held out of training, by the remainder of the CRC-32 of their id.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 5, 0
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2
QUERY_EVERY = 20
URL_RULES = [
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
]


def fold(key: str, folds: int) -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


@F.arrow_udf(StructType().add("n_turns", "long").add("turns_sha256", "string")
             .add("loss_chars", "long").add("loss_sha256", "string"))
def _read_back(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for formatted, starts, lengths in batches:
        rows = []
        for text, start, length in zip(formatted, starts, lengths):
            raw = text.as_py().encode()
            turns = chat.read_turns(raw)
            learned = b"".join(chat.read_learned(raw, start.as_py(), length.as_py()))
            rows.append({"n_turns": len(turns), "turns_sha256": sha256(b"".join(b"%s\n%s\n" % t for t in turns)).hexdigest(),
                         "loss_chars": len(learned.decode()), "loss_sha256": sha256(learned).hexdigest()})
        yield pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of turns and learned texts, read back from each formatted conversation."""
    made = chat.format_conversations(conversations)
    return (made.withColumn("read", once(_read_back)("formatted", "learned_start", "learned_length"))
            .select("conv_id", "read.*", F.length("formatted").cast("long").alias("formatted_chars")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    model = language.fit_languages(docs.where(~held_out))
    return (language.identify_language(docs.select("doc_id", "text"), model, score="score")
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its sampling probability and whether the mix keeps it."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, vocabulary or packing.vocabulary_path())
    short = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return (packing.pack(short, packing.group_count(docs))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return (pages.extract_pages(read_table(spark, tables_dir, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from labelled ones not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    held_out = fold("doc_id", QUALITY_FOLDS) == QUALITY_HELD_OUT
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = quality.fit_quality(docs.where(~held_out).join(labels, "doc_id"), metadata=["n_chars"])
    return (quality.score_quality(docs, model, metadata=["n_chars"], score="score")
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= quality.GOOD_FROM).cast("int").alias("predicted")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on every page's address; a page is labelled as the document whose number ends its path."""
    found = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels")
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    labels = labels.select("doc_id", F.when(F.col("quality").isNotNull(), good).alias("good"))
    number = F.regexp_extract(urls.path(F.col("url")), r"/([0-9]{1,18})(?:\.[a-z]+)?/?$", 1)
    labelled = found.withColumn("doc_id", number.try_cast("long")).join(labels, "doc_id", "left")
    return urls.judge_urls(labelled, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether base and learned rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    learned = rules.fit_rules(docs.join(labels, "doc_id"))
    return (rules.with_counts(docs)
            .select("doc_id", *rules.COUNTS, rules.base_failed().alias("base_failed"), rules.passes(learned).alias("kept")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with digests of the final centroids."""
    return clustering.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data; patterned kinds are also counted and digested."""
    found = privacy.with_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), name="spans")
    patterned = F.filter("spans", lambda s: s["kind"].isin(privacy.PATTERNED))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in privacy.PATTERNED]
    return found.select("doc_id", *counts, F.sha2(listed(patterned), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return alignment.align_tokenizers(read_table(spark, tables_dir, "documents"), *alignment.vocabulary_paths())
