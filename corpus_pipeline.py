"""A training corpus from raw documents, in five stages.

Each stage gets what the one before kept, as a table. All but the last return
the columns of ``documents``; the last returns packed token sequences.

An empty table goes through all stages and gives no sequences. NULL and empty
texts have no language, so the first stage drops them unless it has no language
to learn. Repeated rows are judged alike until the third stage keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm import language, mixing, packing, quality, simhash
from riverbed.llm.samples import kept
from riverbed.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a recognisable language, and fill in the language where it is missing.

    Where no text has a language to learn from, all rows stay as they are.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs
    found = language.identify_language(docs, model, lang_pred="_lang_pred", score="_lang_score", guess_unknown=False)
    return (found.where(F.col("_lang_pred") != language.UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "_lang_pred")).select(docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the classifier, trained on the labelled ones, does not find good.

    Telling good from bad takes labelled texts of both kinds. Without them all
    rows stay. NULL and empty texts are scored like others.
    """
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality").where(F.col("quality").isin(0, 1))
    labelled = docs.join(labels, "doc_id")
    if labelled.select("quality").distinct().count() < 2:
        return docs
    model = quality.fit_quality(labelled, metadata=["n_chars"])
    scored = quality.score_quality(docs, model, metadata=["n_chars"], score="_quality_score")
    return scored.where(F.col("_quality_score") >= quality.GOOD_FROM).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Texts without a word are near duplicates of each other.
    """
    return simhash.drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics come near their target weights.

    NULL and empty sources together are a source of their own, and so are such languages.
    """
    return mixing.mix(docs).where("sampled").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences; a NULL text is packed like an empty one."""
    return packing.pack_documents(docs, packing.vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result but the last written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
