"""Ranked search over messages through a stored index of their words.

The index holds a row for each message and word, in folders by a hash of the
word. A search reads the folders of its own words, whatever the number of
messages.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.text import normalize

BUCKETS = 64
#: How soon more occurrences of a word stop adding to the score, and how much long messages lose.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
MATCHES = 20
#: Parts in which the best matches of a search are found before they are compared.
PARTS = 64
POSTING = "word string, offset long, n int, n_words long, bucket int"


def words_of(text: Column) -> Column:
    """Runs of letters, combining marks and digits in the normalised text."""
    return F.regexp_extract_all(normalize(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), 1)


def bucket_of(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def message_words(messages: DataFrame) -> DataFrame:
    """``offset`` and the ``words`` of each message that has any."""
    return messages.select("offset", words_of(F.col("value")).alias("words")).where(F.size("words") > 0)


def postings(messages: DataFrame) -> DataFrame:
    """How often each message has each of its words, ``n``, and how many words it has.

    Words are counted within their row. Rows only have to meet where an offset
    comes more than once: equally long messages that share one count as one.
    """
    # In sorted words, copies follow each other: "A A B" has the runs "A A" and "B".
    runs = F.regexp_extract_all(F.array_join(F.sort_array("words"), " "), F.lit(r"(\S+)(?: \1(?!\S))*"), 0)
    counted = (message_words(messages).select("offset", F.size("words").cast("long").alias("n_words"), F.explode(runs).alias("run"))
               .select("offset", F.substring_index("run", " ", 1).alias("word"), "n_words", F.size(F.split("run", " ")).alias("n")))
    if messages.groupBy("offset").count().where(F.col("count") > 1).isEmpty():
        return counted
    return counted.groupBy("offset", "word", "n_words").agg(F.sum("n").cast("int").alias("n"))


def write_index(messages: DataFrame, path: str) -> None:
    """Store the words of ``messages``, sorted within each folder, and the number and mean length of messages with words."""
    (postings(messages).withColumn("bucket", bucket_of(F.col("word")))
     .select("word", "offset", "n", "n_words", "bucket").hint("rebalance", "bucket").sortWithinPartitions("bucket", "word")
     .write.partitionBy("bucket").parquet(f"{path}/postings"))
    (message_words(messages).agg(F.count("*").alias("messages"), F.avg(F.size("words")).alias("mean_words"))
     .write.parquet(f"{path}/totals"))


def search(spark: SparkSession, path: str, searches: Sequence[str], matches: int = MATCHES) -> DataFrame:
    """The best messages for each search text by the BM25 score of its words, ties by offset.

    Only the words of the searches come to the driver. A word that very many
    messages have is scored by many tasks, each of which passes on its best.
    """
    asked = [(r["search"], word, r["bucket"][k]) for r in
             spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
             .withColumn("words", F.array_distinct(words_of(F.col("search")))).withColumn("bucket", F.transform("words", bucket_of)).collect()
             for k, word in enumerate(r["words"])]
    totals = spark.read.parquet(f"{path}/totals").first()
    found = (spark.read.schema(POSTING).parquet(f"{path}/postings")
             .where(F.col("bucket").isin(sorted({b for _, _, b in asked})) & F.col("word").isin(sorted({w for _, w, _ in asked}))))
    having = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    weights = [(text, word, log(1 + (totals["messages"] - having[word] + 0.5) / (having[word] + 0.5))) for text, word, _ in asked if word in having]
    weights = F.broadcast(spark.createDataFrame(weights, "search string, word string, weight double"))

    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n_words") / F.lit(totals["mean_words"])
    score = F.col("weight") * (SATURATION + 1) * F.col("n") / (F.col("n") + SATURATION * length)
    scored = found.join(weights, "word").groupBy("search", "offset").agg(F.round(F.sum(score), 6).alias("score"))
    best = [F.desc("score"), F.col("offset")]
    in_part = F.row_number().over(Window.partitionBy("search", F.pmod(F.col("offset"), F.lit(PARTS))).orderBy(*best))
    position = F.row_number().over(Window.partitionBy("search").orderBy(*best))
    return (scored.withColumn("position", in_part).where(F.col("position") <= matches).withColumn("position", position)
            .where(F.col("position") <= matches).select("search", "position", "offset", "score"))
