"""Text message cleaning: normalisation, validation and routing to clean or dead-letter output.

All rules are Spark built-ins (trim, regex replace, Unicode upper-casing,
UTF-16 length, substring search), so they run inside generated code on the
executors, on batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.text import collapse_ascii_whitespace, control_trim, utf16_length

MAX_LENGTH = 100
# The fixed forbidden words of the cleaning job, already upper-cased.
FORBIDDEN_WORDS = ["HACK", "SPAM", "XXX"]
CLEAN, DEAD_LETTER = "clean", "dead_letter"
EMPTY, TOO_LONG, FORBIDDEN = "empty", "too_long", "forbidden_word"


def normalize(value: Column) -> Column:
    """NULL to '', trim U+0000-U+0020, collapse ASCII white-space runs, full Unicode upper-case."""
    return F.upper(collapse_ascii_whitespace(control_trim(F.coalesce(value, F.lit("")))))


def contains_any(text: Column, words: list[str]) -> Column:
    if not words:
        return F.lit(False)
    return F.exists(F.array(*[F.lit(w) for w in words]), lambda w: F.instr(text, w) > 0)


def reason(normalized: Column, forbidden: Column, max_length: int = MAX_LENGTH) -> Column:
    return (F.when(normalized == "", F.lit(EMPTY))
            .when(utf16_length(normalized) > max_length, F.lit(TOO_LONG))
            .when(forbidden, F.lit(FORBIDDEN)))


def text_normalize(messages: DataFrame) -> DataFrame:
    return messages.select("offset", "key", normalize(F.col("value")).alias("normalized"))


def _validated(normalized: DataFrame, forbidden: Column) -> DataFrame:
    r = reason(F.col("normalized"), forbidden)
    return normalized.select("offset", "key", "normalized", r.isNull().alias("is_valid"), r.alias("reason"))


def text_validate(messages: DataFrame, words: list[str] = FORBIDDEN_WORDS) -> DataFrame:
    return (_validated(text_normalize(messages), contains_any(F.col("normalized"), words))
            .select("offset", "normalized", "is_valid", "reason"))


def route(validated: DataFrame) -> DataFrame:
    return validated.select(
        "offset", "key", "normalized",
        F.when(F.col("is_valid"), F.lit(CLEAN)).otherwise(F.lit(DEAD_LETTER)).alias("route"),
        "reason")


def text_routes(messages: DataFrame, words: list[str] = FORBIDDEN_WORDS) -> DataFrame:
    return route(_validated(text_normalize(messages), contains_any(F.col("normalized"), words)))


def blocklist_words(blocked: DataFrame, since: str | None = None) -> DataFrame:
    """Distinct non-empty block-list words, trimmed and upper-cased like the messages.

    ``since`` names the column with the time from which a word is in force; a
    word listed more than once keeps its earliest. Without it, ``since`` is NULL.
    """
    word = F.upper(control_trim(F.col("word")))
    start = F.col(since) if since else F.lit(None).cast("timestamp_ntz")
    return (blocked.select(word.alias("word"), start.alias("since")).where(F.col("word") != "")
            .groupBy("word").agg(F.min("since").alias("since")))


def substrings(text: Column, length: int) -> Column:
    """All substrings of one length, none if the text is shorter."""
    starts = F.sequence(F.lit(1), F.length(text) - length + 1)
    return (F.when(F.length(text) >= length, F.transform(starts, lambda start: F.substring(text, start, F.lit(length))))
            .otherwise(F.array().cast("array<string>")))


def text_blocklist_validate(messages: DataFrame, blocked: DataFrame, since: str | None = None) -> DataFrame:
    """Validate against a block-list table of any size.

    With ``since``, the name of a time column of ``blocked``, a word applies to
    messages whose ``ts`` is that time or later; without it, to all.

    Only messages that pass the empty and length checks can be forbidden. Each
    of these gives its substrings of the shortest word's length, at most
    ``MAX_LENGTH``. Only where one of them begins like a word are substrings of
    all word lengths taken and joined with the words. Hits come back by the
    record's partition and offset, so equal texts do not meet in one task.
    """
    words = blocklist_words(blocked, since)
    sent = F.col("ts") if since else F.lit(None).cast("timestamp_ntz")
    normalized = messages.select("partition", "offset", "key", sent.alias("sent"), normalize(F.col("value")).alias("normalized"))
    # at most MAX_LENGTH distinct lengths matter, so this list is bounded
    lengths = [r["n"] for r in words.select(F.length("word").alias("n"))
               .where(F.col("n") <= MAX_LENGTH).distinct().collect()]
    shortest, longest = min(lengths, default=MAX_LENGTH + 1), max(lengths, default=0)
    text = F.col("normalized")
    # Spark would move a filter ahead of the normalising, and so do that again for the filter
    heads = F.when((text != "") & (utf16_length(text) <= MAX_LENGTH), substrings(text, shortest))
    starts = (normalized.select("partition", "offset", "sent", "normalized", F.posexplode(heads).alias("at", "head"))
              .select("partition", "offset", "sent", F.xxhash64("head").alias("head"),
                      F.substring(text, F.col("at") + 1, F.lit(longest)).alias("rest")))
    # hashes take less room than texts, and the join with whole words below drops what only they have in common
    likely = starts.join(words.select(F.xxhash64(F.substring("word", 1, shortest)).alias("head")), "head", "left_semi")
    pieces = F.array(*[F.substring("rest", 1, n) for n in lengths]).cast("array<string>")
    pieces_sent = likely.select("partition", "offset", "sent", F.explode(pieces).alias("piece"))
    in_force = F.col("since") <= F.col("sent") if since else F.lit(True)
    hits = (pieces_sent.join(words, (F.col("piece") == F.col("word")) & in_force, "left_semi")
            .select("partition", "offset").distinct().withColumn("_hit", F.lit(True)))
    joined = normalized.join(hits, ["partition", "offset"], "left")
    return (_validated(joined, F.coalesce(F.col("_hit"), F.lit(False)))
            .select("offset", "normalized", "is_valid", "reason"))


def rejection_summary(routes: DataFrame) -> DataFrame:
    return routes.groupBy("route", "reason").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("key").alias("n_keys"))
