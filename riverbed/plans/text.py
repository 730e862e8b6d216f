"""Ready-to-run text message jobs over the message topic table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.operators import message_index
from riverbed.operators import text as ops
from riverbed.session import work_dir
from riverbed.sources.tables import read_table
from riverbed.sources.topics import table_topic_stream
from riverbed.streaming import text as streams
from riverbed.streaming.runner import AVAILABLE_NOW, finish


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_messages")


def text_normalize(spark, tables_dir):
    return ops.text_normalize(messages(spark, tables_dir))


def text_validate(spark, tables_dir):
    return ops.text_validate(messages(spark, tables_dir))


def text_blocklist_filter(spark, tables_dir):
    """Replay the message topic through the cleaner that reads the block list anew for each batch."""
    return judged_messages(spark, tables_dir, lambda: read_table(spark, tables_dir, "blocked_words"))


def judged_messages(spark, tables_dir, read_words, since: str | None = None):
    """Replay the message topic against the words that ``read_words()`` gives, each in force from its time ``since``."""
    out = work_dir(spark, "text-blocklist")
    finish(streams.start_blocklist_cleaning(spark, table_topic_stream(spark, tables_dir, "text_messages"), read_words,
                                            f"{out}/checked", f"{out}/_checkpoint", AVAILABLE_NOW, since))
    return streams.read_blocklist_checked(spark, f"{out}/checked")


def text_rejection_summary(spark, tables_dir):
    return ops.rejection_summary(ops.text_routes(messages(spark, tables_dir)))


def message_search(spark, tables_dir, searches=("retard livraison", "Facture client", "support ticket weather")):
    """Index all messages once, and list the best matches for each search from the index alone."""
    index = f"{work_dir(spark, 'message-index')}/index"
    message_index.write_index(messages(spark, tables_dir), index)
    return message_index.search(spark, index, searches)


def text_cleaning_stream(spark, tables_dir):
    """Replay the message topic through the streaming cleaner and read both outputs back."""
    out = work_dir(spark, "text-cleaning")
    q = streams.start_text_cleaning(table_topic_stream(spark, tables_dir, "text_messages"),
                                    f"{out}/routed", f"{out}/_checkpoint", trigger=AVAILABLE_NOW)
    finish(q)
    return streams.read_routed(spark, f"{out}/routed")
