"""Ready-to-run publishing of cleaned texts, station averages and click counts."""

from __future__ import annotations

from riverbed.session import work_dir
from riverbed.sources.tables import stream_table
from riverbed.streaming import publishing as streams
from riverbed.streaming.runner import AVAILABLE_NOW, finish

PUBLISHERS = [
    ("texts", "text_messages", streams.text_records),
    ("averages", "weather_lines", streams.average_records),
    ("counts", "click_requests", streams.count_records),
]


def topics_publish(spark, tables_dir):
    """Publish all three tables' records to folders and return what the topics hold.

    Of running means and counts that is the last record of each key.
    """
    out = work_dir(spark, "topics")
    finish(*[streams.start_publisher(records(stream_table(spark, tables_dir, table)), streams.to_folder(f"{out}/{name}"),
                                     f"{out}/_checkpoints/{name}", AVAILABLE_NOW) for name, table, records in PUBLISHERS])
    texts, averages, counts = (streams.read_records(spark, f"{out}/{name}") for name, _, _ in PUBLISHERS)
    return texts.drop("batch").unionByName(streams.last_records(averages.unionByName(counts)))
