from pyspark.sql import functions as F

from riverbed.operators import clicks as click_ops
from riverbed.plans import clicks, publishing, text, weather
from riverbed.sources.tables import table_path
from riverbed.streaming import publishing as streams
from riverbed.streaming.runner import AVAILABLE_NOW, finish


def test_topics_hold_what_the_jobs_compute(spark, tables_small):
    got = publishing.topics_publish(spark, tables_small).cache()
    routed = text.text_cleaning_stream(spark, tables_small)
    name = F.when(F.col("route") == "clean", "text-clean").otherwise("text-dead-letter")
    want = (routed.select(name.alias("topic"), "key", F.col("normalized").alias("value"))
            .unionAll(weather.weather_changelog(spark, tables_small).select(F.lit("station-averages"), "key", "value"))
            .unionAll(clicks.click_changelog(spark, tables_small).select(F.lit("click-counts"), "key", "value")))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_counts_go_on_after_a_restart(spark, tmp_path, tables_tiny):
    requests = spark.read.parquet(table_path(tables_tiny, "click_requests"))
    halves = requests.randomSplit([0.5, 0.5], seed=1)
    for half in halves:
        half.write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(requests.schema).parquet(str(tmp_path / "in"))
        finish(streams.start_publisher(streams.count_records(stream), streams.to_folder(str(tmp_path / "out")),
                                       str(tmp_path / "checkpoint"), AVAILABLE_NOW))
    got = streams.last_records(streams.read_records(spark, str(tmp_path / "out"))).select("key", "value")
    want = click_ops.changelog_records(click_ops.clicks_per_user(click_ops.click_events(requests)))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
