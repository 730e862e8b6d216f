"""Streamed tables give the same rows whether a table is one file or a folder of part files."""

import shutil

import pytest

from riverbed.plans import clicks, text, weather

QUERIES = [(text.text_cleaning_stream, "text_messages"), (weather.weather_analysis_stream, "weather_lines"),
           (clicks.click_counter_stream, "click_requests"), (clicks.click_count_view, "click_count_log"),
           (clicks.click_end_to_end, "click_requests")]


@pytest.mark.parametrize("query,table", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_folder_equals_file(spark, tables_tiny, tmp_path, query, table):
    spark.read.parquet(f"{tables_tiny}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    shutil.copy(f"{tables_tiny}/blocked_words.parquet", tmp_path)
    columns = [c for c in query(spark, tables_tiny).columns if not c.startswith("avg_")]
    one, many = query(spark, tables_tiny).select(columns), query(spark, str(tmp_path)).select(columns)
    assert one.count() > 0
    assert sorted(map(str, one.collect())) == sorted(map(str, many.collect()))
