"""Ready-to-run click jobs over the click request and count changelog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators import clicks as ops
from riverbed.session import work_dir
from riverbed.sources.tables import read_table, stream_table
from riverbed.sources.topics import table_topic_stream
from riverbed.streaming import clicks as streams
from riverbed.streaming.runner import AVAILABLE_NOW, finish


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_requests")


def count_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_count_log")


def click_events(spark, tables_dir):
    return ops.click_events(requests(spark, tables_dir)).select("request_id", "key", "value")


def clicks_per_user(spark, tables_dir):
    return ops.clicks_per_user(ops.click_events(requests(spark, tables_dir)))


def clicks_global(spark, tables_dir):
    return ops.clicks_global(ops.click_events(requests(spark, tables_dir)))


def click_changelog(spark, tables_dir):
    return ops.changelog_records(clicks_per_user(spark, tables_dir))


def click_counts_parse(spark, tables_dir):
    return ops.parse_counts(count_log(spark, tables_dir))


def latest_click_counts(spark, tables_dir):
    return ops.latest_counts(ops.parse_counts(count_log(spark, tables_dir)))


def click_total(spark, tables_dir):
    return ops.total_clicks(latest_click_counts(spark, tables_dir))


def click_counter_recovery(spark, tables_dir):
    """Each user's clicks over all restarts of the counter."""
    return ops.recovered_clicks(ops.parse_counts(count_log(spark, tables_dir)))


def click_users_approx(spark, tables_dir):
    return ops.users_per_day(ops.click_events(requests(spark, tables_dir)))


def click_sessions(spark, tables_dir):
    """Per-user click sessions, split where a user is idle for more than 30 minutes."""
    return ops.click_sessions(ops.click_events(requests(spark, tables_dir)))


def _request_stream(spark, tables_dir):
    return stream_table(spark, tables_dir, "click_requests")


def _run_producer_and_counter(spark, tables_dir):
    out = work_dir(spark, "click-pipeline")
    finish(streams.start_click_producer(_request_stream(spark, tables_dir), f"{out}/events",
                                        f"{out}/_checkpoints/producer", trigger=AVAILABLE_NOW))
    finish(streams.start_click_counter(spark, streams.event_stream(spark, f"{out}/events"), f"{out}/changelog",
                                       f"{out}/_checkpoints/counter", trigger=AVAILABLE_NOW))
    return out


def click_counter_stream(spark, tables_dir):
    """Run producer and counter over the requests; the changelog's final state per key."""
    out = _run_producer_and_counter(spark, tables_dir)
    latest = streams.changelog_view(spark, f"{out}/changelog")
    return latest.select("key", "count", F.col("count").cast("string").alias("value"))


def _consumed_count_log(spark, tables_dir):
    out = work_dir(spark, "click-view")
    finish(streams.start_count_view(spark, table_topic_stream(spark, tables_dir, "click_count_log"),
                                    f"{out}/view", f"{out}/_checkpoint", trigger=AVAILABLE_NOW))
    return f"{out}/view"


def click_count_view(spark, tables_dir):
    """Consume the count changelog topic from its first offset and serve each key's latest valid count."""
    return streams.read_count_view(spark, _consumed_count_log(spark, tables_dir))


def click_count_view_total(spark, tables_dir):
    """The total that the consumed view serves beside its counts."""
    return streams.read_count_total(spark, _consumed_count_log(spark, tables_dir))


def click_end_to_end(spark, tables_dir):
    """Producer, counter and consumer in sequence, with counts that show nothing was lost."""
    out = _run_producer_and_counter(spark, tables_dir)
    events = spark.read.schema(streams.EVENT_SCHEMA).parquet(f"{out}/events")
    latest = streams.changelog_view(spark, f"{out}/changelog")
    n_users = latest.agg(F.count(F.lit(1))).scalar()
    total = latest.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long")).scalar()
    return events.agg(F.count(F.lit(1)).alias("n_events"), F.count("key").alias("n_keyed"),
                      n_users.alias("n_users"), total.alias("total_clicks"))


CLICK_EVENTS_SQL = """
SELECT request_id,
       CASE WHEN json_exists(body, '$.userId') THEN json_extract_string(body, '$.userId') ELSE 'user1' END AS key,
       'click' AS value
FROM click_requests
WHERE json_valid(body) AND json_type(body) = 'OBJECT'
"""
CLICK_SESSIONS_SQL = f"""
WITH ev AS (
  SELECT e.key, r.received_at
  FROM ({CLICK_EVENTS_SQL}) e JOIN click_requests r USING (request_id)
  WHERE e.key IS NOT NULL AND r.received_at IS NOT NULL),
marked AS (
  SELECT key, received_at,
         CASE WHEN received_at - lag(received_at) OVER w <= INTERVAL 1800 SECOND THEN 0 ELSE 1 END AS opens
  FROM ev WINDOW w AS (PARTITION BY key ORDER BY received_at)),
numbered AS (
  SELECT key, received_at,
         sum(opens) OVER (PARTITION BY key ORDER BY received_at ROWS UNBOUNDED PRECEDING) AS session_no
  FROM marked)
SELECT key, min(received_at) AS first_click, max(received_at) AS last_click, count(*) AS n_clicks,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS duration_seconds
FROM numbered GROUP BY key, session_no
"""
CLICKS_PER_USER_SQL = (f"SELECT key, count(*) AS count FROM ({CLICK_EVENTS_SQL}) "
                       "WHERE key IS NOT NULL GROUP BY key")
CLICKS_GLOBAL_SQL = f"SELECT 'ALL' AS key, count(*) AS count FROM ({CLICK_EVENTS_SQL}) HAVING count(*) > 0"
CLICK_CHANGELOG_SQL = f"SELECT key, CAST(count AS VARCHAR) AS value FROM ({CLICKS_PER_USER_SQL})"
CLICK_COUNTER_STREAM_SQL = f"SELECT key, count, CAST(count AS VARCHAR) AS value FROM ({CLICKS_PER_USER_SQL})"
CLICK_COUNTS_PARSE_SQL = """
SELECT key, CAST(value AS BIGINT) AS count, partition, "offset"
FROM click_count_log
WHERE key IS NOT NULL AND regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
"""
LATEST_CLICK_COUNTS_SQL = f"SELECT key, arg_max(count, \"offset\") AS count FROM ({CLICK_COUNTS_PARSE_SQL}) GROUP BY key"
CLICK_COUNT_VIEW_SQL = LATEST_CLICK_COUNTS_SQL
CLICK_TOTAL_SQL = f"SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS totalClicks FROM ({LATEST_CLICK_COUNTS_SQL})"
CLICK_END_TO_END_SQL = f"""
SELECT count(*) AS n_events, count(key) AS n_keyed,
       (SELECT count(*) FROM ({CLICKS_PER_USER_SQL})) AS n_users,
       (SELECT CAST(coalesce(sum(count), 0) AS BIGINT) FROM ({CLICKS_PER_USER_SQL})) AS total_clicks
FROM ({CLICK_EVENTS_SQL})
"""
CLICK_COUNTER_RECOVERY_SQL = f"""
WITH c AS (SELECT key, count, "offset", lag(count) OVER (PARTITION BY key ORDER BY "offset") AS before
           FROM ({CLICK_COUNTS_PARSE_SQL}) WHERE count >= 0)
SELECT key, CAST(sum(CASE WHEN before <= count THEN count - before ELSE count END) AS BIGINT) AS total_clicks,
       count(*) FILTER (WHERE count < before) AS n_restarts, arg_max(count, "offset") AS latest_count
FROM c GROUP BY key
"""
