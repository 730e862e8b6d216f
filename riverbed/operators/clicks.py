"""Click counting: JSON bodies to keyed events, per-user counts, changelog parsing and latest views.

Bodies are inspected with Spark's JSON functions: ``json_object_keys`` is
NULL for anything that does not start as a JSON object, a strict parse refuses
what only a lenient one accepts, and ``get_json_object`` reads the user field
as text. Counting and latest-value views are grouped aggregations
with map-side partial aggregation, so a hot user key (a shared guest id) costs
one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

USER_FIELD = "userId"
DEFAULT_USER = "user1"
CLICK = "click"
GLOBAL_KEY = "ALL"
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_strict_json(body: Column) -> Column:
    """True for exactly one JSON value and nothing after it.

    The body is parsed as the first of two array elements, the second being its
    hash. With text after the value, the array breaks or does not end with it.
    """
    end = F.xxhash64(body).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(","), end, F.lit("]")), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(parsed) == 2) & (F.get(parsed, F.lit(1)) == end), F.lit(False))


def click_events(requests: DataFrame) -> DataFrame:
    """One event per body that is a JSON object, keyed by its user field or the default user."""
    keys = F.json_object_keys("body")
    key = (F.when(F.array_contains(keys, USER_FIELD), F.get_json_object("body", f"$.{USER_FIELD}"))
           .otherwise(F.lit(DEFAULT_USER)))
    return requests.where(keys.isNotNull() & is_strict_json(F.col("body"))).select(
        "request_id", key.alias("key"), F.lit(CLICK).alias("value"), "received_at")


def clicks_per_user(events: DataFrame) -> DataFrame:
    return events.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def clicks_global(events: DataFrame) -> DataFrame:
    return events.groupBy(F.lit(GLOBAL_KEY).alias("key")).agg(F.count(F.lit(1)).alias("count"))


def changelog_records(counts: DataFrame) -> DataFrame:
    return counts.select("key", F.col("count").cast("string").alias("value"))


def parse_counts(records: DataFrame) -> DataFrame:
    """Valid changelog records: non-NULL key, whole-number text fitting 64 bits."""
    count = F.when(F.col("value").rlike(WHOLE_NUMBER), F.col("value").try_cast("long"))
    return (records.where(F.col("key").isNotNull())
            .select("key", count.alias("count"), "partition", "offset")
            .where(F.col("count").isNotNull()))


def latest_counts(parsed: DataFrame, order: str = "offset") -> DataFrame:
    """The count of each key's record with the greatest ``order`` value."""
    return parsed.groupBy("key").agg(F.max_by("count", order).alias("count"))


def total_clicks(latest: DataFrame, name: str = "totalClicks") -> DataFrame:
    return latest.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias(name))


RECOVERY_SLOT = 1_000_000
MOST_CLICKS = (1 << 63) - 1


def recovered_clicks(parsed: DataFrame, slot: int = RECOVERY_SLOT) -> DataFrame:
    """Each user's true number of clicks, though the counter sometimes began again at zero.

    A count below the one before it shows such a restart. Differences are summed
    within slots of ``slot`` offsets first, then over a user's slots, so no task
    gets all records of a very active user. A total beyond 64 bits is an error.
    """
    def gained(count: Column, before: Column) -> Column:
        return count - F.when(before <= count, before).otherwise(0)

    counts = parsed.where(F.col("count") >= 0).withColumn("slot", F.floor(F.col("offset") / slot))
    before = F.lag("count").over(Window.partitionBy("key", "slot").orderBy("offset"))
    slots = (counts.withColumn("before", before).groupBy("key", "slot")
             .agg(F.sum(F.when(F.col("before").isNotNull(), gained(F.col("count"), F.col("before"))).otherwise(0)
                        .cast("decimal(20,0)")).alias("gained"),
                  F.count_if(F.col("count") < F.col("before")).alias("restarts"),
                  F.min_by("count", "offset").alias("first"), F.max_by("count", "offset").alias("last")))
    total = F.sum(F.col("gained") + gained(F.col("first"), F.col("before")))
    return (slots.withColumn("before", F.lag("last").over(Window.partitionBy("key").orderBy("slot"))).groupBy("key")
            .agg(total.alias("total"),
                 F.sum(F.col("restarts") + F.coalesce(F.col("first") < F.col("before"), F.lit(False)).cast("int")).alias("n_restarts"),
                 F.max_by("last", "slot").alias("latest_count"))
            .select("key", F.when(F.col("total") <= MOST_CLICKS, F.col("total").cast("long"))
                    .otherwise(F.raise_error(F.lit("a user's clicks exceed 64 bits"))).alias("total_clicks"),
                    "n_restarts", "latest_count"))


def users_per_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (events.where(F.col("key").isNotNull())
            .groupBy(F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_clicks"), F.approx_count_distinct("key", rsd).alias("approx_users")))


SESSION_GAP_SECONDS = 30 * 60
SESSION_SLOT = "hour"


def _span_seconds(start: str, end: str) -> Column:
    """Exact seconds from ``start`` to ``end``, read from their difference, which no time zone shifts."""
    span = F.col(end) - F.col(start)
    return (F.extract(F.lit("DAY"), span) * F.lit(86400) + F.extract(F.lit("HOUR"), span) * F.lit(3600)
            + F.extract(F.lit("MINUTE"), span) * F.lit(60) + F.extract(F.lit("SECOND"), span))


def click_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, slot: str = SESSION_SLOT) -> DataFrame:
    """Per-user sessions: a click more than ``gap_seconds`` after the user's previous click opens a new session.

    The work runs in two steps so that one very active user is not sessionized in a
    single task. First, sessions are built inside each (user, time slot) pair, the
    slot being the click time truncated to ``slot`` (a ``date_trunc`` unit); this
    shuffle spreads a user's clicks over their slots. Then the partial sessions of a
    user are merged across slot boundaries. A partial session spanning
    [first, last] opens the window [first, last + gap), so Spark's session window with
    a per-row gap merges it with the next one exactly when the next starts within
    the gap of its last click. This second shuffle carries sessions, not clicks.
    """
    clicks = events.where(F.col("key").isNotNull() & F.col("received_at").isNotNull())
    partial = (clicks
               .groupBy("key", F.date_trunc(slot, "received_at").alias("slot"),
                        F.session_window("received_at", f"{int(gap_seconds)} seconds").alias("session"))
               .agg(F.count(F.lit(1)).alias("n_clicks"),
                    F.min("received_at").alias("first_click"),
                    F.max("received_at").alias("last_click")))
    reach = F.make_interval(secs=(_span_seconds("first_click", "last_click") + F.lit(int(gap_seconds)))
                            .cast("decimal(18,6)"))
    merged = (partial
              .groupBy("key", F.session_window("first_click", reach).alias("session"))
              .agg(F.sum("n_clicks").alias("n_clicks"),
                   F.min("first_click").alias("first_click"),
                   F.max("last_click").alias("last_click")))
    return merged.select(
        "key", "first_click", "last_click", "n_clicks",
        _span_seconds("first_click", "last_click").cast("double").alias("duration_seconds"),
    )
