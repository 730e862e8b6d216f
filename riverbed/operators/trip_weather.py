"""The weather at the start of each trip: the latest reading at or before it.

Readings come from all weather stations together, so no key divides the work.
Time does: trips and readings meet in slots of ten minutes, and the latest
reading before a slot is carried into it. A slot with very many trips is dealt
over several tasks, each with the slot's readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.weather import with_parsed

SLOT_MINUTES = 10
#: Trips of a slot that one task takes.
SLOT_TRIPS = 200_000


def slot_of(moment: Column) -> Column:
    """Number of the slot that a wall time lies in, whatever the session's zone."""
    day = F.datediff(F.to_date(moment), F.lit("1970-01-01").cast("date")).cast("long")
    return day * (24 * 60 // SLOT_MINUTES) + ((F.hour(moment) * 60 + F.minute(moment)) / SLOT_MINUTES).cast("long")


def finite_readings(lines: DataFrame) -> DataFrame:
    """One reading per instant: of equal times the last by partition and offset."""
    readings = with_parsed(lines).where(F.col("_ok") & (F.abs("temperature") < float("inf")))
    return (readings.groupBy("ts").agg(F.max_by(F.struct("station", "temperature", "humidity"), F.struct("partition", "offset")).alias("found"))
            .select("ts", F.struct("ts", "found").alias("reading")))


def with_weather(trips: DataFrame, lines: DataFrame) -> DataFrame:
    """Every trip with the latest finite reading at or before its start, NULLs where there is none.

    The table of slots has one row for each ten minutes with a trip or a
    reading, about 50,000 a year at most, so it may go to all tasks.
    """
    readings = finite_readings(lines).select(slot_of(F.col("ts")).alias("slot"), F.col("ts").alias("at"), "reading")
    trips = trips.select("rental_id", "start_station", "start_time")
    timed = trips.where("start_time IS NOT NULL").withColumn("slot", slot_of(F.col("start_time")))

    found = readings.groupBy("slot").agg(F.max("reading").alias("latest"), F.lit(0).cast("long").alias("trips"))
    asked = timed.groupBy("slot").agg(F.lit(None).cast(found.schema["latest"].dataType).alias("latest"), F.count("*").alias("trips"))
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (found.unionAll(asked).groupBy("slot").agg(F.max("latest").alias("latest"), F.sum("trips").alias("trips"))
             .select("slot", F.max("latest").over(earlier).alias("carried"), F.ceil(F.col("trips") / SLOT_TRIPS).cast("int").alias("parts"))
             .where("parts > 0"))

    # A slot's carried reading comes before all its times, as NULL does in their order.
    to_parts = F.explode(F.sequence(F.lit(1), F.col("parts"))).alias("part")
    known = (slots.where("carried IS NOT NULL").select("slot", to_parts, F.lit(None).cast("timestamp_ntz").alias("at"), F.col("carried").alias("reading"))
             .unionAll(readings.join(F.broadcast(slots), "slot").select("slot", to_parts, "at", "reading")))
    part = F.pmod(F.xxhash64("rental_id", "start_station", "start_time"), F.col("parts")).cast("int") + 1
    dealt = timed.join(F.broadcast(slots.select("slot", "parts")), "slot").select("slot", part.alias("part"), F.col("start_time").alias("at"), "rental_id", "start_station",
                                                                                  F.lit(True).alias("is_trip"))
    upto = Window.partitionBy("slot", "part").orderBy("at")  # takes equal times together
    matched = (known.unionByName(dealt, allowMissingColumns=True).withColumn("reading", F.max("reading").over(upto)).where("is_trip")
               .select("rental_id", "start_station", F.col("at").alias("start_time"), "reading"))
    untimed = trips.where("start_time IS NULL").withColumn("reading", F.lit(None).cast(readings.schema["reading"].dataType))
    return matched.unionByName(untimed).select(
        "rental_id", "start_station", "start_time", F.col("reading.ts").alias("reading_time"), F.col("reading.found.station").alias("weather_station"),
        F.col("reading.found.temperature").alias("temperature"), F.col("reading.found.humidity").alias("humidity"))
