"""Operators on raw events of both tables: cleaning, visits and arrival times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.defaults import BUCKET_MINUTES
from feedpulse.functions.time import bucket_start, event_date
from feedpulse.operators.feed import is_like, is_view

EVENT_KEYS = ("source", "time", "user_id", "receiver_id", "action", "os", "gender", "age")
SYSTEMS = ("Android", "iOS")


def _lower_ascii(column: Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def clean_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per distinct event of both tables, under one spelling, with its earliest
    ``received_at`` and the number of rows that hold it in ``deliveries``.

    Repeated rows and resends are merged where they are read, before anything is shuffled."""
    name = F.trim("os")
    os = F.coalesce(*(F.when(_lower_ascii(name) == system.lower(), system) for system in SYSTEMS), name)
    none = F.lit(None)
    events = feed.select(
        F.lit("feed").alias("source"), "time", "user_id", none.cast("long").alias("receiver_id"), _lower_ascii(F.trim("action")).alias("action"),
        os.alias("os"), "gender", F.when(F.col("age") != 0, F.col("age")).alias("age"), "received_at",
    ).unionByName(messages.select(F.lit("messages").alias("source"), "time", "user_id", "receiver_id", "received_at"), allowMissingColumns=True)
    return events.groupBy(*EVENT_KEYS).agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("deliveries"))


def is_possible() -> Column:
    """Whether an event was received no earlier than it happened."""
    return F.col("received_at") >= F.col("time")


def feed_sessions(feed: DataFrame, pause_minutes: int) -> DataFrame:
    """Each user's visits: runs of actions with no more than ``pause_minutes`` between them.

    Two actions within one stretch of that length belong together in any case. So actions are first
    summed by user and stretch, which leaves even an account that never rests few rows to order."""
    pause = pause_minutes * 60 * 1_000_000
    micros = F.unix_micros("time")
    stretches = feed.where(F.col("user_id").isNotNull()).groupBy("user_id", F.floor(micros / F.lit(pause)).alias("stretch")).agg(
        F.min(micros).alias("first"), F.max(micros).alias("last"), F.count(F.lit(1)).alias("actions"),
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"),
    )
    order = Window.partitionBy("user_id").orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > pause, F.lit(True))
    numbered = stretches.withColumn("begins", begins).withColumn("session", F.count_if("begins").over(order))
    return numbered.groupBy("user_id", "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"),
        *(F.sum(c).alias(c) for c in ("actions", "views", "likes")),
    ).drop("session")


def arrival_completeness(
    feed: DataFrame, messages: DataFrame, waits: tuple[int, ...], minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """How many of a day's events had arrived by ``waits`` minutes after the end of their bucket."""
    rows = feed.select(F.lit("feed").alias("source"), "time", "received_at").unionByName(
        messages.select(F.lit("messages").alias("source"), "time", "received_at")
    )
    late = F.unix_micros("received_at") - F.unix_micros(bucket_start("time", minutes)) - minutes * 60_000_000
    days = rows.groupBy("source", event_date("time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), *(F.count_if(late < wait * 60_000_000).alias(f"arrived_{wait}") for wait in waits)
    )
    arrived = F.array(*(F.struct(F.lit(wait).alias("wait_minutes"), F.col(f"arrived_{wait}").alias("arrived")) for wait in waits))
    return days.select("source", "event_date", "events", F.inline(arrived)).select(
        "source", "event_date", "wait_minutes", "events", "arrived", (F.col("arrived") / F.col("events")).alias("share")
    )
