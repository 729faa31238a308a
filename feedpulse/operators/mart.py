"""The daily activity mart.

Steps (one lazy plan):

1. feed activity per (user, day, os, gender, age) and message measures per (user, day);
2. match them per (user, day) into the wide user-day table;
3. unpivot the three attributes into (dimension, dimension_value) rows;
4. sum the six measures per (event_date, dimension, dimension_value).

Semantics the mart keeps on purpose:

* Every attribute combination of a user-day carries that user-day's message measures in full,
  so a user seen on two devices in a day contributes their messages twice to ``os`` totals.
* ``users_sent`` and ``users_received`` are sums of per-user distinct peer counts, so they
  count (user, peer) pairs, not people.
* A missing attribute is labelled ``unknown``; numbers become decimal text and text is kept as
  stored.

``how='full'`` keeps every user-day of either side (message-only user-days become one
combination with unknown attributes). ``how='left'`` keeps only user-days with feed activity
and counts a user's sends only when the user also received a message that day; this is what a
pair of full outer joins followed by a filter on the left side's date produces.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.defaults import DIMENSIONS, MART_MEASURES, MESSAGE_MEASURES, PEER_SKETCH_LG_K, UNKNOWN
from feedpulse.functions.time import in_time_range
from feedpulse.operators.feed import feed_activity_by_user
from feedpulse.operators.messages import message_user_day, message_user_day_approx
from feedpulse.sources.schemas import MART_COLUMNS

USER_DAY_KEYS = ("user_id", "event_date")
WIDE_COLUMNS = ("user_id", "event_date", "os", "gender", "age", *MART_MEASURES)


def user_day_activity(
    feed_by_user: DataFrame, messages_by_user: DataFrame, how: str = "full"
) -> DataFrame:
    """Match per-combination feed activity with per-user-day message measures.

    ``feed_by_user`` comes from :func:`feed_activity_by_user`, ``messages_by_user`` from
    :func:`message_user_day`. Both sides are already one row per key (the message side) or a
    few rows per key (the feed side), so the equi-join on (user_id, event_date) has no hot key.
    Feed rows with a NULL user_id match nothing and get zero message measures.
    """
    if how not in ("full", "left"):
        raise ValueError("how must be 'full' or 'left'")
    joined = feed_by_user.join(messages_by_user, list(USER_DAY_KEYS), how)
    zeros = {m: F.coalesce(F.col(m), F.lit(0)) for m in ("views", "likes", *MESSAGE_MEASURES)}
    if how == "left":
        also_received = F.col("messages_received") > 0
        for m in ("messages_sent", "users_sent"):
            zeros[m] = F.when(also_received, zeros[m]).otherwise(F.lit(0))
    return joined.select(
        "user_id",
        "event_date",
        "os",
        "gender",
        "age",
        *[zeros[m].cast("long").alias(m) for m in MART_MEASURES],
    )


def user_day_long(wide: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Unpivot the attributes into (dimension, dimension_value) rows, three per input row.

    Values become text (integers in decimal, text as stored); a NULL attribute stays NULL.
    Repeats are kept.
    """
    values = wide.select(
        "user_id",
        "event_date",
        *[F.col(d).cast("string").alias(d) for d in dimensions],
        *MART_MEASURES,
    )
    return values.unpivot(
        ["user_id", "event_date", *MART_MEASURES],
        list(dimensions),
        "dimension",
        "dimension_value",
    ).select(
        "user_id", "event_date", "dimension", "dimension_value", *MART_MEASURES
    )


def sum_by_dimension(long: DataFrame) -> DataFrame:
    """Sum the six measures per (event_date, dimension, dimension_value); NULL values are
    labelled ``unknown``. The output is tiny (days x attribute values) and is combined map-side."""
    return (
        long.select(
            "event_date",
            "dimension",
            F.coalesce(F.col("dimension_value"), F.lit(UNKNOWN)).alias("dimension_value"),
            *MART_MEASURES,
        )
        .groupBy("event_date", "dimension", "dimension_value")
        .agg(*[F.sum(m).cast("long").alias(m) for m in MART_MEASURES])
        .select(*MART_COLUMNS)
    )


def rebuild_diff(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Stored minus rebuilt totals for each key that either has on a stored day. Repeated stored
    rows count each time. On a day that cannot be rebuilt the differences are NULL."""
    keys = ["event_date", "dimension", "dimension_value"]
    old = stored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("stored_rows"), *[F.sum(m).alias(f"old_{m}") for m in MART_MEASURES]
    )
    new = rebuilt.join(stored.select("event_date").distinct(), "event_date", "left_semi").select(
        *keys, F.lit(1).cast("long").alias("rebuilt_rows"), *[F.col(m).alias(f"new_{m}") for m in MART_MEASURES]
    )
    days = new.select("event_date").distinct().withColumn("has_events", F.lit(True))
    zero = F.lit(0).cast("long")
    value = lambda name: F.coalesce(F.col(name), zero)
    return (
        old.join(new, keys, "full")
        .join(days, "event_date", "left")
        .select(
            *keys,
            value("stored_rows").alias("stored_rows"),
            value("rebuilt_rows").alias("rebuilt_rows"),
            *[F.when(F.col("has_events"), value(f"old_{m}") - value(f"new_{m}")).alias(f"{m}_diff") for m in MART_MEASURES],
        )
    )


def build_daily_mart(
    feed: DataFrame,
    messages: DataFrame,
    how: str = "full",
    start: datetime | None = None,
    end: datetime | None = None,
    approximate_peers: bool = False,
    lg_k: int = PEER_SKETCH_LG_K,
) -> DataFrame:
    """Mart rows for every UTC day with events in ``[start, end)`` (all days when unset).

    The range filters the raw event timestamps, so it is pushed into both Parquet scans; a
    backfill of many days is one job. ``approximate_peers`` switches the per-user distinct
    peer counts to HLL sketch estimates.
    """
    feed = feed.where(in_time_range("time", start, end))
    messages = messages.where(in_time_range("time", start, end))
    if approximate_peers:
        by_user = message_user_day_approx(messages, lg_k)
    else:
        by_user = message_user_day(messages)
    wide = user_day_activity(feed_activity_by_user(feed), by_user, how)
    return sum_by_dimension(user_day_long(wide))


def repair_mart(mart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mart's sound rows, and those in conflict.

    Codes written as decimals become integers again and equal rows become one. Rows that still
    share a key differ in a measure; nothing tells which is right, so all of them are in conflict.
    """
    code = F.when(
        F.col("dimension").isin("age", "gender"),
        F.regexp_replace("dimension_value", r"\A([0-9]+)\.0+\z", "$1"),
    ).otherwise(F.col("dimension_value"))
    key = Window.partitionBy("event_date", "dimension", "dimension_value")
    rows = mart.withColumn("dimension_value", code).distinct().withColumn("versions", F.count(F.lit(1)).over(key))
    return (
        rows.where(F.col("versions") == 1).select(*MART_COLUMNS),
        rows.where(F.col("versions") > 1).select(*MART_COLUMNS),
    )
