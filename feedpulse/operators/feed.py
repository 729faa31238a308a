"""Feed aggregates: per user-day activity and the daily feed series.

``views`` and ``likes`` count rows whose action is exactly ``view`` or ``like``; any other
action (``share``, ``View``, NULL) still makes a user active. Repeated rows count each time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.defaults import UNKNOWN
from feedpulse.functions.ratios import click_through_rate
from feedpulse.functions.time import event_date

ATTRIBUTES = ("os", "gender", "age")


def is_view() -> Column:
    return F.col("action") == F.lit("view")


def is_like() -> Column:
    return F.col("action") == F.lit("like")


def feed_activity_by_user(feed: DataFrame) -> DataFrame:
    """Views and likes per (user_id, event_date, os, gender, age).

    NULLs form their own groups, so logged-out rows and unset attributes are kept. A user on
    two devices in a day has two rows. Partial aggregation runs before the shuffle, so a very
    active account costs one row per map task, not one per action.
    """
    return (
        feed.select(
            "user_id",
            event_date("time").alias("event_date"),
            *ATTRIBUTES,
            "action",
        )
        .groupBy("user_id", "event_date", *ATTRIBUTES)
        .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    )


def daily_feed_kpis(feed: DataFrame) -> DataFrame:
    """Per UTC date: views, likes, CTR and DAU (exact distinct non-null users).

    Two aggregation steps: per (date, user) first, which spreads every user's rows over the
    cluster and collapses them map-side, then per date. Views and likes include logged-out rows.
    """
    per_user = (
        feed.select(event_date("time").alias("date"), "user_id", "action")
        .groupBy("date", "user_id")
        .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    )
    return (
        per_user.groupBy("date")
        .agg(
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
            F.count("user_id").alias("dau"),
        )
        .select(
            "date",
            "views",
            "likes",
            click_through_rate("likes", "views").alias("ctr"),
            "dau",
        )
    )


def daily_active_users(feed: DataFrame) -> DataFrame:
    """Distinct feed users per UTC date, whatever their action. Messenger-only users do not
    count."""
    return daily_feed_kpis(feed).select("date", "dau")


def user_retention(feed: DataFrame) -> DataFrame:
    """Of the users first seen on ``cohort_date``, how many are active ``day_number`` days later.

    One shuffle collects each user's active days, at most one entry a day however active the
    account is; everything after it is per cohort and day.
    """
    days = (
        feed.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set(event_date("time")).alias("days"))
        .select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
    )
    active = days.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_number")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # The whole cohort is active on its first day.
    cohort_users = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_date")
    )
    return active.select(
        "cohort_date",
        "day_number",
        cohort_users.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_users).alias("retention"),
    )


def segment_kpis(feed: DataFrame, latest: date) -> DataFrame:
    """Users, views, likes and CTR over all rows of ``feed`` (period ``week``) and over its day
    ``latest`` (``yesterday``), in total and per value of each attribute.

    Rows are summed per user and attributes before they are repeated for each period and
    dimension, and users are counted in two steps, so no segment's rows meet in one task.
    """
    counts = ["views", "likes"]
    is_latest = event_date("time") == F.lit(latest.isoformat()).cast("date")
    per_user = feed.groupBy("user_id", *ATTRIBUTES, is_latest.alias("is_latest")).agg(
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")
    )
    week, both = F.array(F.lit("week")), F.array(F.lit("week"), F.lit("yesterday"))
    segments = [F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("dimension_value"))] + [
        F.struct(
            F.lit(a).alias("dimension"),
            F.coalesce(F.col(a).cast("string"), F.lit(UNKNOWN)).alias("dimension_value"),
        )
        for a in ATTRIBUTES
    ]
    keys = ["period", "dimension", "dimension_value"]
    return (
        per_user.withColumn("period", F.explode(F.when(F.col("is_latest"), both).otherwise(week)))
        .select("period", "user_id", *counts, F.inline(F.array(*segments)))
        .groupBy(*keys, "user_id")
        .agg(*[F.sum(c).alias(c) for c in counts])
        .groupBy(*keys)
        .agg(F.count("user_id").alias("users"), *[F.sum(c).alias(c) for c in counts])
        .select(*keys, "users", *counts, click_through_rate("likes", "views").alias("ctr"))
    )


def weekly_audience_change(feed: DataFrame) -> DataFrame:
    """For each date the distinct users of its week (that date and the six before), and how many of
    them were gained, kept or lost against the week before.

    One shuffle collects each user's active days. A day puts its user into the weeks of seven dates,
    and into the weeks before of the seven dates after those."""
    active = F.collect_set(event_date("time")).alias("days")
    days = feed.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(active).select("user_id", F.explode("days").alias("day"))
    ahead = days.select("user_id", "day", F.explode(F.sequence(F.lit(0), F.lit(13))).alias("ahead"))
    seen = ahead.groupBy("user_id", F.date_add("day", F.col("ahead")).alias("date")).agg(
        F.max(F.col("ahead") < 7).alias("now"), F.max(F.col("ahead") >= 7).alias("before")
    )
    now, before = F.col("now"), F.col("before")
    counts = seen.groupBy("date").agg(
        F.count_if(now).alias("wau"), F.count_if(now & ~before).alias("gained"),
        F.count_if(now & before).alias("kept"), F.count_if(before & ~now).alias("lost"),
    )
    span = feed.agg(F.min(event_date("time")).alias("first"), F.max(event_date("time")).alias("last")).where(F.col("first").isNotNull())
    calendar = span.select("first", F.explode(F.sequence("first", "last")).alias("date"))
    age = F.date_diff("date", "first")
    known = lambda name, since: F.when(age >= since, F.coalesce(name, F.lit(0))).alias(name)
    return calendar.join(counts, "date", "left").select("date", known("wau", 6), *(known(c, 13) for c in ("gained", "kept", "lost")))
