"""Backtest of the 15-minute alert run as it would have fired live.

At poll ``p`` the alert run sees the rows received before ``p`` whose event time lies between
midnight of the day before ``p``'s date and ``p``. It computes the bucket metrics of what it
sees and judges the last row of each metric series with the trailing band.

Rather than recompute every poll from raw rows, each row is placed once:

* it becomes visible at its first poll ``p0``, the quarter hour after both its event time and
  its arrival;
* it stays visible until the lookback drops its day, which depends only on its bucket.

So the metrics of a bucket at poll ``p`` are running sums, over polls up to ``p``, of what
became visible at each poll. Raw rows are read once and aggregated into per-(bucket, poll) increments
(distinct users enter at the first poll they are seen in that bucket). Their running sums hold from
one increment to the next, for at most two days of polls per bucket. Everything
after the first aggregation is sized by polls x buckets in a two-day lookback, not by the data.
The detector then runs per (poll, metric) series; each series holds at most two days of buckets.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.defaults import (
    BUCKET_MINUTES,
    DETECTOR_WINDOW,
    IQR_MULTIPLIER,
    REPLAY_FIRST_POLL,
    REPLAY_LAST_POLL,
)
from feedpulse.functions.ratios import click_through_rate
from feedpulse.functions.time import bucket_start, parse_as_of, ts_literal
from feedpulse.operators import buckets as bucket_ops
from feedpulse.operators import detector
from feedpulse.operators.feed import is_like, is_view
from feedpulse.plans import inputs


COUNTS = ("rows", "views", "likes", "users", "messages")


def _interval(minutes: int) -> Column:
    return F.expr(f"INTERVAL {minutes} MINUTES")


def _visibility(rows: DataFrame, first_poll: datetime, last_poll: datetime, minutes: int) -> DataFrame:
    """Add ``ts`` (bucket), ``p0`` (first poll that sees the row) and keep rows some poll sees."""
    step = _interval(minutes)
    seen_after = F.greatest(F.col("time"), F.col("received_at"))
    p0 = F.greatest(bucket_start(seen_after, minutes) + step, ts_literal(first_poll))
    last_seen = F.least(
        F.date_add(F.to_date("time"), 2).cast("timestamp") - step, ts_literal(last_poll)
    )
    return (
        rows.withColumn("ts", bucket_start("time", minutes))
        .withColumn("p0", p0)
        .where(F.col("p0") <= last_seen)
    )


def _increments(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """What becomes visible per (bucket, poll): feed rows, logged-in views and likes, new
    distinct users, messages."""
    logged_in = F.col("user_id").isNotNull()
    per_user = feed.groupBy("ts", "user_id", "p0").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_view() & logged_in).alias("views"),
        F.count_if(is_like() & logged_in).alias("likes"),
    )
    first_seen = F.min("p0").over(Window.partitionBy("ts", "user_id"))
    feed_inc = (
        per_user.withColumn("new", logged_in & (F.col("p0") == first_seen))
        .groupBy("ts", F.col("p0").alias("p"))
        .agg(*[F.sum(c).alias(c) for c in ("rows", "views", "likes")], F.count_if("new").alias("users"))
    )
    msg_inc = messages.groupBy("ts", F.col("p0").alias("p")).agg(F.count(F.lit(1)).alias("messages"))
    return (
        feed_inc.unionByName(msg_inc, allowMissingColumns=True)
        .groupBy("ts", "p")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
    )


def bucket_metrics_at_polls(
    feed: DataFrame,
    messages: DataFrame,
    first_poll: datetime,
    last_poll: datetime,
    minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Bucket metrics as each poll saw them: one row per (poll_time, ts) for buckets with both
    feed rows and messages visible at that poll."""
    inc = _increments(
        _visibility(feed, first_poll, last_poll, minutes),
        _visibility(messages, first_poll, last_poll, minutes),
    )
    step = _interval(minutes)
    last_seen = F.least(F.date_add(F.to_date("ts"), 2).cast("timestamp") - step, ts_literal(last_poll))
    by_poll = Window.partitionBy("ts").orderBy("p")
    until = F.coalesce(F.lead("p").over(by_poll) - step, last_seen)
    running = by_poll.rowsBetween(Window.unboundedPreceding, 0)
    cum = inc.select("ts", "p", until.alias("until"), *[F.sum(c).over(running).alias(c) for c in COUNTS])
    cum = cum.withColumn("p", F.explode(F.sequence("p", "until", step)))
    return cum.where((F.col("rows") > 0) & (F.col("messages") > 0)).select(
        F.col("p").alias("poll_time"),
        "ts",
        F.col("users").cast("long").alias("users_feed"),
        F.col("views").cast("long").alias("views"),
        F.col("likes").cast("long").alias("likes"),
        click_through_rate("likes", "views").alias("ctr"),
        F.col("messages").cast("long").alias("messages"),
    )


def replay_alerts(
    feed: DataFrame,
    messages: DataFrame,
    first_poll: datetime,
    last_poll: datetime,
    n: int = DETECTOR_WINDOW,
    a: float = IQR_MULTIPLIER,
    minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """One row per (poll_time, metric) whose judged (last) bucket alerted at that poll."""
    at_polls = bucket_metrics_at_polls(feed, messages, first_poll, last_poll, minutes)
    keys = ("poll_time",)
    long = bucket_ops.metrics_to_long(at_polls, keys)
    judged = detector.latest_rows(detector.judge_series(long, keys, n, a, centred=False), keys)
    return judged.where(F.col("is_alert")).select("poll_time", *detector.ALERT_COLUMNS)


def alert_replay_as_arrived(
    spark: SparkSession,
    data_dir: str,
    first_poll: str | datetime = REPLAY_FIRST_POLL,
    last_poll: str | datetime = REPLAY_LAST_POLL,
    n: int = DETECTOR_WINDOW,
    a: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Replay every 15-minute alert poll from ``first_poll`` to ``last_poll``, seeing at each
    only the rows that had arrived by then. The defaults span the archived period, whether or
    not the tables' rows do: a late row can change a verdict after the last event."""
    feed = inputs.feed(spark, data_dir)
    messages = inputs.messages(spark, data_dir)
    return replay_alerts(feed, messages, parse_as_of(first_poll), parse_as_of(last_poll), n, a)
