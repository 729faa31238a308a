"""15-minute alert metrics.

A bucket is ``[ts, ts + 15 minutes)``. The five metrics are feed users (exact distinct),
views, likes, CTR and messages. A bucket appears only when it has both feed rows and messages:
a bucket missing on either side is absent, not zero, so the detector's row windows skip it.

Each side is aggregated on its own before the join; the join then pairs one row per bucket on
each side, so its size is bounded by the number of buckets in the time range, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.defaults import ALERT_METRICS, BUCKET_MINUTES
from feedpulse.functions.ratios import click_through_rate
from feedpulse.functions.time import bucket_label, bucket_start
from feedpulse.operators.feed import is_like, is_view

BUCKET_COLUMNS = ("ts", "date", "hm", "users_feed", "views", "likes", "ctr", "messages")


def messages_per_bucket(messages: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Messages sent per bucket, whatever the receiver."""
    return (
        messages.select(bucket_start("time", minutes).alias("ts"))
        .groupBy("ts")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def feed_user_bucket_counts(
    feed: DataFrame, keys: tuple[str, ...] = (), minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Views and likes per (bucket, keys..., user_id), the first of the two aggregation steps
    of :func:`feed_per_bucket`. Partials of this shape from different inputs merge by summing."""
    return (
        feed.select(bucket_start("time", minutes).alias("ts"), *keys, "user_id", "action")
        .groupBy("ts", *keys, "user_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_view()).alias("views"),
            F.count_if(is_like()).alias("likes"),
        )
    )


def fold_feed_user_buckets(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Second step: per (bucket, keys...) distinct users and the views and likes of logged-in
    rows, with CTR, date and ``HH:mm`` label. Input is one row per (bucket, keys, user)."""
    logged_in = F.col("user_id").isNotNull()
    return (
        counts.groupBy("ts", *keys)
        .agg(
            F.count("user_id").alias("users_feed"),
            F.coalesce(F.sum(F.when(logged_in, F.col("views"))), F.lit(0)).alias("views"),
            F.coalesce(F.sum(F.when(logged_in, F.col("likes"))), F.lit(0)).alias("likes"),
        )
        .select(
            *keys,
            "ts",
            F.to_date("ts").alias("date"),
            bucket_label("ts").alias("hm"),
            "users_feed",
            F.col("views").cast("long").alias("views"),
            F.col("likes").cast("long").alias("likes"),
            click_through_rate("likes", "views").alias("ctr"),
        )
    )


def feed_per_bucket(
    feed: DataFrame, keys: tuple[str, ...] = (), minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Feed metrics per bucket (and per ``keys``, such as ``os``): distinct logged-in users,
    views and likes of logged-in users, CTR.

    Distinct users are counted in two steps (per bucket and user, then per bucket), so a
    bucket's users are spread over the cluster instead of collected in one task.
    """
    return fold_feed_user_buckets(feed_user_bucket_counts(feed, keys, minutes), keys)


def join_bucket_sides(feed_side: DataFrame, message_side: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of per-bucket feed metrics and message counts on ``ts``."""
    return feed_side.join(message_side, "ts", "inner").select(*keys, *BUCKET_COLUMNS)


def bucket_metrics(
    feed: DataFrame,
    messages: DataFrame,
    keys: tuple[str, ...] = (),
    minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """The five alert metrics per bucket that has both feed rows and messages.

    With ``keys=('os',)`` the feed metrics are split by operating system as stored (NULL is
    its own group) and every os row carries the bucket's total messages, since messages have
    no os.
    """
    return join_bucket_sides(
        feed_per_bucket(feed, keys, minutes), messages_per_bucket(messages, minutes), keys
    )


def metrics_to_long(
    buckets: DataFrame, keys: tuple[str, ...] = (), metrics: tuple[str, ...] = ALERT_METRICS
) -> DataFrame:
    """One series per metric: (keys..., metric, ts, value) with every value as a double.
    A NULL CTR stays a row with a NULL value."""
    return buckets.select(
        *keys, "ts", *[F.col(m).cast("double").alias(m) for m in metrics]
    ).unpivot([*keys, "ts"], list(metrics), "metric", "value").select(*keys, "metric", "ts", "value")


def bucket_gaps(
    feed: DataFrame, messages: DataFrame, minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Buckets that have rows on one side only, which the alert metrics leave out: one row per
    such bucket with ``missing`` = ``messages`` or ``feed`` and the other side's row count.

    An outage of one side makes its buckets vanish from the alert series instead of alerting;
    this table shows them.
    """
    feed_side = feed.select(bucket_start("time", minutes).alias("ts")).groupBy("ts").agg(
        F.count(F.lit(1)).alias("feed_rows")
    )
    joined = feed_side.join(messages_per_bucket(messages, minutes), "ts", "full")
    return joined.where(F.col("feed_rows").isNull() | F.col("messages").isNull()).select(
        "ts",
        F.to_date("ts").alias("date"),
        bucket_label("ts").alias("hm"),
        F.when(F.col("messages").isNull(), F.lit("messages")).otherwise(F.lit("feed")).alias("missing"),
        F.coalesce(F.col("feed_rows"), F.col("messages")).alias("rows_present"),
    )
