"""Feed metrics by user segment, to explain alerts.

Only the buckets of the alerts are aggregated. Users are counted in two steps, so a busy bucket is
spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.defaults import BUCKET_MINUTES, UNKNOWN
from feedpulse.functions.time import bucket_start
from feedpulse.operators.buckets import feed_user_bucket_counts, fold_feed_user_buckets, metrics_to_long
from feedpulse.operators.feed import ATTRIBUTES

SEGMENT = ("dimension", "dimension_value")
FEED_METRICS = ("users_feed", "views", "likes", "ctr")


def feed_by_segment(feed: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """(dimension, dimension_value, metric, ts, value) for every value of os, gender and age that
    a bucket's feed rows have; a NULL attribute is labelled ``unknown``."""
    counts = ["rows", "views", "likes"]
    per_user = feed_user_bucket_counts(feed, ATTRIBUTES, minutes)
    labels = [F.coalesce(F.col(a).cast("string"), F.lit(UNKNOWN)).alias(a) for a in ATTRIBUTES]
    by_value = (
        per_user.select("ts", "user_id", *counts, *labels)
        .unpivot(["ts", "user_id", *counts], list(ATTRIBUTES), *SEGMENT)
        .groupBy("ts", *SEGMENT, "user_id")
        .agg(*[F.sum(c).alias(c) for c in counts])
    )
    return metrics_to_long(fold_feed_user_buckets(by_value, SEGMENT), SEGMENT, FEED_METRICS)


def explain_alerts(feed: DataFrame, alerts: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """For each alert (``metric``, ``ts``, ``previous_ts``) on a feed metric, the metric in every
    segment that has feed rows in either bucket. Without rows in one of them a count is 0 there
    and the CTR is NULL."""
    # At most two rows for each bucket of the history, however much data a bucket holds.
    wanted = alerts.select(F.explode(F.array("ts", "previous_ts")).alias("bucket")).distinct()
    in_alerts = feed.join(F.broadcast(wanted), bucket_start("time", minutes) == F.col("bucket"), "left_semi")
    values = feed_by_segment(in_alerts, minutes).withColumnRenamed("ts", "bucket")
    sides = alerts.select("metric", "ts", F.explode(F.array("ts", "previous_ts")).alias("bucket"))
    is_now = F.col("bucket") == F.col("ts")
    absent = F.when(F.col("metric") != "ctr", F.lit(0.0))
    return (
        sides.join(values, ["metric", "bucket"])
        .groupBy("metric", "ts", *SEGMENT)
        .agg(
            F.coalesce(F.max(F.when(is_now, F.col("value"))), absent).alias("value"),
            F.coalesce(F.max(F.when(~is_now, F.col("value"))), absent).alias("previous_value"),
        )
    )
