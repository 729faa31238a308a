"""Approximate distinct peers against the exact counts: same rows, every value within 5%."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedpulse.operators import mart as mart_ops
from feedpulse.operators import messages as message_ops
from feedpulse.plans import inputs


def test_peer_estimates_are_close_and_rows_exact(spark, data_root):
    messages = inputs.messages(spark, f"{data_root}/sf0.1")
    exact = (
        message_ops.messages_sent_by_user(messages)
        .select("user_id", "event_date", F.lit("sent").alias("role"), F.col("users_sent").alias("exact"))
        .unionByName(
            message_ops.messages_received_by_user(messages).select(
                "user_id", "event_date", F.lit("received").alias("role"),
                F.col("users_received").alias("exact"),
            )
        )
    )
    approx = message_ops.approx_distinct_peers(messages)
    joined = exact.join(approx, ["user_id", "event_date", "role"], "full")
    assert joined.where(F.col("exact").isNull() | F.col("peers").isNull()).count() == 0
    off = joined.where(F.abs(F.col("peers") - F.col("exact")) > 0.05 * F.col("exact"))
    assert off.count() == 0
    assert joined.agg(F.max("exact")).first()[0] > 100


def test_peer_estimate_for_a_very_popular_receiver(spark):
    # One receiver gets a message from each of 200,000 distinct senders on one day, beyond the
    # sketch's exact range.
    messages = spark.range(200_000).select(
        F.lit("2025-11-03 12:00:00").cast("timestamp").alias("time"),
        (F.col("id") * 7919 + 1000).alias("user_id"),
        F.lit(1).cast("long").alias("receiver_id"),
        F.lit("2025-11-03 12:00:01").cast("timestamp").alias("received_at"),
    )
    row = (
        message_ops.approx_distinct_peers(messages)
        .where((F.col("user_id") == 1) & (F.col("role") == "received"))
        .first()
    )
    assert abs(row.peers - 200_000) <= 0.05 * 200_000


def test_mart_with_estimated_peers(spark, data_root):
    feed = inputs.feed(spark, f"{data_root}/odd")
    messages = inputs.messages(spark, f"{data_root}/odd")
    keys = ["event_date", "dimension", "dimension_value"]
    exact = mart_ops.build_daily_mart(feed, messages)
    approx = mart_ops.build_daily_mart(feed, messages, approximate_peers=True)
    joined = exact.alias("e").join(approx.alias("a"), keys, "full")
    assert joined.where(F.col("e.views").isNull() | F.col("a.views").isNull()).count() == 0
    for m in ("views", "likes", "messages_received", "messages_sent"):
        assert joined.where(F.col(f"e.{m}") != F.col(f"a.{m}")).count() == 0
    for m in ("users_received", "users_sent"):
        off = joined.where(F.abs(F.col(f"a.{m}") - F.col(f"e.{m}")) > 0.05 * F.col(f"e.{m}"))
        assert off.count() == 0
