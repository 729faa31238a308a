"""Message aggregates per user and day.

A message row is an edge sender -> receiver. For each user-day we count messages sent and
received, and the distinct peers on each side (``users_sent``: distinct recipients,
``users_received``: distinct senders). A NULL receiver (deleted account) counts as a message
sent but is never received. Notes to self count on both sides.

The combined user-day table scans messages once: every row becomes a ``sent`` edge for its
sender and a ``received`` edge for its receiver, and edges are aggregated in two steps, first
per (user, day, role, peer), then per (user, day). The first step shuffles on the peer too, so
an account that receives a large share of all messages is spread over many tasks; the second
is combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.defaults import PEER_SKETCH_LG_K
from feedpulse.functions.ratios import percent_of
from feedpulse.functions.time import event_date

SENT = "sent"
RECEIVED = "received"


def messages_sent_by_user(messages: DataFrame) -> DataFrame:
    """Per (sender, date): messages sent (NULL receivers included) and distinct recipients."""
    return (
        messages.select("user_id", event_date("time").alias("event_date"), "receiver_id")
        .groupBy("user_id", "event_date")
        .agg(
            F.count(F.lit(1)).alias("messages_sent"),
            F.count_distinct("receiver_id").alias("users_sent"),
        )
    )


def messages_received_by_user(messages: DataFrame) -> DataFrame:
    """Per (receiver, date): messages received and distinct senders. NULL receivers give
    nothing."""
    return (
        messages.where(F.col("receiver_id").isNotNull())
        .select(
            F.col("receiver_id").alias("user_id"),
            event_date("time").alias("event_date"),
            F.col("user_id").alias("sender_id"),
        )
        .groupBy("user_id", "event_date")
        .agg(
            F.count(F.lit(1)).alias("messages_received"),
            F.count_distinct("sender_id").alias("users_received"),
        )
    )


def message_edges(messages: DataFrame) -> DataFrame:
    """One ``sent`` edge per message for its sender and one ``received`` edge for its receiver:
    (user_id, event_date, role, peer). A NULL receiver gives a ``sent`` edge with a NULL peer
    and no ``received`` edge."""
    edge = F.explode(
        F.array(
            F.struct(
                F.lit(SENT).alias("role"),
                F.col("user_id").alias("user_id"),
                F.col("receiver_id").alias("peer"),
            ),
            F.struct(
                F.lit(RECEIVED).alias("role"),
                F.col("receiver_id").alias("user_id"),
                F.col("user_id").alias("peer"),
            ),
        )
    ).alias("edge")
    return (
        messages.select(event_date("time").alias("event_date"), edge)
        .select("edge.user_id", "event_date", "edge.role", "edge.peer")
        .where(F.col("user_id").isNotNull())
    )


def edge_counts(edges: DataFrame) -> DataFrame:
    """Messages per (user_id, event_date, role, peer). Sums of these partials merge exactly,
    which lets streaming jobs keep them per micro-batch."""
    return edges.groupBy("user_id", "event_date", "role", "peer").agg(
        F.count(F.lit(1)).alias("messages")
    )


def merge_edge_counts(partials: DataFrame) -> DataFrame:
    """Sum partial edge counts (for example one set per micro-batch) per edge key."""
    return partials.groupBy("user_id", "event_date", "role", "peer").agg(
        F.sum("messages").alias("messages")
    )


def fold_edge_counts(counts: DataFrame) -> DataFrame:
    """Fold edge counts (one row per user, day, role and peer) into one row per
    (user_id, event_date) with the four message measures."""
    sent = F.col("role") == F.lit(SENT)
    received = F.col("role") == F.lit(RECEIVED)
    return counts.groupBy("user_id", "event_date").agg(
        F.coalesce(F.sum(F.when(received, F.col("messages"))), F.lit(0)).alias("messages_received"),
        F.coalesce(F.sum(F.when(sent, F.col("messages"))), F.lit(0)).alias("messages_sent"),
        F.count(F.when(received, F.col("peer"))).alias("users_received"),
        F.count(F.when(sent, F.col("peer"))).alias("users_sent"),
    )


def message_user_day(messages: DataFrame) -> DataFrame:
    """Sent and received measures of each user-day on one row; a user who only sends or only
    receives gets zeros on the other side."""
    return fold_edge_counts(edge_counts(message_edges(messages)))


def _estimated_distinct(col, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def message_user_day_approx(messages: DataFrame, lg_k: int = PEER_SKETCH_LG_K) -> DataFrame:
    """As :func:`message_user_day`, with distinct peers estimated by HLL sketches.

    One shuffle on (user, day) carrying bounded-size sketches instead of one row per distinct
    peer, which bounds memory and shuffle volume for accounts with very many peers. The sketches
    (Apache DataSketches HLL) keep small peer sets as exact lists, so typical users get exact
    counts; message counts are always exact.
    """
    edges = message_edges(messages)
    sent = F.col("role") == F.lit(SENT)
    received = F.col("role") == F.lit(RECEIVED)
    return edges.groupBy("user_id", "event_date").agg(
        F.count_if(received).alias("messages_received"),
        F.count_if(sent).alias("messages_sent"),
        _estimated_distinct(F.when(received, F.col("peer")), lg_k).alias("users_received"),
        _estimated_distinct(F.when(sent, F.col("peer")), lg_k).alias("users_sent"),
    )


def approx_distinct_peers(messages: DataFrame, lg_k: int = PEER_SKETCH_LG_K) -> DataFrame:
    """Approximate distinct peers per (user_id, event_date, role): recipients for ``sent``,
    senders for ``received``. The set of rows is exact; ``peers`` is an HLL sketch estimate."""
    return (
        message_edges(messages)
        .groupBy("user_id", "event_date", "role")
        .agg(_estimated_distinct(F.col("peer"), lg_k).alias("peers"))
    )


def messenger_reach(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per UTC date, how many people were in the feed, sent messages and received some, and what
    share of the day's feed users did. Everyone counts once, however active: each table is first
    reduced to one row per person and day."""
    roles = ("dau", "sender", "receiver")
    mark = lambda rows, user, role: rows.select(
        event_date("time").alias("date"), F.col(user).alias("person"), *(F.lit(role == r).alias(r) for r in roles)
    )
    people = mark(feed, "user_id", "dau").unionByName(mark(messages, "user_id", "sender")).unionByName(mark(messages, "receiver_id", "receiver"))
    people = people.groupBy("date", "person").agg(*(F.max(r).alias(r) for r in roles))
    known = F.col("person").isNotNull()  # rows without a person only make their date appear
    count = lambda *of: F.count_if(reduce(Column.__and__, map(F.col, of), known))
    return people.groupBy("date").agg(
        count("dau").alias("dau"), count("sender").alias("senders"), count("receiver").alias("receivers"),
        count("dau", "sender").alias("dau_senders"), count("dau", "receiver").alias("dau_receivers"),
    ).select("*", percent_of("dau_senders", "dau").alias("sent_pct"), percent_of("dau_receivers", "dau").alias("received_pct"))
