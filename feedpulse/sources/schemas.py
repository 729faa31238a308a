"""Declared schemas of the input event tables and the stored mart."""

from __future__ import annotations

from pyspark.sql import types as T

# One row per feed action, as the collector stored it.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# One row per message sent: a timestamped sender -> receiver edge.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# The daily mart: one row per day, dimension and attribute value.
MART_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("messages_received", T.LongType()),
        T.StructField("messages_sent", T.LongType()),
        T.StructField("users_received", T.LongType()),
        T.StructField("users_sent", T.LongType()),
    ]
)

MART_COLUMNS = tuple(MART_SCHEMA.fieldNames())

# The 15-minute alert metrics of one bucket.
BUCKET_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("hm", T.StringType()),
        T.StructField("users_feed", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
        T.StructField("messages", T.LongType()),
    ]
)

# The published alerts table.
ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("up", T.DoubleType()),
        T.StructField("change", T.DoubleType()),
        T.StructField("message", T.StringType()),
    ]
)

# The published report cards table, one figure per row.
REPORT_CARDS_SCHEMA = T.StructType(
    [
        T.StructField("card", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# One row per distinct event of both tables.
EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("deliveries", T.LongType()),
    ]
)
