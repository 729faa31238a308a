"""Small hand-built event tables for tests."""

from __future__ import annotations

from datetime import datetime

from feedpulse.sources.schemas import FEED_SCHEMA, MART_SCHEMA, MESSAGE_SCHEMA


def feed_df(spark, rows):
    """rows: (time, user_id, action, os, gender, age[, received_at])."""
    full = [r if len(r) == 7 else (*r, r[0]) for r in rows]
    return spark.createDataFrame(full, FEED_SCHEMA)


def message_df(spark, rows):
    """rows: (time, user_id, receiver_id[, received_at])."""
    full = [r if len(r) == 4 else (*r, r[0]) for r in rows]
    return spark.createDataFrame(full, MESSAGE_SCHEMA)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_tables(spark, folder, feed=(), messages=(), mart=()):
    """A folder of tables, as the jobs read them, from hand-built rows."""
    feed_df(spark, feed).write.parquet(f"{folder}/feed_actions.parquet")
    message_df(spark, messages).write.parquet(f"{folder}/message_actions.parquet")
    spark.createDataFrame(list(mart), MART_SCHEMA).write.parquet(f"{folder}/summarized_metrics.parquet")
    return folder
