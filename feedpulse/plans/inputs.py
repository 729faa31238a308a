"""Where jobs find their inputs: a folder holding one Parquet table per name.

Days, buckets and run times are UTC; reading an input pins the session time zone to UTC so
that a session configured for another zone cannot shift day boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.session import use_utc
from feedpulse.sources.tables import (
    read_feed_actions,
    read_message_actions,
    read_stored_mart,
    table_path,
)

FEED_TABLE = "feed_actions"
MESSAGE_TABLE = "message_actions"
MART_TABLE = "summarized_metrics"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_feed_actions(spark, table_path(data_dir, FEED_TABLE))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_message_actions(spark, table_path(data_dir, MESSAGE_TABLE))


def stored_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart as a plain Parquet table in the folder (not a partitioned mart store)."""
    use_utc(spark)
    return read_stored_mart(spark, table_path(data_dir, MART_TABLE))
