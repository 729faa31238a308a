"""Jobs on single events: the clean event log, feed visits and arrival times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.defaults import ARRIVAL_WAITS, SESSION_PAUSE_MINUTES
from feedpulse.operators import events as event_ops
from feedpulse.plans import inputs
from feedpulse.session import work_dir
from feedpulse.sources.results import read_event_log, write_event_log


def clean_event_log(
    spark: SparkSession, data_dir: str, log_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Write both event tables as one log in which every event counts once, and events received
    before they happened as a quarantine table. Both are replaced by day. Returns the log."""
    events = event_ops.clean_events(inputs.feed(spark, data_dir), inputs.messages(spark, data_dir))
    log = log_path or work_dir(spark, "event-log")
    write_event_log(events, event_ops.is_possible(), log, quarantine_path or f"{log.rstrip('/')}-quarantine")
    return read_event_log(spark, log)


def feed_sessions(spark: SparkSession, data_dir: str, pause_minutes: int = SESSION_PAUSE_MINUTES) -> DataFrame:
    """Each user's visits to the feed, parted by pauses longer than ``pause_minutes``."""
    return event_ops.feed_sessions(inputs.feed(spark, data_dir), pause_minutes)


def arrival_completeness(spark: SparkSession, data_dir: str, waits: tuple[int, ...] = ARRIVAL_WAITS) -> DataFrame:
    """Share of each day's events that had arrived some minutes after their quarter hour."""
    return event_ops.arrival_completeness(inputs.feed(spark, data_dir), inputs.messages(spark, data_dir), waits)
