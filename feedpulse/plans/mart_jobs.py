"""Mart jobs: user-day tables, the daily mart and its loads into the mart store.

Every function takes a session and the folder holding the event tables and returns a
DataFrame. Jobs that store the mart take the store's path (a Parquet table partitioned by
``event_date``); without one they write to a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.defaults import MART_LOAD_AS_OF, MART_REFRESH_AS_OF, MART_REFRESH_SINCE, PEER_SKETCH_LG_K
from feedpulse.functions.time import day_start, event_date, in_time_range, parse_as_of
from feedpulse.operators import feed as feed_ops
from feedpulse.operators import mart as mart_ops
from feedpulse.operators import messages as message_ops
from feedpulse.plans import inputs
from feedpulse.session import use_utc, work_dir
from feedpulse.sources.mart_store import (
    append_mart_rows,
    create_mart_table,
    overwrite_mart_days,
    quarantine_mart_rows,
    read_mart,
    replace_mart_days,
)


def _when(moment: str | datetime | None) -> datetime | None:
    return None if moment is None else parse_as_of(moment)


def scan_feed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed actions with the declared schema."""
    return inputs.feed(spark, data_dir)


def scan_message_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw message events with the declared schema."""
    return inputs.messages(spark, data_dir)


def scan_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored mart with its declared schema and column order."""
    return inputs.stored_mart(spark, data_dir)


def feed_activity_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and likes per user, UTC day and attribute combination."""
    return feed_ops.feed_activity_by_user(inputs.feed(spark, data_dir))


def messages_sent_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent and distinct recipients per sender and UTC day."""
    return message_ops.messages_sent_by_user(inputs.messages(spark, data_dir))


def messages_received_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages received and distinct senders per recipient and UTC day."""
    return message_ops.messages_received_by_user(inputs.messages(spark, data_dir))


def message_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent and received measures of each user-day on one row."""
    return message_ops.message_user_day(inputs.messages(spark, data_dir)).select(
        "user_id",
        "event_date",
        "messages_received",
        "messages_sent",
        "users_received",
        "users_sent",
    )


def approx_distinct_peers(
    spark: SparkSession, data_dir: str, lg_k: int = PEER_SKETCH_LG_K
) -> DataFrame:
    """Approximate distinct peers per user, day and role (sent / received)."""
    return message_ops.approx_distinct_peers(inputs.messages(spark, data_dir), lg_k)


def _wide(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    return mart_ops.user_day_activity(
        feed_ops.feed_activity_by_user(inputs.feed(spark, data_dir)),
        message_ops.message_user_day(inputs.messages(spark, data_dir)),
        how,
    )


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide user-day table with full matching of feed and message user-days."""
    return _wide(spark, data_dir, "full")


def user_day_activity_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide user-day table restricted to feed user-days, sends kept only for users who
    also received that day."""
    return _wide(spark, data_dir, "left")


def user_day_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide user-day table unpivoted into (dimension, dimension_value) rows."""
    return mart_ops.user_day_long(_wide(spark, data_dir, "full"))


def mart_rows(
    spark: SparkSession,
    data_dir: str,
    how: str = "full",
    start: str | datetime | None = None,
    end: str | datetime | None = None,
    approximate_peers: bool = False,
) -> DataFrame:
    """Mart rows for the days with events in ``[start, end)`` (all days when unset)."""
    return mart_ops.build_daily_mart(
        inputs.feed(spark, data_dir),
        inputs.messages(spark, data_dir),
        how=how,
        start=_when(start),
        end=_when(end),
        approximate_peers=approximate_peers,
    )


def _whole_days(start: str | datetime | None, end: str | datetime | None) -> tuple[datetime | None, datetime | None]:
    """The bounds of a range that replaces stored days, which must be midnights: a part of a
    day would replace all of it."""
    bounds = _when(start), _when(end)
    for moment in bounds:
        if moment is not None and moment != day_start(moment.date()):
            raise ValueError(f"the mart is stored by whole days, but {moment} is not midnight")
    return bounds


def _build_and_store(
    spark: SparkSession,
    data_dir: str,
    how: str,
    mart_path: str | None,
    start: str | datetime | None,
    end: str | datetime | None,
) -> DataFrame:
    lo, hi = _whole_days(start, end)
    path = mart_path or work_dir(spark, "mart")
    first = lo.date() if lo else date.min
    last = (hi - timedelta(days=1)).date() if hi else date.max
    replace_mart_days(spark, mart_rows(spark, data_dir, how, lo, hi), path, first, last)
    stored = read_mart(spark, path)
    return stored.where(F.col("event_date").between(*[F.lit(d.isoformat()).cast("date") for d in (first, last)]))


def daily_mart(
    spark: SparkSession,
    data_dir: str,
    mart_path: str | None = None,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
) -> DataFrame:
    """Build the mart for every day with events in ``[start, end)`` and store it, replacing
    each rebuilt day's partition (a rerun changes nothing). Returns the stored days."""
    return _build_and_store(spark, data_dir, "full", mart_path, start, end)


def daily_mart_left(
    spark: SparkSession,
    data_dir: str,
    mart_path: str | None = None,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
) -> DataFrame:
    """The mart from feed user-days only, sends counted only for users who also received."""
    return _build_and_store(spark, data_dir, "left", mart_path, start, end)


def daily_mart_approx_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart with HLL sketch estimates of the per-user distinct peer counts."""
    return mart_rows(spark, data_dir, approximate_peers=True)


def mart_upsert(
    spark: SparkSession,
    data_dir: str,
    mart_path: str,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
) -> DataFrame:
    """Rebuild every day with events in ``[start, end)`` (all days when unset) into the mart
    store at ``mart_path``: those days' partitions are replaced whole, all other stored days
    stay exactly as they were. Returns the whole store after the job."""
    lo, hi = _whole_days(start, end)
    create_mart_table(spark, mart_path)
    overwrite_mart_days(spark, mart_rows(spark, data_dir, start=lo, end=hi), mart_path)
    return read_mart(spark, mart_path)


def mart_daily_load(
    spark: SparkSession, data_dir: str, mart_path: str, as_of: str | datetime = MART_LOAD_AS_OF
) -> DataFrame:
    """The nightly load: make the store hold exactly yesterday's rebuilt rows for yesterday,
    none if there were no events, and leave every other day alone. Returns the whole store."""
    today = day_start(parse_as_of(as_of).date())
    _build_and_store(spark, data_dir, "full", mart_path, today - timedelta(days=1), today)
    return read_mart(spark, mart_path)


def mart_rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the stored mart: how far each stored day's totals lie from a fresh rebuild. Events
    before the first stored day or after the last are not read."""
    mart = inputs.stored_mart(spark, data_dir)
    first, last = mart.agg(F.min("event_date"), F.max("event_date")).first()
    span = (day_start(first), day_start(last + timedelta(days=1))) if first else (None, None)
    return mart_ops.rebuild_diff(mart, mart_rows(spark, data_dir, start=span[0], end=span[1]))


def mart_late_refresh(
    spark: SparkSession,
    data_dir: str,
    mart_path: str,
    since: str | datetime = MART_REFRESH_SINCE,
    as_of: str | datetime = MART_REFRESH_AS_OF,
) -> DataFrame:
    """Rebuild the days before ``as_of`` that got events since the last run, ``since``, from all that
    had arrived by ``as_of``. Their partitions are replaced, no others are. Returns the whole store."""
    since, as_of = parse_as_of(since), parse_as_of(as_of)
    feed, messages = inputs.feed(spark, data_dir), inputs.messages(spark, data_dir)
    today, arrived = day_start(as_of.date()), in_time_range("received_at", since, as_of)
    late = (table.where(arrived & in_time_range("time", None, today)).select(event_date("time").alias("day")) for table in (feed, messages))
    days = sorted(row["day"] for row in reduce(DataFrame.union, late).distinct().collect())  # no more than the calendar has
    create_mart_table(spark, mart_path)
    if days:
        concerned = event_date("time").isin(days) & in_time_range("received_at", None, as_of)
        rows = mart_ops.build_daily_mart(
            feed.where(concerned), messages.where(concerned), start=day_start(days[0]), end=day_start(days[-1] + timedelta(days=1))
        )
        overwrite_mart_days(spark, rows, mart_path)
    return read_mart(spark, mart_path)


def mart_append_load(spark: SparkSession, data_dir: str, mart_path: str) -> DataFrame:
    """Append the rebuilt days to the mart store without replacing anything (the legacy
    loader's behaviour; a day loaded twice holds its rows twice). Returns the whole store."""
    create_mart_table(spark, mart_path)
    append_mart_rows(spark, mart_rows(spark, data_dir), mart_path)
    return read_mart(spark, mart_path)


def mart_repair(spark: SparkSession, mart_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Repair the mart store at ``mart_path`` in place: integer codes, no repeated rows. Rows that
    contradict each other move to the quarantine table, which is written first, so that a run
    that breaks off loses none. Returns the whole store."""
    use_utc(spark)
    sound, conflicting = mart_ops.repair_mart(read_mart(spark, mart_path))
    quarantine_mart_rows(spark, conflicting, quarantine_path or f"{mart_path.rstrip('/')}-quarantine")
    replace_mart_days(spark, sound, mart_path, date.min, date.max)
    return read_mart(spark, mart_path)
