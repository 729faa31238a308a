"""Morning report jobs: daily series, KPI cards, chart data, mart checks and card publishing.

A report run reads only its week: the feed scan is filtered on raw timestamps from midnight
of ``D-7`` to midnight of ``D``, and the mart store is pruned to the week's date partitions.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedpulse.defaults import FEED_REPORT_AS_OF, MESSENGER_REPORT_AS_OF, REPORT_DAYS
from feedpulse.functions.time import day_start, in_time_range, parse_as_of, report_week
from feedpulse.operators import feed as feed_ops
from feedpulse.operators import messages as message_ops
from feedpulse.operators import reports
from feedpulse.plans import inputs
from feedpulse.plans.mart_jobs import mart_rows, mart_upsert
from feedpulse.session import work_dir
from feedpulse.sources.mart_store import read_mart
from feedpulse.sources.results import publish_report_cards as publish_cards
from feedpulse.sources.results import read_report_cards


def daily_feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, likes, CTR and DAU per UTC day."""
    return feed_ops.daily_feed_kpis(inputs.feed(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed users per UTC day."""
    return feed_ops.daily_active_users(inputs.feed(spark, data_dir))


def _week(as_of: str | datetime) -> tuple:
    first, last = report_week(parse_as_of(as_of), REPORT_DAYS)
    return first, last


def _week_kpis(spark: SparkSession, data_dir: str, first, last) -> DataFrame:
    feed = inputs.feed(spark, data_dir).where(
        in_time_range("time", day_start(first), day_start(last + timedelta(days=1)))
    )
    return feed_ops.daily_feed_kpis(feed)


def feed_kpi_card(
    spark: SparkSession, data_dir: str, as_of: str | datetime = FEED_REPORT_AS_OF
) -> DataFrame:
    """The feed card: DAU, views, likes and CTR percent of the latest day of the week."""
    first, last = _week(as_of)
    return reports.feed_kpi_card(_week_kpis(spark, data_dir, first, last), first, last)


def daily_messenger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message sums per day over all stored mart rows, with SRR."""
    return reports.daily_messenger_totals(inputs.stored_mart(spark, data_dir))


def daily_messenger_totals_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message sums per day over the stored mart's ``os`` rows only, with SRR."""
    return reports.daily_messenger_totals(inputs.stored_mart(spark, data_dir), dimension="os")


def _messenger_card(spark: SparkSession, data_dir: str, mart: DataFrame, as_of) -> DataFrame:
    first, last = _week(as_of)
    dau = feed_ops.daily_active_users(
        inputs.feed(spark, data_dir).where(
            in_time_range("time", day_start(first), day_start(last + timedelta(days=1)))
        )
    )
    return reports.messenger_kpi_card(mart, dau, first, last)


def messenger_kpi_card(
    spark: SparkSession, data_dir: str, as_of: str | datetime = MESSENGER_REPORT_AS_OF
) -> DataFrame:
    """The messenger card from the stored mart for the latest stored day of the week."""
    return _messenger_card(spark, data_dir, inputs.stored_mart(spark, data_dir), as_of)


def messenger_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messenger card's figures for every event day, from freshly built mart rows."""
    dau = feed_ops.daily_active_users(inputs.feed(spark, data_dir))
    return reports.messenger_kpi_history(mart_rows(spark, data_dir), dau)


def mart_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored day: rows, repeated rows, and whether the dimensions agree on totals."""
    return reports.mart_consistency_check(inputs.stored_mart(spark, data_dir))


def _rebuild_week(spark: SparkSession, data_dir: str, mart_path: str, as_of: str | datetime) -> None:
    """Rebuild the report week's days, all that a report shows, into the mart store."""
    first, last = _week(as_of)
    mart_upsert(spark, data_dir, mart_path, day_start(first), day_start(last + timedelta(days=1)))


def messenger_kpi_card_rebuilt(
    spark: SparkSession,
    data_dir: str,
    mart_path: str,
    as_of: str | datetime = FEED_REPORT_AS_OF,
) -> DataFrame:
    """Rebuild the week's event days into the mart store at ``mart_path``, then show the messenger
    card from the store, as the morning run after the mart load does."""
    _rebuild_week(spark, data_dir, mart_path, as_of)
    return _messenger_card(spark, data_dir, read_mart(spark, mart_path), as_of)


def _series(spark: SparkSession, data_dir: str, mart_path: str, as_of, rebuild: bool) -> DataFrame:
    if rebuild:
        _rebuild_week(spark, data_dir, mart_path, as_of)
    first, last = _week(as_of)
    totals = reports.daily_messenger_totals(
        read_mart(spark, mart_path).where(reports.in_week("event_date", first, last))
    )
    return reports.report_series(_week_kpis(spark, data_dir, first, last), totals, first, last)


def report_series(
    spark: SparkSession,
    data_dir: str,
    mart_path: str,
    as_of: str | datetime = FEED_REPORT_AS_OF,
    rebuild: bool = True,
) -> DataFrame:
    """The week's feed and messenger series in long form, the data behind the charts. With
    ``rebuild`` the event days are first rebuilt into the mart store."""
    return _series(spark, data_dir, mart_path, as_of, rebuild)


def series_extent(
    spark: SparkSession,
    data_dir: str,
    mart_path: str,
    as_of: str | datetime = FEED_REPORT_AS_OF,
    rebuild: bool = True,
) -> DataFrame:
    """Padded value ranges of the week's DAU, CTR and SRR series."""
    return reports.series_extent(_series(spark, data_dir, mart_path, as_of, rebuild))


def report_cards(
    spark: SparkSession,
    data_dir: str,
    mart_path: str,
    as_of: str | datetime = FEED_REPORT_AS_OF,
) -> DataFrame:
    """Both morning cards as (card, report_date, metric, value), after rebuilding the mart."""
    messenger = messenger_kpi_card_rebuilt(spark, data_dir, mart_path, as_of)
    return reports.report_cards_long(feed_kpi_card(spark, data_dir, as_of), messenger)


def publish_report_cards(
    spark: SparkSession,
    data_dir: str,
    mart_path: str,
    results_path: str | None = None,
    as_of: str | datetime = FEED_REPORT_AS_OF,
) -> DataFrame:
    """Publish both cards into the report results table, keyed by card and report date; a
    rerun replaces that key's rows. Returns the results table."""
    path = results_path or work_dir(spark, "report_cards")
    publish_cards(report_cards(spark, data_dir, mart_path, as_of), path)
    return read_report_cards(spark, path)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first active day come back on each later day."""
    return feed_ops.user_retention(inputs.feed(spark, data_dir))


def segment_kpis_by_period(
    spark: SparkSession, data_dir: str, as_of: str | datetime = FEED_REPORT_AS_OF
) -> DataFrame:
    """Feed figures of yesterday and of the past week, in total and per os, gender and age."""
    first, last = _week(as_of)
    week = in_time_range("time", day_start(first), day_start(last + timedelta(days=1)))
    return feed_ops.segment_kpis(inputs.feed(spark, data_dir).where(week), last)


def messenger_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's feed users who really sent or received messages."""
    return message_ops.messenger_reach(inputs.feed(spark, data_dir), inputs.messages(spark, data_dir))


def weekly_audience_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly feed users of each date, with those gained, kept and lost against the week before."""
    return feed_ops.weekly_audience_change(inputs.feed(spark, data_dir))
