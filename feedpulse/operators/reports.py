"""Morning report figures: daily series, KPI cards, chart data and mart checks.

Cards pick their day by date, never by row position: the latest date of the report week that
has data. A report that runs before the mart has yesterday's rows therefore shows the day
before, with its date on the card.

Messenger totals are read from the mart. Summed over all its rows they count every message
three times (once per dimension), which is how the morning report has always shown them;
``dimension='os'`` counts once. ``users_sent`` and ``users_received`` are sums of per-user
distinct peers, so they count (user, peer) pairs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.defaults import MART_MEASURES
from feedpulse.functions.ratios import percent_of, sender_receiver_ratio

MESSENGER_TOTALS = ("messages_received", "messages_sent", "users_received", "users_sent")


def _date_lit(day: date):
    return F.lit(day.isoformat()).cast("date")


def in_week(col: str, first: date, last: date):
    """``first <= col <= last`` on a date column."""
    return F.col(col).between(_date_lit(first), _date_lit(last))


def daily_messenger_totals(mart: DataFrame, dimension: str | None = None) -> DataFrame:
    """Per event_date the four message sums over the mart's rows (of one dimension, or all of
    them) and SRR = users_sent / users_received."""
    if dimension is not None:
        mart = mart.where(F.col("dimension") == F.lit(dimension))
    return (
        mart.groupBy("event_date")
        .agg(*[F.sum(m).cast("long").alias(m) for m in MESSENGER_TOTALS])
        .withColumn("srr", sender_receiver_ratio("users_sent", "users_received"))
    )


def latest_day(df: DataFrame, date_col: str) -> DataFrame:
    """The row of the latest date (input is a per-date series of a bounded window)."""
    return df.orderBy(F.col(date_col).desc()).limit(1)


def feed_kpi_card(daily_kpis: DataFrame, first: date, last: date) -> DataFrame:
    """One row for the latest date in ``[first, last]``: DAU, views, likes and CTR percent
    (from the integer counts, two places, halves away from zero)."""
    week = daily_kpis.where(in_week("date", first, last))
    return latest_day(week, "date").select(
        F.col("date").alias("report_date"),
        "dau",
        "views",
        "likes",
        percent_of("likes", "views").alias("ctr_pct"),
    )


def _messenger_figures(totals: DataFrame, dau: DataFrame, date_col: str) -> DataFrame:
    joined = totals.join(dau.withColumnRenamed("date", date_col), date_col, "left")
    return joined.select(
        date_col,
        "dau",
        *MESSENGER_TOTALS,
        percent_of("users_sent", "dau").alias("users_sent_pct"),
        percent_of("users_received", "dau").alias("users_received_pct"),
        percent_of("users_sent", "users_received").alias("srr_pct"),
    )


def messenger_kpi_card(mart: DataFrame, dau: DataFrame, first: date, last: date) -> DataFrame:
    """One row for the latest mart date in ``[first, last]``: the shares of DAU that sent and
    received messages and SRR, in percent. ``dau`` is a (date, dau) series from the feed;
    DAU is NULL when the feed has no rows that day."""
    totals = daily_messenger_totals(mart.where(in_week("event_date", first, last)))
    latest = latest_day(totals, "event_date")
    return _messenger_figures(latest, dau, "event_date").select(
        F.col("event_date").alias("report_date"),
        "dau",
        "users_sent",
        "users_received",
        "users_sent_pct",
        "users_received_pct",
        "srr_pct",
    )


def messenger_kpi_history(mart: DataFrame, dau: DataFrame) -> DataFrame:
    """The messenger card's figures for every date of the mart."""
    return _messenger_figures(daily_messenger_totals(mart), dau, "event_date").select(
        "event_date",
        "dau",
        "messages_sent",
        "messages_received",
        "users_sent",
        "users_received",
        "users_sent_pct",
        "users_received_pct",
        "srr_pct",
    )


# Chart panels of the morning report and the series each one draws, in report order.
FEED_PANELS = (("dau", "dau"), ("feed", "views"), ("feed", "likes"), ("ctr", "ctr"))
MESSENGER_PANELS = (
    ("messages", "messages_sent"),
    ("messages", "messages_received"),
    ("srr", "srr"),
    ("messenger_users", "users_sent"),
    ("messenger_users", "users_received"),
)


def _panels(series: DataFrame, date_col: str, panels) -> DataFrame:
    stacked = series.select(
        F.col(date_col).alias("date"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(panel).alias("panel"),
                        F.lit(metric).alias("metric"),
                        F.col(metric).cast("double").alias("value"),
                    )
                    for panel, metric in panels
                ]
            )
        ).alias("p"),
    )
    return stacked.select("p.panel", "p.metric", "date", "p.value")


def report_series(
    daily_kpis: DataFrame, messenger_totals: DataFrame, first: date, last: date
) -> DataFrame:
    """The data behind the report's charts in long form: (panel, metric, date, value) for
    every date of the week present in each source."""
    feed = _panels(daily_kpis.where(in_week("date", first, last)), "date", FEED_PANELS)
    messenger = _panels(
        messenger_totals.where(in_week("event_date", first, last)), "event_date", MESSENGER_PANELS
    )
    return feed.unionByName(messenger)


# Padding of each chart's value range: (factor on the minimum, factor on the maximum).
EXTENT_PADDING = {"dau": (0.95, 1.01), "ctr": (0.95, 1.05), "srr": (0.9, 1.1)}


def series_extent(series: DataFrame) -> DataFrame:
    """Padded value range of the DAU, CTR and SRR series, kept as data."""
    low = F.lit(None).cast("double")
    high = F.lit(None).cast("double")
    for metric, (lo, hi) in EXTENT_PADDING.items():
        low = F.when(F.col("metric") == metric, F.col("lo") * F.lit(lo)).otherwise(low)
        high = F.when(F.col("metric") == metric, F.col("hi") * F.lit(hi)).otherwise(high)
    return (
        series.where(F.col("metric").isin(*EXTENT_PADDING) & F.col("value").isNotNull())
        .groupBy("metric")
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
        .select("metric", low.alias("low"), high.alias("high"))
    )


def report_cards_long(feed_card: DataFrame, messenger_card: DataFrame) -> DataFrame:
    """Both cards as (card, report_date, metric, value) rows for the results table."""
    feed = feed_card.select(
        F.lit("feed").alias("card"),
        "report_date",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in ("dau", "views", "likes", "ctr_pct")
                ]
            )
        ).alias("f"),
    )
    messenger = messenger_card.select(
        F.lit("messenger").alias("card"),
        "report_date",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in ("dau", "users_sent_pct", "users_received_pct", "srr_pct")
                ]
            )
        ).alias("f"),
    )
    return feed.unionByName(messenger).select("card", "report_date", "f.metric", "f.value")


def mart_consistency_check(mart: DataFrame) -> DataFrame:
    """Per stored date: row count, repeated rows (beyond the first of identical rows) and
    whether the three dimensions are present and agree on all six measure totals.

    Two aggregations: identical rows are counted first (the mart is small per day), then each
    date's figures come from conditional sums.
    """
    columns = mart.columns
    grouped = mart.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    sums = []
    present = []
    for dim in ("os", "gender", "age"):
        is_dim = F.col("dimension") == F.lit(dim)
        present.append(F.max(is_dim.cast("int")).alias(f"has_{dim}"))
        for m in MART_MEASURES:
            sums.append(
                F.coalesce(F.sum(F.when(is_dim, F.col(m) * F.col("copies"))), F.lit(0)).alias(
                    f"{dim}_{m}"
                )
            )
    per_day = grouped.groupBy("event_date").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.sum(F.col("copies") - 1).cast("long").alias("repeated_rows"),
        *present,
        *sums,
    )
    agree = (F.col("has_os") == 1) & (F.col("has_gender") == 1) & (F.col("has_age") == 1)
    for m in MART_MEASURES:
        agree = agree & (F.col(f"os_{m}") == F.col(f"gender_{m}")) & (
            F.col(f"os_{m}") == F.col(f"age_{m}")
        )
    return per_day.select("event_date", "rows", "repeated_rows", agree.alias("dimensions_agree"))

