"""The morning report's figures on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from builders import at, write_tables
from feedpulse.plans import report_jobs
from feedpulse.sources.mart_store import append_mart_rows


def _feed(time, user, action="view", os="iOS", gender=1, age=30):
    return (at(f"2025-11-{time}"), user, action, os, gender, age)


def _mart(day, dimension, value, received, sent, senders, receivers):
    return (date(2025, 11, day), dimension, value, 1, 0, received, sent, senders, receivers)


FEED = [
    _feed("02 23:59:59", 9),  # the last second before the week of the 10th
    _feed("03 00:00:00", 1), _feed("03 10:00:00", 1, "like"), _feed("03 11:00:00", 2, os="Android", gender=0, age=None),
    _feed("03 12:00:00", None), _feed("03 23:59:59", 2, "share"),
    *[_feed("05 10:00:00", 1)] * 800, _feed("05 10:00:00", 1, "like", os="Android"),
    _feed("10 00:00:00", 3),  # the report's own day
]
MART = [
    *[_mart(3, "os", "iOS", 2, 4, 2, 1)] * 2, _mart(3, "gender", "1", 2, 4, 2, 1), _mart(3, "age", "30", 2, 4, 2, 1),
    _mart(4, "os", "iOS", 0, 3, 0, 1), _mart(4, "gender", "1", 0, 3, 0, 1), _mart(4, "age", "30", 0, 3, 0, 1),
    _mart(6, "age", "30", 1, 1, 1, 1),
    _mart(10, "os", "iOS", 7, 7, 7, 7),
]


@pytest.fixture(scope="module")
def folder(spark):
    from feedpulse.session import work_dir

    return write_tables(spark, work_dir(spark, "reports"), FEED, mart=MART)


def _rows(df):
    """Rows as tuples, dates as days of the month."""
    plain = [tuple(v.day if isinstance(v, date) else v for v in row) for row in df.collect()]
    return sorted(plain, key=repr)


@pytest.mark.parametrize("day, card", [
    ("10", [(5, 1, 800, 1, 0.13)]),  # 0.125 % is rounded away from zero
    ("05", [(3, 2, 3, 1, 33.33)]),
    ("20", []),
])
def test_feed_card_shows_the_latest_day_of_its_week(spark, folder, day, card):
    assert _rows(report_jobs.feed_kpi_card(spark, folder, f"2025-11-{day} 08:00:00")) == card


@pytest.mark.parametrize("day, card", [
    ("04", [(3, 2, 4, 8, 200.0, 400.0, 50.0)]),
    ("05", [(4, None, 3, 0, None, None, None)]),  # no feed rows and nobody who received
    ("10", [(6, None, 1, 1, None, None, 100.0)]),
    ("03", []),
])
def test_messenger_card_shows_the_latest_stored_day(spark, folder, day, card):
    assert _rows(report_jobs.messenger_kpi_card(spark, folder, f"2025-11-{day} 08:00:00")) == card


def test_messenger_totals_count_every_row_or_one_dimension(spark, folder):
    assert _rows(report_jobs.daily_messenger_totals(spark, folder)) == [
        (10, 7, 7, 7, 7, 1.0), (3, 8, 16, 8, 4, 0.5), (4, 0, 9, 0, 3, None), (6, 1, 1, 1, 1, 1.0),
    ]
    assert _rows(report_jobs.daily_messenger_totals_os(spark, folder)) == [
        (10, 7, 7, 7, 7, 1.0), (3, 4, 8, 4, 2, 0.5), (4, 0, 3, 0, 1, None),
    ]


def test_consistency_needs_three_equal_dimensions(spark, folder):
    assert _rows(report_jobs.mart_consistency_check(spark, folder)) == [
        (10, 1, 0, False), (3, 4, 1, False), (4, 3, 0, True), (6, 1, 0, False),
    ]


def test_chart_series_and_their_ranges(spark, folder, scratch):
    append_mart_rows(spark, spark.read.parquet(f"{folder}/summarized_metrics.parquet"), f"{scratch}/mart")
    run = (spark, folder, f"{scratch}/mart", "2025-11-10 08:00:00", False)
    series = {}
    for panel, metric, day, value in _rows(report_jobs.report_series(*run)):
        series.setdefault((panel, metric), {})[day] = value
    assert series == {
        ("dau", "dau"): {3: 2.0, 5: 1.0},
        ("feed", "views"): {3: 3.0, 5: 800.0},
        ("feed", "likes"): {3: 1.0, 5: 1.0},
        ("ctr", "ctr"): {3: 1 / 3, 5: 1 / 800},
        ("messages", "messages_sent"): {3: 16.0, 4: 9.0, 6: 1.0},
        ("messages", "messages_received"): {3: 8.0, 4: 0.0, 6: 1.0},
        ("srr", "srr"): {3: 0.5, 4: None, 6: 1.0},
        ("messenger_users", "users_sent"): {3: 4.0, 4: 3.0, 6: 1.0},
        ("messenger_users", "users_received"): {3: 8.0, 4: 0.0, 6: 1.0},
    }
    ranges = {metric: (low, high) for metric, low, high in _rows(report_jobs.series_extent(*run))}
    assert ranges == {
        "dau": pytest.approx((0.95, 2.02)),
        "ctr": pytest.approx((0.95 / 800, 0.35)),
        "srr": pytest.approx((0.45, 1.1)),
    }


def test_messenger_history_has_days_without_feed(spark, scratch):
    messages = [(at("2025-11-03 10:00"), 1, 2), (at("2025-11-03 10:00"), 1, 3), (at("2025-11-04 10:00"), 5, 6)]
    write_tables(spark, scratch, [_feed("03 10:00:00", 1), _feed("03 10:00:00", 2)], messages)
    assert _rows(report_jobs.messenger_kpi_history(spark, scratch)) == [
        (3, 2, 6, 6, 6, 6, 300.0, 300.0, 100.0),
        (4, None, 3, 3, 3, 3, None, None, 100.0),
    ]


def test_segments_count_a_user_once_a_period(spark, folder):
    found = report_jobs.segment_kpis_by_period(spark, folder, "2025-11-06 08:00:00")
    found = {row[:3]: row[3:] for row in _rows(found)}
    assert found == {
        ("yesterday", "all", "all"): (1, 800, 1, 1 / 800),
        ("yesterday", "os", "iOS"): (1, 800, 0, 0.0),
        ("yesterday", "os", "Android"): (1, 0, 1, None),
        ("yesterday", "gender", "1"): (1, 800, 1, 1 / 800),
        ("yesterday", "age", "30"): (1, 800, 1, 1 / 800),
        ("week", "all", "all"): (3, 804, 2, 2 / 804),
        ("week", "os", "iOS"): (3, 803, 1, 1 / 803),
        ("week", "os", "Android"): (2, 1, 1, 1.0),
        ("week", "gender", "1"): (3, 803, 2, 2 / 803),
        ("week", "gender", "0"): (1, 1, 0, 0.0),
        ("week", "age", "30"): (3, 803, 2, 2 / 803),
        ("week", "age", "unknown"): (1, 1, 0, 0.0),
    }
