"""Buckets by operating system, buckets with one side missing and the users behind an alert, on
made-up rows with results worked out by hand."""

from __future__ import annotations

from datetime import timedelta

import pytest

from builders import at, write_tables
from feedpulse.plans import alert_jobs
from feedpulse.streaming import jobs as stream_jobs

START = at("2025-11-03 10:00")


@pytest.fixture(scope="module")
def folder(spark):
    """Eight calm buckets with a view on each system, then one with three more users on iOS."""
    from feedpulse.session import work_dir

    feed, messages = [], []
    for i in range(9):
        time = START + timedelta(minutes=15 * i)
        feed += [(time, 1, "view", "iOS", 1, 30), (time, 2, "view", "Android", 0, None)]
        messages.append((time, 1, 2))
    feed += [(time, user, "view", "iOS", 0, 20) for user in (3, 4, 5)]
    feed.append((time + timedelta(minutes=15), 1, "view", "iOS", 1, 30))  # no messages from here on
    messages.append((START - timedelta(seconds=1), 1, 2))  # and no feed before
    return write_tables(spark, work_dir(spark, "segments"), feed, messages)


def test_buckets_by_system_share_the_messages(spark, folder):
    rows = alert_jobs.bucket_metrics_by_os(spark, folder).collect()
    assert len(rows) == 18
    assert {(r["os"], r["users_feed"], r["views"], r["likes"], r["ctr"], r["messages"]) for r in rows if r["hm"] == "12:00"} == {
        ("iOS", 4, 4, 0, 0.0, 1), ("Android", 1, 1, 0, 0.0, 1),
    }


def test_buckets_with_one_side_are_gaps(spark, folder):
    gaps = {(r["hm"], r["missing"], r["rows_present"]) for r in alert_jobs.bucket_gaps(spark, folder).collect()}
    assert gaps == {("09:45", "feed", 1), ("12:15", "messages", 1)}


def test_only_the_system_that_changed_alerts(spark, folder):
    found = alert_jobs.alert_history_by_os(spark, folder).collect()
    assert {(r["os"], r["metric"], r["ts"].strftime("%H:%M"), r["value"], r["previous_value"], r["change"]) for r in found} == {
        ("iOS", "users_feed", "12:00", 4.0, 1.0, 3.0), ("iOS", "views", "12:00", 4.0, 1.0, 3.0),
    }


def test_breakdown_names_the_users_behind_an_alert(spark, folder):
    found = alert_jobs.alert_segment_breakdown(spark, folder).collect()
    assert {r["metric"] for r in found} == {"users_feed", "views"}
    assert {(r["dimension"], r["dimension_value"]): (r["value"], r["previous_value"]) for r in found if r["metric"] == "views"} == {
        ("os", "iOS"): (4.0, 1.0), ("os", "Android"): (1.0, 1.0),
        ("gender", "1"): (1.0, 1.0), ("gender", "0"): (4.0, 1.0),
        ("age", "20"): (3.0, 0.0), ("age", "30"): (1.0, 1.0), ("age", "unknown"): (1.0, 1.0),
    }


def test_streamed_days_close_an_hour_after_midnight(spark, scratch):
    view = lambda user, received: (at("2025-11-03 10:00"), user, "view", "iOS", 1, 30, at(received))
    feed = [view(1, "2025-11-03 10:00"), view(2, "2025-11-04 00:59:59"), view(3, "2025-11-04 01:00:00")]
    days = stream_jobs.stream_daily_feed_kpis(spark, write_tables(spark, scratch, feed)).collect()
    assert [(r["date"].day, r["views"], r["likes"], r["ctr"], r["dau"]) for r in days] == [(3, 2, 0, 0.0, 2)]
