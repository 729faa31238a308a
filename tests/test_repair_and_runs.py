"""Mart repair, published alert runs, retention and the left-join stream on small or given rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from builders import at, feed_df
from compare import same_rows
from feedpulse.operators import feed as feed_ops
from feedpulse.operators.mart import build_daily_mart
from feedpulse.plans import inputs, mart_jobs
from feedpulse.sources import MART_SCHEMA, append_mart_rows, read_alerts, read_mart
from feedpulse.sources.results import publish_newest_verdicts
from feedpulse.streaming import jobs as stream_jobs


def test_repair_merges_equal_rows_and_sets_conflicts_aside(spark, scratch):
    day = date(2025, 10, 1)
    row = lambda dimension, value, views: (day, dimension, value, views, 0, 0, 0, 0, 0)
    rows = [
        row("age", "25", 7), row("age", "25.0", 7),  # the same load twice
        row("age", "30", 1), row("age", "30.00", 2),  # two loads that disagree
        row("os", "25.0", 3), row("age", "25.05", 4),  # no codes
    ]
    append_mart_rows(spark, spark.createDataFrame(rows, MART_SCHEMA), f"{scratch}/mart")
    for _ in range(2):
        mart = mart_jobs.mart_repair(spark, f"{scratch}/mart", f"{scratch}/quarantine")
        got = {(r["dimension"], r["dimension_value"], r["views"]) for r in mart.collect()}
        assert got == {("age", "25", 7), ("os", "25.0", 3), ("age", "25.05", 4)} and mart.count() == 3
        aside = read_mart(spark, f"{scratch}/quarantine").collect()
        assert sorted((r["dimension_value"], r["views"]) for r in aside) == [("30", 1), ("30", 2)]


def test_alert_run_replaces_from_its_bucket_on(spark, scratch):
    start = datetime(2025, 11, 3)

    def publish(end, *items):
        rows = [(m, at(f"2025-11-{ts}"), 1.0, 0.0, 0.5, None, "text", alert) for m, ts, alert in items]
        schema = "metric string, ts timestamp, value double, low double, up double, change double, message string, is_alert boolean"
        publish_newest_verdicts(spark, spark.createDataFrame(rows, schema), start, at(f"2025-11-{end}"), scratch)
        return {(r["metric"], r["ts"].strftime("%d %H:%M")) for r in read_alerts(spark, scratch).collect()}

    publish("03 23:45", ("views", "03 23:30", True), ("likes", "03 23:30", True))
    publish("04 00:15", ("views", "04 00:00", True), ("likes", "04 00:00", False))
    newer = {("views", "03 23:30"), ("views", "04 00:00"), ("likes", "03 23:30")}
    # An old run repeated leaves newer alerts alone.
    assert publish("03 23:45", ("views", "03 23:30", True), ("likes", "03 23:30", True)) == newer
    # Bucket 00:00 has left the series of views: its alert goes, though its day has no other.
    assert publish("04 00:30", ("views", "03 23:30", True)) == newer - {("views", "04 00:00")}


def test_retention_counts_each_user_once_a_day(spark):
    rows = [("2025-11-03 10:00", 1), ("2025-11-03 11:00", 1), ("2025-11-05 09:00", 1), ("2025-11-03 10:00", 2),
            ("2025-11-05 10:00", 3), ("2025-11-04 10:00", None)]
    feed = feed_df(spark, [(at(t), user, "share", "iOS", 1, 30) for t, user in rows])
    got = {(r[0].day, *r[1:]) for r in feed_ops.user_retention(feed).collect()}
    assert got == {(3, 0, 2, 2, 1.0), (3, 2, 2, 1, 0.5), (5, 0, 1, 1, 1.0)}


def test_streamed_left_mart_equals_the_batch_mart_of_rows_in_time(spark, data_root):
    folder = f"{data_root}/sf0.001"
    closes = F.date_trunc("day", "time") + F.expr("INTERVAL 25 HOURS")
    feed, messages = (t.where(F.col("received_at") < closes) for t in (inputs.feed(spark, folder), inputs.messages(spark, folder)))
    streamed = stream_jobs.stream_daily_mart_left(spark, folder, timedelta(hours=1))
    assert same_rows(streamed.collect(), build_daily_mart(feed, messages, "left").collect()) is None
