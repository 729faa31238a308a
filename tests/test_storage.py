"""Mart store and result tables: reruns replace, never add."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from feedpulse.plans import alert_jobs
from feedpulse.sources import (
    MART_SCHEMA,
    append_mart_rows,
    overwrite_mart_days,
    publish_alert_verdicts,
    publish_report_cards,
    read_alerts,
    read_mart,
    read_report_cards,
)


def _mart_rows(spark, day, value, dims=("os",)):
    return spark.createDataFrame(
        [(day, d, "x", value, 0, 0, 0, 0, 0) for d in dims], MART_SCHEMA
    )


def test_overwrite_replaces_only_rebuilt_days(spark, scratch):
    d1, d2 = date(2025, 11, 1), date(2025, 11, 2)
    append_mart_rows(spark, _mart_rows(spark, d1, 1).unionByName(_mart_rows(spark, d1, 1)), scratch)
    append_mart_rows(spark, _mart_rows(spark, d2, 2, ("os", "age")), scratch)
    new = _mart_rows(spark, d2, 5)
    overwrite_mart_days(spark, new, scratch)
    overwrite_mart_days(spark, new, scratch)
    rows = sorted((r.event_date, r.dimension, r.views) for r in read_mart(spark, scratch).collect())
    # Day 1 keeps its repeated rows; day 2 is replaced whole, including its 'age' row.
    assert rows == [(d1, "os", 1), (d1, "os", 1), (d2, "os", 5)]
    assert read_mart(spark, scratch).columns == MART_SCHEMA.fieldNames()


def test_append_repeats_rows(spark, scratch):
    rows = _mart_rows(spark, date(2025, 11, 1), 1)
    append_mart_rows(spark, rows, scratch)
    append_mart_rows(spark, rows, scratch)
    assert read_mart(spark, scratch).count() == 2


def _verdicts(spark, items):
    return spark.createDataFrame(
        [(m, ts, 1.0, 0.0, 0.5, None, "text", alert) for m, ts, alert in items],
        "metric string, ts timestamp, value double, low double, up double, change double, "
        "message string, is_alert boolean",
    )


def test_republishing_alerts_replaces_judged_buckets(spark, scratch):
    t1, t2 = datetime(2025, 11, 3, 10, 0), datetime(2025, 11, 3, 10, 15)
    first = _verdicts(spark, [("views", t1, True), ("likes", t1, True), ("views", t2, True)])
    publish_alert_verdicts(spark, first, scratch)
    publish_alert_verdicts(spark, first, scratch)
    assert read_alerts(spark, scratch).count() == 3
    # Bucket t1 judged again: 'likes' no longer alerts; t2 was not judged and stays.
    again = _verdicts(spark, [("views", t1, True), ("likes", t1, False)])
    publish_alert_verdicts(spark, again, scratch)
    got = sorted((r.metric, r.ts) for r in read_alerts(spark, scratch).collect())
    assert got == [("views", t1), ("views", t2)]


def test_whole_history_withdraws_alerts_of_vanished_buckets(spark, scratch):
    t1, t2 = datetime(2025, 11, 3, 10, 0), datetime(2025, 11, 4, 10, 0)
    publish_alert_verdicts(spark, _verdicts(spark, [("views", t1, True), ("views", t2, True), ("likes", t2, True)]), scratch)
    for _ in range(2):
        publish_alert_verdicts(spark, _verdicts(spark, [("views", t1, True)]), scratch, (None, None))
        got = sorted((r.metric, r.ts) for r in read_alerts(spark, scratch).collect())
        assert got == [("likes", t2), ("views", t1)]


def test_republishing_cards_replaces_the_key(spark, scratch):
    cards = spark.createDataFrame(
        [("feed", date(2025, 11, 30), "dau", 10.0), ("feed", date(2025, 11, 30), "ctr_pct", None)],
        "card string, report_date date, metric string, value double",
    )
    publish_report_cards(cards, scratch)
    publish_report_cards(cards.withColumn("value", F.lit(11.0)), scratch)
    got = sorted((r.metric, r.value) for r in read_report_cards(spark, scratch).collect())
    assert got == [("ctr_pct", 11.0), ("dau", 11.0)]


def test_a_published_period_equals_the_whole_history_there(spark, data_root, scratch):
    folder, rows = f"{data_root}/sf0.01", lambda df: sorted(map(str, df.collect()))
    whole = alert_jobs.publish_alerts(spark, folder, f"{scratch}/whole")
    days = [datetime(2025, 11, day) for day in (20, 21, 22)]
    inside = F.col("ts").between(days[0], days[2] - timedelta(seconds=1))
    # An alert of the period that no longer holds goes, one outside stays.
    stale = [("views", days[1] - timedelta(minutes=7), True), ("views", days[2], True)]
    publish_alert_verdicts(spark, _verdicts(spark, stale), f"{scratch}/days")
    for start, end in (*zip(days, days[1:]), (days[0], days[1])):
        alerts = alert_jobs.publish_alerts(spark, folder, f"{scratch}/days", start=start, end=end)
    assert rows(alerts.where(inside)) == rows(whole.where(inside)) != []
    assert [r["ts"] for r in alerts.where(~inside).collect()] == [days[2]]
