"""Backfills, the nightly load and the audit of the mart on a few hand-made rows."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import alert_jobs, mart_jobs
from feedpulse.sources import FEED_SCHEMA, MART_SCHEMA, MESSAGE_SCHEMA


def _write(spark, folder, feed, mart=()):
    """Tables with one view for each (time, user) and the given stored mart rows."""
    rows = spark.createDataFrame(list(feed), "time string, user_id long").select(
        F.col("time").cast("timestamp").alias("time"), "user_id", F.lit("view").alias("action"),
        F.lit("iOS").alias("os"), F.lit(1).alias("gender"), F.lit(30).alias("age"),
        F.col("time").cast("timestamp").alias("received_at"),
    )
    spark.createDataFrame(rows.rdd, FEED_SCHEMA).write.parquet(f"{folder}/feed_actions.parquet")
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{folder}/message_actions.parquet")
    spark.createDataFrame(list(mart), MART_SCHEMA).write.parquet(f"{folder}/summarized_metrics.parquet")


def _views(mart):
    return {(r["event_date"].day, r["views"]) for r in mart.where("dimension = 'os'").collect()}


def test_part_of_a_day_is_refused(spark, scratch):
    _write(spark, scratch, [("2025-11-03 10:00:00", 1)])
    with pytest.raises(ValueError, match="midnight"):
        mart_jobs.daily_mart(spark, scratch, f"{scratch}/mart", start="2025-11-03 12:00:00")


@pytest.mark.parametrize("job", [mart_jobs.daily_mart, mart_jobs.daily_mart_left])
def test_backfill_empties_days_without_events(spark, scratch, job):
    _write(spark, f"{scratch}/a", [("2025-11-03 10:00:00", 1), ("2025-11-04 10:00:00", 1), ("2025-11-05 10:00:00", 1)])
    _write(spark, f"{scratch}/b", [("2025-11-03 10:00:00", 1), ("2025-11-03 11:00:00", 2)])
    assert _views(job(spark, f"{scratch}/a", f"{scratch}/mart")) == {(3, 1), (4, 1), (5, 1)}
    for _ in range(2):
        rebuilt = job(spark, f"{scratch}/b", f"{scratch}/mart", start="2025-11-03", end="2025-11-05")
        assert _views(rebuilt) == {(3, 2)}
        assert _views(mart_jobs.read_mart(spark, f"{scratch}/mart")) == {(3, 2), (5, 1)}


def test_nightly_load_replaces_yesterday_only(spark, scratch):
    _write(spark, scratch, [("2025-11-03 10:00:00", 1), ("2025-11-04 23:59:59", 1)])
    mart_jobs.daily_mart(spark, scratch, f"{scratch}/mart", end="2025-11-04")
    for _ in range(2):
        assert _views(mart_jobs.mart_daily_load(spark, scratch, f"{scratch}/mart")) == {(3, 1), (4, 1)}
    later = mart_jobs.mart_daily_load(spark, scratch, f"{scratch}/mart", as_of="2025-11-07 16:20:00")
    assert _views(later) == {(3, 1), (4, 1)}


def test_audit_counts_repeats_and_skips_days_without_events(spark, scratch):
    row = lambda day, value, views: (date(2025, 11, day), "os", value, views, 0, 0, 0, 0, 0)
    _write(spark, scratch, [("2025-11-03 10:00:00", 1)], [row(3, "iOS", 4), row(3, "iOS", 4), row(2, "iOS", 1)])
    found = {
        (r["event_date"].day, r["dimension_value"]): (r["stored_rows"], r["rebuilt_rows"], r["views_diff"])
        for r in mart_jobs.mart_rebuild_diff(spark, scratch).collect()
    }
    assert found == {(3, "iOS"): (2, 1, 7), (3, "30"): (0, 1, -1), (3, "1"): (0, 1, -1), (2, "iOS"): (1, 0, None)}


def test_noise_by_hour_adds_up_to_the_history(spark, data_root):
    folder = f"{data_root}/sf0.001"
    noise = alert_jobs.alert_noise_by_hour(spark, folder).groupBy("metric").agg(F.sum("alerts").alias("n"))
    history = alert_jobs.alert_history(spark, folder).groupBy("metric").count()
    assert {r["metric"]: r["n"] for r in noise.collect() if r["n"]} == {r["metric"]: r["count"] for r in history.collect()}
