"""Column expressions: buckets, percentages, relative change and alert text."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from feedpulse.functions import alert_message, bucket_label, bucket_start, percent_of, relative_change
from feedpulse.functions.time import alert_lookback, floor_to_bucket, report_week


def test_bucket_start_and_label(spark):
    rows = spark.createDataFrame(
        [(datetime(2025, 11, 3, 0, 15, 0),), (datetime(2025, 11, 3, 0, 29, 59, 999999),),
         (datetime(2025, 11, 3, 23, 59, 59),)],
        "time timestamp",
    ).select(bucket_start("time").alias("ts")).select("ts", bucket_label("ts").alias("hm")).collect()
    assert [r.ts for r in rows] == [
        datetime(2025, 11, 3, 0, 15), datetime(2025, 11, 3, 0, 15), datetime(2025, 11, 3, 23, 45)
    ]
    assert [r.hm for r in rows] == ["00:15", "00:15", "23:45"]


def test_percent_rounds_halves_away_from_zero_exactly(spark):
    df = spark.createDataFrame(
        [(23, 40), (1, 20000), (1, 3), (2, 3), (5, 0), (None, 4), (310, 1642)], "n long, d long"
    )
    got = [r.p for r in df.select(percent_of("n", "d").alias("p")).collect()]
    assert got == [57.5, 0.01, 33.33, 66.67, None, None, 18.88]


def test_relative_change(spark):
    df = spark.createDataFrame([(60.0, 13.0), (1.0, 0.0), (None, 2.0), (2.0, None)], "v double, p double")
    got = [r.c for r in df.select(relative_change("v", "p").alias("c")).collect()]
    assert abs(got[0] - 47 / 13) < 1e-12
    assert got[1:] == [None, None, None]


def test_alert_message(spark):
    df = spark.createDataFrame(
        [("views", 60.0, 47 / 13), ("ctr", 0.175, None), ("likes", 0.125, 0.5)],
        "metric string, value double, change double",
    )
    got = [r.m for r in df.select(alert_message().alias("m")).collect()]
    assert got[0] == "Metric views:\nCurrent value 60.00\nChange from previous value 361.54%"
    assert got[1] == "Metric ctr:\nCurrent value 0.18\nChange from previous value n/a"
    assert got[2] == "Metric likes:\nCurrent value 0.13\nChange from previous value 50.00%"


def test_run_time_arithmetic():
    as_of = datetime(2025, 11, 30, 12, 40)
    assert floor_to_bucket(as_of) == datetime(2025, 11, 30, 12, 30)
    assert alert_lookback(as_of) == (datetime(2025, 11, 29), datetime(2025, 11, 30, 12, 30))
    first, last = report_week(datetime(2025, 12, 1, 8, 0))
    assert (first.isoformat(), last.isoformat()) == ("2025-11-24", "2025-11-30")


def test_bucket_start_is_exact_on_the_boundary(spark):
    df = spark.createDataFrame([(datetime(2025, 11, 3, 12, 30),)], "time timestamp")
    assert df.select(bucket_start("time")).first()[0] == datetime(2025, 11, 3, 12, 30)
    assert df.select(F.to_date(bucket_start("time"))).first()[0].isoformat() == "2025-11-03"
