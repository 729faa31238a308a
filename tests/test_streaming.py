"""Streaming jobs against the batch result over the rows that arrived in time, across a stop
and a restart, and with a replayed micro-batch."""

from __future__ import annotations

import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from builders import feed_df
from feedpulse.operators.buckets import BUCKET_COLUMNS
from feedpulse.session import work_dir
from feedpulse.sources import FEED_SCHEMA, MESSAGE_SCHEMA, read_table
from feedpulse.streaming import jobs, windows

SQL = Path(jobs.__file__).parent / "sql"


def _split_by_arrival(spark, src, dst, schema, parts):
    """Write a table as ``parts`` files of consecutive arrivals, oldest first."""
    df = read_table(spark, src, schema)
    bounds = df.select(
        F.percentile_approx(F.unix_micros("received_at"), [i / parts for i in range(1, parts)])
    ).first()[0]
    edges = [None, *bounds, None]
    written = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.unix_micros("received_at") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.unix_micros("received_at") <= edges[i + 1])
        path = f"{dst}/part{i}"
        df.where(cond).coalesce(1).write.parquet(path)
        written.append(path)
    return written


@pytest.fixture(params=["UTC", "Europe/Moscow"])
def driver_zone(request, monkeypatch):
    """The time zone of the machine that the driver runs on, which results must not depend on."""
    monkeypatch.setenv("TZ", request.param)
    time.tzset()
    yield request.param
    monkeypatch.undo()
    time.tzset()


def test_replayed_batch_adds_nothing(spark, data_root, scratch):
    folders = jobs.StreamFolders(f"{scratch}/job")
    job = jobs.daily_feed_kpis_job(spark, folders)
    feed = read_table(spark, f"{data_root}/sf0.001/feed_actions.parquet", FEED_SCHEMA)
    batch = feed.withColumn("receiver_id", F.lit(None).cast("long")).withColumn("kind", F.lit("feed"))
    job.process_batch(batch, 0)
    job.finish()
    once = sorted(map(tuple, spark.read.parquet(folders.output).collect()))
    job.process_batch(batch, 0)
    job.finish()
    twice = sorted(map(tuple, spark.read.parquet(folders.output).collect()))
    assert once == twice and len(once) > 0


@pytest.fixture(scope="module")
def collectors(spark, data_root):
    """Three days of events as two collectors deliver them: a file for every 18 hours of arrivals
    from each, the second collector two files behind. Returns the folder of the single files, and
    one with whole tables."""
    root = work_dir(spark, "collectors")
    order = [(0, 0), (0, 1), (1, 0), (0, 2), (1, 1), (0, 3), (1, 2), (1, 3)]
    begin = F.timestamp_seconds(F.unix_seconds(F.lit("2025-11-05 00:00:00").cast("timestamp")))
    for name, schema in (("feed_actions", FEED_SCHEMA), ("message_actions", MESSAGE_SCHEMA)):
        hours = (F.unix_seconds("received_at") - F.unix_seconds(begin)) / 3600
        rows = read_table(spark, f"{data_root}/sf0.001/{name}.parquet", schema).where(hours.between(0, 71.9) & (F.col("time") >= begin))
        rows = rows.withColumn("part", F.floor(hours / 18)).withColumn("collector", F.pmod(F.hash("time", "user_id"), F.lit(2))).cache()
        for collector, part in order:
            chosen = rows.where((F.col("part") == part) & (F.col("collector") == collector)).select(*schema.fieldNames())
            chosen.coalesce(1).write.mode("append").parquet(f"{root}/files/{name}.parquet")
        rows.select(*schema.fieldNames()).coalesce(1).write.parquet(f"{root}/whole/{name}.parquet")
        rows.unpersist()
    spark.createDataFrame([], "event_date date").write.parquet(f"{root}/whole/summarized_metrics.parquet")
    return f"{root}/files", f"{root}/whole"


def test_state_stops_growing_and_late_files_are_kept(spark, scratch, monkeypatch):
    monkeypatch.setattr(windows, "MERGE_EVERY", 2)
    folders = jobs.StreamFolders(f"{scratch}/job")
    job = jobs.daily_feed_kpis_job(spark, folders)
    job.keep = timedelta(days=1)
    day = lambda i: datetime(2025, 11, 1) + timedelta(days=i, hours=12)

    def deliver(i, batch_id):
        feed = feed_df(spark, [(day(i), user, "view", "iOS", 0, 20) for user in range(5)])
        job.process_batch(feed.withColumn("receiver_id", F.lit(None).cast("long")).withColumn("kind", F.lit("feed")), batch_id)
        return job._state(batch_id)["feed"].count()

    sizes = [deliver(i, i) for i in range(9)]
    assert max(sizes[4:]) <= max(sizes[:4]) <= 25
    deliver(0, 9)  # eight days late
    assert spark.read.parquet(job.missed_path).count() == 5
    job.finish()
    assert {row["dau"] for row in spark.read.parquet(folders.output).collect()} == {5}
