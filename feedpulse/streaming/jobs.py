"""Streaming jobs: 15-minute bucket metrics, alerts, the daily feed series and the daily mart.

Each job reads the event tables as file streams with their declared schemas and keeps its
state, output and checkpoint under one folder, so a stopped job resumes from saved progress
by being started again on the same folder. ``run_*`` functions process everything available,
close all remaining windows and return the output table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.defaults import ALLOWED_LATENESS, BUCKET_MINUTES, DETECTOR_WINDOW, IQR_MULTIPLIER
from feedpulse.functions.ratios import click_through_rate
from feedpulse.functions.time import bucket_start, from_micros, ts_literal
from feedpulse.operators import buckets as bucket_ops
from feedpulse.operators import detector
from feedpulse.operators import mart as mart_ops
from feedpulse.operators import messages as message_ops
from feedpulse.operators.feed import is_like, is_view
from feedpulse.session import use_utc, work_dir
from feedpulse.sources.mart_store import _exists
from feedpulse.sources.schemas import (
    BUCKET_METRICS_SCHEMA,
    FEED_SCHEMA,
    MART_SCHEMA,
    MESSAGE_SCHEMA,
)
from feedpulse.sources.tables import stream_table, table_path
from feedpulse.streaming.windows import FINAL, KEEP, ClosingWindows, SlottedTable, write_emission

FEED_KIND = "feed"
MESSAGE_KIND = "message"

EVENTS_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields)
    + [T.StructField("receiver_id", T.LongType()), T.StructField("kind", T.StringType())]
)


def event_stream(
    spark: SparkSession,
    feed_path: str | None,
    message_path: str | None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Feed and/or message rows as one stream, tagged by ``kind``, in the events schema."""
    use_utc(spark)
    parts = []
    if feed_path:
        parts.append(
            stream_table(spark, feed_path, FEED_SCHEMA, max_files_per_trigger).withColumn(
                "kind", F.lit(FEED_KIND)
            )
        )
    if message_path:
        parts.append(
            stream_table(spark, message_path, MESSAGE_SCHEMA, max_files_per_trigger).withColumn(
                "kind", F.lit(MESSAGE_KIND)
            )
        )
    stream = parts[0]
    for other in parts[1:]:
        stream = stream.unionByName(other, allowMissingColumns=True)
    return stream.select(
        *[
            (F.col(f.name) if f.name in stream.columns else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in EVENTS_SCHEMA.fields
        ]
    )


def _is(kind: str):
    return F.col("kind") == F.lit(kind)


@dataclass
class StreamFolders:
    """Where a streaming job keeps its checkpoint, state and output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"


# -- 15-minute bucket metrics ---------------------------------------------------------------


def _bucket_partials(counted: DataFrame) -> dict[str, DataFrame]:
    feed = (
        counted.where(_is(FEED_KIND))
        .groupBy("wstart", "user_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_view()).alias("views"),
            F.count_if(is_like()).alias("likes"),
        )
    )
    messages = (
        counted.where(_is(MESSAGE_KIND))
        .groupBy("wstart")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return {"feed": feed, "messages": messages}


def _bucket_finalize(partials: dict[str, DataFrame]) -> DataFrame:
    per_user = (
        partials["feed"]
        .groupBy(F.col("wstart").alias("ts"), "user_id")
        .agg(*[F.sum(c).alias(c) for c in ("rows", "views", "likes")])
    )
    messages = partials["messages"].groupBy(F.col("wstart").alias("ts")).agg(
        F.sum("messages").cast("long").alias("messages")
    )
    return bucket_ops.join_bucket_sides(bucket_ops.fold_feed_user_buckets(per_user), messages)


def bucket_metrics_job(
    spark: SparkSession,
    folders: StreamFolders,
    lateness: timedelta = ALLOWED_LATENESS,
    minutes: int = BUCKET_MINUTES,
    with_alerts: bool = False,
    n: int = DETECTOR_WINDOW,
    a: float = IQR_MULTIPLIER,
    keep: timedelta = KEEP,
) -> ClosingWindows:
    """Closed 15-minute buckets with the five alert metrics; with ``with_alerts`` each newly
    closed or amended bucket is also judged against the buckets before it. Buckets can be amended
    for ``keep`` after they closed."""
    job = ClosingWindows(
        spark=spark,
        state_dir=folders.state,
        output_path=folders.output,
        window_start=lambda: bucket_start("time", minutes),
        length=timedelta(minutes=minutes),
        lateness=lateness,
        partials=_bucket_partials,
        finalize=_bucket_finalize,
        input_schema=EVENTS_SCHEMA,
        sources=(FEED_KIND, MESSAGE_KIND),
        keep=keep,
    )
    if with_alerts:
        buckets_kept = job.keep // job.length + n + n // 2 + 1
        job.on_emit = lambda emit_id: judge_new_buckets(spark, folders, emit_id, n, a, buckets_kept)
    return job


def _newest(emitted: DataFrame, *keys: str) -> DataFrame:
    """The last emission's row for each key: amended windows are written again."""
    order = Window.partitionBy(*keys).orderBy(F.col("emit_batch").desc())
    return emitted.where(F.col("ts").isNotNull()).withColumn("_order", F.row_number().over(order)).where("_order = 1").drop("_order")


def read_stream_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Closed buckets, each with the emission that wrote it last."""
    schema = T.StructType(list(BUCKET_METRICS_SCHEMA.fields) + [T.StructField("emit_batch", T.IntegerType())])
    return _newest(spark.read.schema(schema).parquet(path), "ts")


def judge_new_buckets(
    spark: SparkSession, folders: StreamFolders, emit_id: int, n: int, a: float, buckets_kept: int
) -> None:
    """Judge the buckets of one emission, and those after them, with the trailing band.

    The series before the emission comes from a small table of its newest buckets: all that can
    still be amended, and the ``n + n // 2`` before them that a verdict depends on. An amended
    bucket changes verdicts up to as many buckets later, so everything from the first new bucket
    on is judged again. Verdicts are written whether they alert or not: one may withdraw an alert.
    """
    emitted = T.StructType([*BUCKET_METRICS_SCHEMA, T.StructField("emit_batch", T.IntegerType())])
    new = spark.read.schema(emitted).parquet(folders.output)
    new = new.where((F.col("emit_batch") == emit_id) & F.col("ts").isNotNull()).select(*bucket_ops.BUCKET_COLUMNS)
    first = new.agg(F.min(F.unix_micros("ts")).alias("ts")).first()["ts"]
    if first is None:
        write_emission(spark.createDataFrame([], STREAM_VERDICTS_SCHEMA), emit_id, folders.alerts)
        return

    # The last two versions of the newest buckets are stored; a replayed emission goes back by one.
    versions = SlottedTable(spark, f"{folders.state}/series", T.StructType([*BUCKET_METRICS_SCHEMA, T.StructField("as_of", T.IntegerType())]), 2)
    known = versions.read(0, 2**31 - 1).select("stamp", "as_of").distinct().collect()
    version = max((row["stamp"] for row in known if emit_id == FINAL or row["as_of"] < emit_id), default=-1)
    before = versions.read(version, version).select(*bucket_ops.BUCKET_COLUMNS)
    series = before.join(new, "ts", "left_anti").select(*bucket_ops.BUCKET_COLUMNS).unionByName(new)
    if emit_id != FINAL:
        newest = series.orderBy(F.col("ts").desc()).limit(buckets_kept)
        versions.write(newest.withColumn("as_of", F.lit(emit_id)), version + 1)

    judged = detector.judge_series(bucket_ops.metrics_to_long(series), n=n, a=a, centred=False)
    verdicts = detector.with_message(judged.where(F.col("ts") >= ts_literal(from_micros(first))))
    write_emission(verdicts.select(*STREAM_VERDICTS_SCHEMA.fieldNames()), emit_id, folders.alerts)


STREAM_ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("up", T.DoubleType()),
        T.StructField("previous_value", T.DoubleType()),
        T.StructField("change", T.DoubleType()),
        T.StructField("message", T.StringType()),
    ]
)
STREAM_VERDICTS_SCHEMA = T.StructType([*STREAM_ALERTS_SCHEMA, T.StructField("is_alert", T.BooleanType())])


def read_stream_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Alerts by the last verdict on each (metric, bucket), one row each."""
    if not _exists(spark, path):
        return spark.createDataFrame([], STREAM_ALERTS_SCHEMA)
    schema = T.StructType([*STREAM_VERDICTS_SCHEMA, T.StructField("emit_batch", T.IntegerType())])
    verdicts = _newest(spark.read.schema(schema).parquet(path), "metric", "ts")
    return verdicts.where("is_alert").select(*STREAM_ALERTS_SCHEMA.fieldNames())


# -- daily feed series -----------------------------------------------------------------------


def _day_start():
    return F.to_date("time").cast("timestamp")


def _feed_day_partials(counted: DataFrame) -> dict[str, DataFrame]:
    return {
        "feed": counted.groupBy("wstart", "user_id").agg(
            F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")
        )
    }


def _feed_day_finalize(partials: dict[str, DataFrame]) -> DataFrame:
    per_user = partials["feed"].groupBy("wstart", "user_id").agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes")
    )
    return (
        per_user.groupBy(F.to_date("wstart").alias("date"))
        .agg(
            F.sum("views").cast("long").alias("views"),
            F.sum("likes").cast("long").alias("likes"),
            F.count("user_id").alias("dau"),
        )
        .select("date", "views", "likes", click_through_rate("likes", "views").alias("ctr"), "dau")
    )


def daily_feed_kpis_job(
    spark: SparkSession, folders: StreamFolders, lateness: timedelta = ALLOWED_LATENESS
) -> ClosingWindows:
    """Closed UTC days of the feed series (views, likes, CTR, exact DAU), one partition per day."""
    return ClosingWindows(
        spark=spark,
        state_dir=folders.state,
        output_path=folders.output,
        window_start=_day_start,
        length=timedelta(days=1),
        lateness=lateness,
        partials=_feed_day_partials,
        finalize=_feed_day_finalize,
        input_schema=EVENTS_SCHEMA,
        sources=(FEED_KIND,),
        output_partition="date",
    )


# -- daily mart ------------------------------------------------------------------------------


def _mart_partials(counted: DataFrame) -> dict[str, DataFrame]:
    feed = (
        counted.where(_is(FEED_KIND))
        .groupBy("wstart", "user_id", "os", "gender", "age")
        .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    )
    edges = message_ops.edge_counts(
        message_ops.message_edges(counted.where(_is(MESSAGE_KIND)))
    ).withColumn("wstart", F.col("event_date").cast("timestamp"))
    return {"feed": feed, "edges": edges}


def _mart_finalize(partials: dict[str, DataFrame], how: str = "full") -> DataFrame:
    feed_by_user = (
        partials["feed"]
        .groupBy(F.to_date("wstart").alias("event_date"), "user_id", "os", "gender", "age")
        .agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    )
    by_user = message_ops.fold_edge_counts(
        message_ops.merge_edge_counts(partials["edges"].drop("wstart"))
    )
    wide = mart_ops.user_day_activity(feed_by_user, by_user, how)
    return mart_ops.sum_by_dimension(mart_ops.user_day_long(wide))


def daily_mart_job(
    spark: SparkSession,
    folders: StreamFolders,
    lateness: timedelta = ALLOWED_LATENESS,
    how: str = "full",
) -> ClosingWindows:
    """Closed UTC days of the mart, each written once into its ``event_date`` partition.
    ``how`` matches feed and messages as in the batch mart."""
    return ClosingWindows(
        spark=spark,
        state_dir=folders.state,
        output_path=folders.output,
        window_start=_day_start,
        length=timedelta(days=1),
        lateness=lateness,
        partials=_mart_partials,
        finalize=partial(_mart_finalize, how=how),
        input_schema=EVENTS_SCHEMA,
        sources=(FEED_KIND, MESSAGE_KIND),
        output_partition="event_date",
    )


# -- runners ---------------------------------------------------------------------------------


def run_until_exhausted(
    job: ClosingWindows, stream: DataFrame, folders: StreamFolders, finish: bool = True
) -> None:
    """Process every file available now (resuming from the checkpoint), then, with ``finish``,
    close the remaining windows."""
    query = job.start(stream, folders.checkpoint, available_now=True)
    query.awaitTermination()
    if finish:
        job.finish()


def _folders(spark: SparkSession, name: str, root: str | None) -> StreamFolders:
    return StreamFolders(root or work_dir(spark, name))


def stream_bucket_metrics(
    spark: SparkSession,
    data_dir: str,
    lateness: timedelta = ALLOWED_LATENESS,
    root: str | None = None,
) -> DataFrame:
    """Closed 15-minute bucket metrics from both event tables read as streams."""
    folders = _folders(spark, "stream-buckets", root)
    job = bucket_metrics_job(spark, folders, lateness)
    stream = event_stream(
        spark, table_path(data_dir, "feed_actions"), table_path(data_dir, "message_actions")
    )
    run_until_exhausted(job, stream, folders)
    return read_stream_buckets(spark, folders.output).select(*bucket_ops.BUCKET_COLUMNS)


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    lateness: timedelta = ALLOWED_LATENESS,
    root: str | None = None,
) -> DataFrame:
    """Alerts on each newly closed bucket as the stream runs, each written once."""
    folders = _folders(spark, "stream-alerts", root)
    job = bucket_metrics_job(spark, folders, lateness, with_alerts=True)
    stream = event_stream(
        spark, table_path(data_dir, "feed_actions"), table_path(data_dir, "message_actions")
    )
    run_until_exhausted(job, stream, folders)
    return read_stream_alerts(spark, folders.alerts)


def stream_daily_feed_kpis(
    spark: SparkSession,
    data_dir: str,
    lateness: timedelta = ALLOWED_LATENESS,
    root: str | None = None,
) -> DataFrame:
    """Closed UTC days of the feed series from the feed table read as a stream."""
    folders = _folders(spark, "stream-feed-kpis", root)
    job = daily_feed_kpis_job(spark, folders, lateness)
    run_until_exhausted(job, event_stream(spark, table_path(data_dir, "feed_actions"), None), folders)
    schema = T.StructType(
        [
            T.StructField("views", T.LongType()),
            T.StructField("likes", T.LongType()),
            T.StructField("ctr", T.DoubleType()),
            T.StructField("dau", T.LongType()),
            T.StructField("date", T.DateType()),
        ]
    )
    return spark.read.schema(schema).parquet(folders.output).select("date", "views", "likes", "ctr", "dau")


def stream_daily_mart(
    spark: SparkSession,
    data_dir: str,
    lateness: timedelta = ALLOWED_LATENESS,
    root: str | None = None,
    how: str = "full",
) -> DataFrame:
    """The daily mart maintained from both event tables read as streams."""
    folders = _folders(spark, "stream-mart", root)
    job = daily_mart_job(spark, folders, lateness, how)
    stream = event_stream(
        spark, table_path(data_dir, "feed_actions"), table_path(data_dir, "message_actions")
    )
    run_until_exhausted(job, stream, folders)
    return spark.read.schema(MART_SCHEMA).parquet(folders.output).select(*MART_SCHEMA.fieldNames())


def stream_daily_mart_left(
    spark: SparkSession,
    data_dir: str,
    lateness: timedelta = ALLOWED_LATENESS,
    root: str | None = None,
) -> DataFrame:
    """The streamed mart from feed user-days only, sends counted only for users who also received."""
    return stream_daily_mart(spark, data_dir, lateness, root, how="left")
