"""Result tables that notifiers and dashboards read: alert verdicts and report cards.

Both are Parquet tables partitioned by date and written with dynamic partition overwrite, so
publishing the same period again replaces rows instead of adding them.

The alerts table keeps every judged (metric, bucket) verdict, alerting or not. Readers see the
alerts only; keeping the quiet verdicts means a republished day always has rows, so its
partition is replaced even when no alert is left in it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.time import in_time_range, ts_literal
from feedpulse.session import ensure_checkpoint_dir
from feedpulse.sources.mart_store import _exists
from feedpulse.sources.schemas import ALERTS_SCHEMA, EVENT_LOG_SCHEMA, REPORT_CARDS_SCHEMA

_VERDICT_SCHEMA = T.StructType(
    list(ALERTS_SCHEMA.fields)
    + [
        T.StructField("is_alert", T.BooleanType()),
        T.StructField("alert_date", T.DateType()),
    ]
)

_CARDS_TABLE_SCHEMA = T.StructType(
    [f for f in REPORT_CARDS_SCHEMA.fields if f.name not in ("card", "report_date")]
    + [T.StructField("report_date", T.DateType()), T.StructField("card", T.StringType())]
)


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    (
        df.repartition(*partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_alert_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Every stored verdict, alerting or not."""
    return spark.read.schema(_VERDICT_SCHEMA).parquet(path)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The published alerts: one row per alerting (metric, bucket)."""
    return (
        read_alert_verdicts(spark, path)
        .where(F.col("is_alert"))
        .select(*ALERTS_SCHEMA.fieldNames())
    )


def _verdict_rows(verdicts: DataFrame) -> DataFrame:
    return verdicts.select(
        *ALERTS_SCHEMA.fieldNames(),
        F.col("is_alert").cast("boolean").alias("is_alert"),
        F.to_date("ts").alias("alert_date"),
    )


def publish_alert_verdicts(
    spark: SparkSession,
    verdicts: DataFrame,
    path: str,
    period: tuple[datetime | None, datetime | None] | None = None,
    metrics: tuple[str, ...] | None = None,
) -> None:
    """Publish judged buckets into the alerts table at ``path``.

    ``verdicts`` holds one row per judged (metric, ts) with the alert columns and a boolean
    ``is_alert``. Each replaces the stored verdict of its metric and bucket; all others are kept.
    With a ``period`` (start, end; either may be open) the verdicts are all that ``metrics``
    have in it: a stored alert of these metrics in the period that is missing from them is
    withdrawn, and stays as a quiet verdict. ``metrics`` are by default those with a verdict. Only
    the days concerned are read and written. The rows to write are checkpointed first, because the
    day partitions they were read from are about to be rewritten.
    """
    ensure_checkpoint_dir(spark)
    new = _verdict_rows(verdicts).checkpoint()
    if _exists(spark, path):
        stored = read_alert_verdicts(spark, path)
        if period is None:
            stored = stored.join(new.select("alert_date").distinct(), "alert_date", "left_semi")
        else:
            start, end = period
            if start is not None:
                stored = stored.where(F.col("alert_date") >= F.lit(start.date().isoformat()).cast("date"))
            if end is not None:
                stored = stored.where(F.col("alert_date") <= F.lit(end.date().isoformat()).cast("date"))
        kept = stored.join(new, ["metric", "ts"], "left_anti")
        if period is not None:
            given = metrics or [row["metric"] for row in new.select("metric").distinct().collect()]
            withdrawn = F.col("metric").isin(*given) & in_time_range("ts", *period)
            kept = kept.withColumn("is_alert", F.col("is_alert") & ~withdrawn)
        new = kept.unionByName(new).checkpoint()
    _overwrite_partitions(new, path, "alert_date")


def publish_newest_verdicts(
    spark: SparkSession, verdicts: DataFrame, start: datetime, end: datetime, path: str
) -> None:
    """Publish one alert run, which read ``[start, end)`` and judged one bucket of each metric.

    Each verdict replaces the stored one of its metric and bucket. A later bucket of the metric
    before ``end`` is no longer in the series, so its alert is withdrawn: the row stays, as a
    quiet verdict. All other rows stay as they are. Only the days of the run are rewritten.
    """
    new = _verdict_rows(verdicts)
    if _exists(spark, path):
        judged = new.select("metric", F.col("ts").alias("judged"))
        days = [F.lit(t.date().isoformat()).cast("date") for t in (start, end)]
        gone = F.coalesce((F.col("ts") > F.col("judged")) & (F.col("ts") < ts_literal(end)), F.lit(False))
        kept = (
            read_alert_verdicts(spark, path)
            .where(F.col("alert_date").between(*days))
            .join(judged, "metric", "left")
            .where(F.col("judged").isNull() | (F.col("ts") != F.col("judged")))
            .withColumn("is_alert", F.col("is_alert") & ~gone)
            .drop("judged")
        )
        ensure_checkpoint_dir(spark)
        new = kept.unionByName(new).checkpoint()
    _overwrite_partitions(new, path, "alert_date")


def read_report_cards(spark: SparkSession, path: str) -> DataFrame:
    """The published report figures: card, report_date, metric, value."""
    return spark.read.schema(_CARDS_TABLE_SCHEMA).parquet(path).select(
        *REPORT_CARDS_SCHEMA.fieldNames()
    )


def publish_report_cards(cards: DataFrame, path: str) -> None:
    """Publish card figures keyed by (card, report_date); a rerun replaces that key's rows."""
    _overwrite_partitions(
        cards.select(*REPORT_CARDS_SCHEMA.fieldNames()), path, "report_date", "card"
    )


def write_event_log(events: DataFrame, is_sound: Column, log_path: str, quarantine_path: str) -> None:
    """Write sound events into the log and the others into the quarantine table.

    Both have a partition for every day of the events, so that writing a day again replaces it in
    both. One marker row of NULLs in each partition sees to that where a day has no events left."""
    names = EVENT_LOG_SCHEMA.fieldNames()
    events = events.select(*names, is_sound.alias("sound"), F.to_date("time").alias("event_date"))
    ensure_checkpoint_dir(events.sparkSession)
    days = events.select("event_date").distinct().checkpoint()
    markers = days.select("event_date", *(F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_LOG_SCHEMA))
    for path, chosen in ((log_path, F.col("sound")), (quarantine_path, ~F.col("sound"))):
        rows = events.where(chosen).drop("sound").unionByName(markers)
        (
            rows.hint("rebalance", "event_date")  # splits a day that is large
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date")
            .parquet(path)
        )


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """The events of a log or quarantine table."""
    schema = T.StructType([*EVENT_LOG_SCHEMA, T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(path).where(F.col("source").isNotNull()).drop("event_date")
