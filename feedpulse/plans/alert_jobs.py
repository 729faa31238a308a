"""Alert jobs: 15-minute metrics, the detector's bands and verdicts, and alert publishing.

History jobs run the detector over every bucket of the tables. The alert run (``as_of``)
reads only its lookback, from midnight of the previous day up to the start of the current,
still open bucket; that range filters the raw timestamps and reaches both Parquet scans.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.defaults import (
    ALERT_METRICS,
    ALERT_RUN_AS_OF,
    DETECTOR_WINDOW,
    IQR_MULTIPLIER,
    TUNING_MULTIPLIERS,
    TUNING_WINDOWS,
)
from feedpulse.functions.time import alert_lookback, in_time_range, parse_as_of, ts_literal
from feedpulse.operators import buckets as bucket_ops
from feedpulse.operators import detector, segments
from feedpulse.plans import inputs
from feedpulse.session import ensure_checkpoint_dir, work_dir
from feedpulse.sources.results import publish_alert_verdicts, publish_newest_verdicts, read_alerts

OS_KEYS = ("os",)


def messages_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent per 15-minute bucket."""
    return bucket_ops.messages_per_bucket(inputs.messages(spark, data_dir))


def feed_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed users, views, likes and CTR per 15-minute bucket."""
    return bucket_ops.feed_per_bucket(inputs.feed(spark, data_dir))


def bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five alert metrics per bucket with both feed rows and messages."""
    return bucket_ops.bucket_metrics(inputs.feed(spark, data_dir), inputs.messages(spark, data_dir))


def bucket_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets with feed rows but no messages or the reverse: the ones alerts cannot see."""
    return bucket_ops.bucket_gaps(inputs.feed(spark, data_dir), inputs.messages(spark, data_dir))


def bucket_metrics_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket metrics with the feed measures split by operating system."""
    return bucket_ops.bucket_metrics(
        inputs.feed(spark, data_dir), inputs.messages(spark, data_dir), keys=OS_KEYS
    )


def _long(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ()) -> DataFrame:
    buckets = bucket_ops.bucket_metrics(
        inputs.feed(spark, data_dir), inputs.messages(spark, data_dir), keys=keys
    )
    return bucket_ops.metrics_to_long(buckets, keys)


def bucket_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (metric, ts, value) series per alert metric."""
    return _long(spark, data_dir)


def rolling_quartile_bands(
    spark: SparkSession, data_dir: str, n: int = DETECTOR_WINDOW, a: float = IQR_MULTIPLIER
) -> DataFrame:
    """Quartiles and raw fences of every bucket from its ``n`` predecessors."""
    return detector.rolling_quartile_bands(_long(spark, data_dir), n=n, a=a)


def smoothed_bands(
    spark: SparkSession, data_dir: str, n: int = DETECTOR_WINDOW, a: float = IQR_MULTIPLIER
) -> DataFrame:
    """The centred (charted) band around every bucket."""
    return detector.smoothed_bands(_long(spark, data_dir), n=n, a=a)


def bucket_relative_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bucket against the previous bucket of its metric."""
    return detector.relative_changes(_long(spark, data_dir))


def alert_history(
    spark: SparkSession, data_dir: str, n: int = DETECTOR_WINDOW, a: float = IQR_MULTIPLIER
) -> DataFrame:
    """Every anomaly over the whole history, judged without looking ahead."""
    return detector.alert_history(_long(spark, data_dir), n=n, a=a)


def alert_history_by_os(
    spark: SparkSession, data_dir: str, n: int = DETECTOR_WINDOW, a: float = IQR_MULTIPLIER
) -> DataFrame:
    """Anomaly history of each operating system's own metric series."""
    return detector.alert_history(_long(spark, data_dir, OS_KEYS), keys=OS_KEYS, n=n, a=a)


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert text for every anomaly in the history."""
    return detector.with_message(alert_history(spark, data_dir)).select("metric", "ts", "message")


def alert_summary_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies per day and metric, split into spikes and drops."""
    return detector.alert_summary_by_day(alert_history(spark, data_dir))


def alert_noise_by_hour(
    spark: SparkSession, data_dir: str, n: int = DETECTOR_WINDOW, a: float = IQR_MULTIPLIER
) -> DataFrame:
    """How often each metric alerts at each hour of the day, next to how wide its band is."""
    judged = detector.judge_series(_long(spark, data_dir), n=n, a=a, centred=False)
    return detector.alert_noise_by_hour(judged)


def alert_segment_breakdown(
    spark: SparkSession, data_dir: str, n: int = DETECTOR_WINDOW, a: float = IQR_MULTIPLIER
) -> DataFrame:
    """Who caused each feed anomaly: its metric per os, gender and age, now and a bucket earlier."""
    ensure_checkpoint_dir(spark)
    alerts = detector.alerts_with_previous_bucket(_long(spark, data_dir), n=n, a=a).checkpoint()
    return segments.explain_alerts(inputs.feed(spark, data_dir), alerts)


def _lookback_judged(
    spark: SparkSession,
    data_dir: str,
    as_of: str | datetime,
    n: int,
    a: float,
    centred: bool,
) -> DataFrame:
    start, end = alert_lookback(parse_as_of(as_of))
    window = in_time_range("time", start, end)
    buckets = bucket_ops.bucket_metrics(
        inputs.feed(spark, data_dir).where(window),
        inputs.messages(spark, data_dir).where(window),
    )
    return detector.judge_series(bucket_ops.metrics_to_long(buckets), n=n, a=a, centred=centred)


def latest_bucket_verdicts(
    spark: SparkSession,
    data_dir: str,
    as_of: str | datetime = ALERT_RUN_AS_OF,
    n: int = DETECTOR_WINDOW,
    a: float = IQR_MULTIPLIER,
) -> DataFrame:
    """The verdict on the newest closed bucket of every metric, alerting or not."""
    judged = _lookback_judged(spark, data_dir, as_of, n, a, centred=False)
    return detector.latest_rows(judged).select(
        "metric", "ts", "value", "low", "up", F.col("is_alert").cast("int").alias("is_alert")
    )


def metric_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: str | datetime = ALERT_RUN_AS_OF,
    n: int = DETECTOR_WINDOW,
    a: float = IQR_MULTIPLIER,
) -> DataFrame:
    """The 15-minute alert run: zero to five alerts on the newest closed bucket."""
    judged = _lookback_judged(spark, data_dir, as_of, n, a, centred=False)
    alerts = detector.latest_rows(judged).where(F.col("is_alert"))
    return detector.with_message(alerts.select(*detector.ALERT_COLUMNS))


def alert_context_series(
    spark: SparkSession,
    data_dir: str,
    as_of: str | datetime = ALERT_RUN_AS_OF,
    n: int = DETECTOR_WINDOW,
    a: float = IQR_MULTIPLIER,
) -> DataFrame:
    """The data behind each alert's chart: the alerting metric's value and centred band over
    the whole lookback."""
    charted = _lookback_judged(spark, data_dir, as_of, n, a, centred=True)
    alerting = metric_alerts(spark, data_dir, as_of, n, a).select("metric")
    return charted.join(alerting, "metric", "left_semi").select("metric", "ts", "value", "low", "up")


def _stored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bucket metrics, computed once for jobs that use them several times."""
    ensure_checkpoint_dir(spark)
    return bucket_metrics(spark, data_dir).checkpoint()


def alert_incidents(
    spark: SparkSession, data_dir: str, n: int = DETECTOR_WINDOW, a: float = IQR_MULTIPLIER
) -> DataFrame:
    """Anomalies grouped into incidents: one row for each run of successive disturbed buckets."""
    series = _stored_series(spark, data_dir)
    return detector.alert_incidents(series, detector.alert_history(bucket_ops.metrics_to_long(series), n=n, a=a))


def detector_tuning(
    spark: SparkSession,
    data_dir: str,
    multipliers: tuple[float, ...] = TUNING_MULTIPLIERS,
    windows: tuple[int, ...] = TUNING_WINDOWS,
) -> DataFrame:
    """How often the detector would have alerted with other parameters."""
    series = _stored_series(spark, data_dir)
    return detector.detector_tuning(bucket_ops.metrics_to_long(series), multipliers, windows)


def _series_of_period(
    spark: SparkSession, data_dir: str, start: datetime, end: datetime | None, before: int
) -> DataFrame:
    """The bucket metrics from ``start`` to ``end``, and at least the ``before`` buckets ahead of
    them. Buckets can be missing, so the scan goes back twice as far until it has found enough, or
    until the tables begin."""
    feed, messages = inputs.feed(spark, data_dir), inputs.messages(spark, data_dir)
    back = timedelta(hours=6)
    while True:
        window = in_time_range("time", start - back, end)
        series = bucket_ops.bucket_metrics(feed.where(window), messages.where(window))
        series = series.checkpoint()
        older = in_time_range("time", None, start - back)
        if series.where(F.col("ts") < ts_literal(start)).count() >= before or feed.where(older).isEmpty() or messages.where(older).isEmpty():
            return series
        back *= 2


def publish_alerts(
    spark: SparkSession,
    data_dir: str,
    alerts_path: str | None = None,
    n: int = DETECTOR_WINDOW,
    a: float = IQR_MULTIPLIER,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
) -> DataFrame:
    """Publish the verdicts on all buckets from ``start`` to ``end`` (whole quarter hours, end
    exclusive) into the alerts table, which then holds no other alerts of that period. Only the
    period and the few buckets that its first verdicts depend on are read; without ``start`` that is
    the whole history. Returns the published alerts."""
    path = alerts_path or work_dir(spark, "alerts")
    start, end = (None if moment is None else parse_as_of(moment) for moment in (start, end))
    if start is None:
        window = in_time_range("time", None, end)
        series = bucket_ops.bucket_metrics(inputs.feed(spark, data_dir).where(window), inputs.messages(spark, data_dir).where(window))
    else:
        ensure_checkpoint_dir(spark)
        series = _series_of_period(spark, data_dir, start, end, n + n // 2 + 1)
    judged = detector.judge_series(bucket_ops.metrics_to_long(series), n=n, a=a, centred=False)
    verdicts = detector.with_message(judged.where(in_time_range("ts", start, end)))
    publish_alert_verdicts(spark, verdicts, path, (start, end), ALERT_METRICS)
    return read_alerts(spark, path)


def publish_alert_run(
    spark: SparkSession,
    data_dir: str,
    alerts_path: str,
    as_of: str | datetime = ALERT_RUN_AS_OF,
    n: int = DETECTOR_WINDOW,
    a: float = IQR_MULTIPLIER,
) -> DataFrame:
    """The 15-minute alert run, published into the alerts table; repeating a run changes nothing.
    Returns the whole table."""
    newest = detector.latest_rows(_lookback_judged(spark, data_dir, as_of, n, a, centred=False))
    start, end = alert_lookback(parse_as_of(as_of))
    publish_newest_verdicts(spark, detector.with_message(newest), start, end, alerts_path)
    return read_alerts(spark, alerts_path)
