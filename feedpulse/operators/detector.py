"""The interquartile-band anomaly detector.

For row ``i`` of a metric series (rows ordered by bucket; an absent bucket is skipped):

* ``q25``, ``q75``: 25th and 75th percentiles (linear interpolation) of rows ``i-n .. i-1``,
  defined only when all ``n`` rows exist and are non-NULL;
* raw fences ``up_raw = q75 + a*iqr`` and ``low_raw = q25 - a*iqr`` (``low_raw`` may be negative);
* the band: the mean of the defined raw fences over a few neighbouring rows. The *centred*
  band (rows ``i - n//2 .. i + (n-1)//2``) is what charts show; it looks ahead, so it cannot
  judge history. The *trailing* band (rows ``i - n//2 .. i``) uses no later row and equals the
  centred band on the newest row, so it reproduces the verdict each bucket got while newest.

A row alerts when its value is non-NULL, the band is defined and the value lies strictly
outside it, both sides rounded to 9 places first.

All windows of one series share one partitioning (series keys and metric) and one ordering
(``ts``), so the whole detector costs one shuffle and one sort. The series are per-bucket
aggregates, so a series holds one row per 15 minutes whatever the data volume; series keys
such as ``os`` spread independent series over tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.defaults import BUCKET_MINUTES, COMPARE_PLACES, DETECTOR_WINDOW, IQR_MULTIPLIER
from feedpulse.functions.ratios import ratio, relative_change
from feedpulse.functions.text import alert_message


def _series(keys: tuple[str, ...]) -> Window:
    return Window.partitionBy(*keys, "metric").orderBy("ts")


def quartile_fences(
    long: DataFrame,
    keys: tuple[str, ...] = (),
    n: int = DETECTOR_WINDOW,
    a: float | Column = IQR_MULTIPLIER,
) -> DataFrame:
    """Add ``q25, q75, iqr, up_raw, low_raw`` computed from each row's ``n`` predecessors. ``a`` may
    be one of the ``keys``, to try several values at once."""
    a = a if isinstance(a, Column) else F.lit(float(a))
    prior = _series(keys).rowsBetween(-n, -1)
    complete = F.count("value").over(prior) == F.lit(n)
    q25 = F.when(complete, F.percentile("value", 0.25).over(prior))
    q75 = F.when(complete, F.percentile("value", 0.75).over(prior))
    return (
        long.select(*keys, "metric", "ts", "value", q25.alias("q25"), q75.alias("q75"))
        .withColumn("iqr", F.col("q75") - F.col("q25"))
        .withColumn("up_raw", F.col("q75") + a * F.col("iqr"))
        .withColumn("low_raw", F.col("q25") - a * F.col("iqr"))
    )


def smooth_fences(
    fenced: DataFrame,
    keys: tuple[str, ...] = (),
    n: int = DETECTOR_WINDOW,
    centred: bool = True,
) -> DataFrame:
    """Add the band ``low, up``: the mean of the defined raw fences over neighbouring rows."""
    ahead = (n - 1) // 2 if centred else 0
    frame = _series(keys).rowsBetween(-(n // 2), ahead)
    return fenced.withColumn("up", F.avg("up_raw").over(frame)).withColumn(
        "low", F.avg("low_raw").over(frame)
    )


def _rounded(col: str) -> Column:
    return F.round(F.col(col), COMPARE_PLACES)


def spike() -> Column:
    """Value strictly above the band (NULL when undefined)."""
    return _rounded("value") > _rounded("up")


def drop() -> Column:
    """Value strictly below the band (NULL when undefined)."""
    return _rounded("value") < _rounded("low")


def outside_band() -> Column:
    """True when the value is defined and strictly outside a defined band; never NULL."""
    defined = F.col("value").isNotNull() & F.col("low").isNotNull() & F.col("up").isNotNull()
    return defined & F.coalesce(spike() | drop(), F.lit(False))


def with_previous(banded: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add the previous row's value and the undirected relative change to it."""
    return banded.withColumn("previous_value", F.lag("value").over(_series(keys))).withColumn(
        "change", relative_change("value", "previous_value")
    )


def judge_series(
    long: DataFrame,
    keys: tuple[str, ...] = (),
    n: int = DETECTOR_WINDOW,
    a: float = IQR_MULTIPLIER,
    centred: bool = False,
) -> DataFrame:
    """Every row of every series with its band, previous value, change and ``is_alert``."""
    banded = smooth_fences(quartile_fences(long, keys, n, a), keys, n, centred)
    return with_previous(banded, keys).withColumn("is_alert", outside_band())


def rolling_quartile_bands(
    long: DataFrame, keys: tuple[str, ...] = (), n: int = DETECTOR_WINDOW, a: float = IQR_MULTIPLIER
) -> DataFrame:
    """The raw band of every row: value, quartiles, IQR and raw fences."""
    return quartile_fences(long, keys, n, a).select(
        *keys, "metric", "ts", "value", "q25", "q75", "iqr", "up_raw", "low_raw"
    )


def smoothed_bands(
    long: DataFrame, keys: tuple[str, ...] = (), n: int = DETECTOR_WINDOW, a: float = IQR_MULTIPLIER
) -> DataFrame:
    """The centred band around every row, as charted."""
    banded = smooth_fences(quartile_fences(long, keys, n, a), keys, n, centred=True)
    return banded.select(*keys, "metric", "ts", "value", "low", "up")


def relative_changes(long: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Each row against the previous row of its series."""
    return with_previous(long, keys).select(*keys, "metric", "ts", "value", "previous_value", "change")


ALERT_COLUMNS = ("metric", "ts", "value", "low", "up", "previous_value", "change")


def alert_history(
    long: DataFrame, keys: tuple[str, ...] = (), n: int = DETECTOR_WINDOW, a: float = IQR_MULTIPLIER
) -> DataFrame:
    """Every alert over the whole history, each bucket judged by the trailing band as it was
    when it was the newest bucket."""
    return (
        judge_series(long, keys, n, a, centred=False)
        .where(F.col("is_alert"))
        .select(*keys, *ALERT_COLUMNS)
    )


def alerts_with_previous_bucket(
    long: DataFrame, n: int = DETECTOR_WINDOW, a: float = IQR_MULTIPLIER
) -> DataFrame:
    """The metric and bucket of every alert, and the bucket before it in the metric's series."""
    judged = judge_series(long, n=n, a=a, centred=False)
    return (
        judged.withColumn("previous_ts", F.lag("ts").over(_series(())))
        .where(F.col("is_alert"))
        .select("metric", "ts", "previous_ts")
    )


def with_message(alerts: DataFrame) -> DataFrame:
    """Add the human-readable alert text."""
    return alerts.withColumn("message", alert_message("metric", "value", "change"))


def latest_rows(judged: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The newest row of each series."""
    newest = F.max("ts").over(Window.partitionBy(*keys, "metric"))
    return (
        judged.withColumn("_newest", newest)
        .where(F.col("ts") == F.col("_newest"))
        .drop("_newest")
    )


def alert_summary_by_day(alerts: DataFrame) -> DataFrame:
    """Alerts per (UTC date, metric), split into spikes (above the band) and drops (below)."""
    return (
        alerts.groupBy(F.to_date("ts").alias("date"), "metric")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count_if(spike()).alias("spikes"),
            F.count_if(drop()).alias("drops"),
        )
        .select("date", "metric", "alerts", "spikes", "drops")
    )


def alert_noise_by_hour(judged: DataFrame) -> DataFrame:
    """Alerts, judged buckets, mean value and mean band width per metric and hour of day."""
    could_judge = F.col("value").isNotNull() & F.col("low").isNotNull() & F.col("up").isNotNull()
    seen = lambda column: F.when(could_judge, column)
    return (
        judged.groupBy("metric", F.hour("ts").alias("hour"))
        .agg(
            F.count_if(could_judge).alias("buckets"),
            F.count_if(could_judge & F.col("is_alert")).alias("alerts"),
            F.avg(seen(F.col("value"))).alias("mean_value"),
            F.avg(seen(F.col("up") - F.col("low"))).alias("mean_band_width"),
        )
        .select(
            "metric", "hour", "buckets", "alerts",
            F.try_divide("alerts", "buckets").cast("double").alias("alert_rate"),
            "mean_value", "mean_band_width",
        )
    )


def alert_incidents(series: DataFrame, alerts: DataFrame) -> DataFrame:
    """Runs of successive buckets with alerts, whatever the metric.

    ``series`` has the ``ts`` of every bucket and ``alerts`` the alerts on them. A bucket missing from
    the series ends no run. All rows are per bucket, so one task can order them."""
    disturbed = alerts.groupBy("ts").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(spike()).alias("spikes"), F.count_if(drop()).alias("drops"),
        F.collect_set("metric").alias("metrics"),
    )
    order = Window.orderBy("ts")
    placed = series.select("ts", F.row_number().over(order).alias("place")).join(disturbed, "ts")
    runs = placed.withColumn("run", F.col("place") - F.row_number().over(order))
    end = F.timestamp_micros(F.unix_micros(F.max("ts")) + BUCKET_MINUTES * 60_000_000)
    return runs.groupBy("run").agg(
        F.min("ts").alias("started_at"), end.alias("ended_at"), F.count(F.lit(1)).alias("buckets"),
        *(F.sum(c).alias(c) for c in ("alerts", "spikes", "drops")),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("metrics")))), ",").alias("metrics"),
    ).drop("run")


def detector_tuning(long: DataFrame, multipliers: tuple[float, ...], windows: tuple[int, ...]) -> DataFrame:
    """Alerts of each metric for every multiplier ``a`` and window length ``n`` of the detector."""
    value, up, low = (F.col(c).isNotNull() for c in ("value", "up", "low"))
    every = long.withColumn("a", F.explode(F.array(*map(F.lit, multipliers))))
    tried = []
    for n in windows:
        banded = smooth_fences(quartile_fences(every, ("a",), n, F.col("a")), ("a",), n, centred=False)
        counts = banded.groupBy("metric", "a").agg(
            F.count_if(value & up & low).alias("buckets"), F.count_if(spike()).alias("spikes"), F.count_if(drop()).alias("drops")
        )
        tried.append(counts.withColumn("n", F.lit(n)))
    alerts = F.col("spikes") + F.col("drops")
    return reduce(DataFrame.unionByName, tried).select(
        "metric", F.col("a").cast("int").alias("a"), "n", "buckets", alerts.alias("alerts"), "spikes", "drops", ratio(alerts, "buckets").alias("alert_rate")
    )
