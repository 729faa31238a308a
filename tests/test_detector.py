"""The interquartile-band detector on hand-sized series."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import detector

START = datetime(2024, 3, 1)


def _series(spark, values, metric="x", extra_key=None):
    rows = [
        (extra_key, metric, START + timedelta(minutes=15 * i), None if v is None else float(v))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "k int, metric string, ts timestamp, value double")


def _last(spark, values, n=5, a=4.0):
    judged = detector.judge_series(_series(spark, values).drop("k"), n=n, a=a, centred=False)
    return judged.orderBy(F.col("ts").desc()).first()


CASES = [
    ("spike", [10, 14, 12, 18, 16, 20, 13, 60], -13 / 3, 104 / 3, True),
    ("drop", [100, 102, 101, 103, 102, 101, 102, 50], 97, 106, True),
    ("flat", [5] * 8, 5, 5, False),
    ("zero-width band", [5] * 7 + [6], 5, 5, True),
    ("on the fence", [10, 14, 12, 18, 16, 32], -4, 32, False),
    ("just over", [10, 14, 12, 18, 16, 33], -4, 32, True),
    ("too short", [1, 1, 1, 1, 99], None, None, False),
    ("null in the frame", [10, 14, None, 18, 16, 99], None, None, False),
]


@pytest.mark.parametrize("name,values,low,up,alert", CASES, ids=[c[0] for c in CASES])
def test_last_row_verdict(spark, name, values, low, up, alert):
    row = _last(spark, values)
    if low is None:
        assert row.low is None and row.up is None
    else:
        assert row.low == pytest.approx(low)
        assert row.up == pytest.approx(up)
    assert row.is_alert is alert


def test_spike_quartiles_and_change(spark):
    values = [10, 14, 12, 18, 16, 20, 13, 60]
    bands = detector.rolling_quartile_bands(_series(spark, values).drop("k")).orderBy("ts").collect()
    assert [(r.q25, r.q75) for r in bands[5:]] == [(12, 16), (14, 18), (13, 18)]
    assert [r.up_raw for r in bands[5:]] == [32, 34, 38]
    last = _last(spark, values)
    assert last.change == pytest.approx(47 / 13)


def test_trailing_band_sees_what_the_centred_band_hides(spark):
    values = [5, 5, 5, 5, 5, 5, 5, 6, 30, 60]
    series = _series(spark, values).drop("k")
    trailing = detector.judge_series(series, centred=False).orderBy("ts").collect()[7]
    centred = detector.judge_series(series, centred=True).orderBy("ts").collect()[7]
    assert (trailing.low, trailing.up, trailing.is_alert) == (5, 5, True)
    assert centred.low == pytest.approx(4.2) and centred.up == pytest.approx(6)
    assert centred.is_alert is False


def test_even_window(spark):
    values = [10, 12, 14, 18, 1]
    bands = detector.rolling_quartile_bands(_series(spark, values).drop("k"), n=4).orderBy("ts").collect()
    assert (bands[4].q25, bands[4].q75) == (11.5, 15)


def test_verdict_on_each_prefix_equals_trailing_history(spark):
    # The newest row of every prefix, judged as the charted (centred) band judges it, gets
    # the same verdict as that row in the trailing-band history of the whole series.
    rng = random.Random(7)
    values = [rng.choice([None] + list(range(20, 40))) if i % 9 == 4 else rng.randint(20, 40) for i in range(40)]
    values[30] = 400
    prefixes = None
    for k in range(1, len(values) + 1):
        part = _series(spark, values[:k], extra_key=k)
        prefixes = part if prefixes is None else prefixes.unionByName(part)
    judged_prefixes = detector.latest_rows(
        detector.judge_series(prefixes, keys=("k",), centred=True), keys=("k",)
    )
    by_prefix = {r.ts: (r.is_alert, r.low, r.up) for r in judged_prefixes.collect()}
    history = detector.judge_series(_series(spark, values).drop("k"), centred=False).collect()
    assert any(r.is_alert for r in history)
    for r in history:
        alert, low, up = by_prefix[r.ts]
        assert alert == r.is_alert
        assert (low is None) == (r.low is None)
        if low is not None:
            assert low == pytest.approx(r.low) and up == pytest.approx(r.up)
