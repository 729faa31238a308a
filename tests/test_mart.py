"""The mart on a hand-sized day: fan-out over devices, send-only and receive-only users,
and the two join modes."""

from __future__ import annotations

import pytest

from builders import at, feed_df, message_df
from feedpulse.operators.mart import build_daily_mart

T = at("2024-03-01 10:00:00")
FEED = [
    (T, 1, "view", "iOS", 1, 25),
    (T, 1, "view", "iOS", 1, 25),
    (T, 1, "like", "iOS", 1, 25),
    (T, 2, "view", "Android", 0, 30),
    (T, 2, "view", "iOS", 0, 30),
    (T, 3, "like", "Android", 1, 25),
    (T, 6, "view", "Android", 0, 30),
]
MESSAGES = [(T, 1, 2), (T, 1, 2), (T, 2, 1), (T, 4, 1), (T, 1, 5), (T, 6, 2)]

# (views, likes, messages_received, messages_sent, users_received, users_sent)
FULL = {
    ("os", "Android"): (2, 1, 3, 2, 2, 2),
    ("os", "iOS"): (3, 1, 5, 4, 4, 3),
    ("gender", "0"): (3, 0, 6, 3, 4, 3),
    ("age", "30"): (3, 0, 6, 3, 4, 3),
    ("gender", "1"): (2, 2, 2, 3, 2, 2),
    ("age", "25"): (2, 2, 2, 3, 2, 2),
    ("os", "unknown"): (0, 0, 1, 1, 1, 1),
    ("gender", "unknown"): (0, 0, 1, 1, 1, 1),
    ("age", "unknown"): (0, 0, 1, 1, 1, 1),
}
LEFT = {
    ("os", "Android"): (2, 1, 3, 1, 2, 1),
    ("os", "iOS"): (3, 1, 5, 4, 4, 3),
    ("gender", "0"): (3, 0, 6, 2, 4, 2),
    ("age", "30"): (3, 0, 6, 2, 4, 2),
    ("gender", "1"): (2, 2, 2, 3, 2, 2),
    ("age", "25"): (2, 2, 2, 3, 2, 2),
}


def _mart(spark, how):
    rows = build_daily_mart(feed_df(spark, FEED), message_df(spark, MESSAGES), how=how).collect()
    assert {r.event_date.isoformat() for r in rows} == {"2024-03-01"}
    return {(r.dimension, r.dimension_value): tuple(r)[3:] for r in rows}


@pytest.mark.parametrize("how,expected", [("full", FULL), ("left", LEFT)])
def test_hand_sized_mart(spark, how, expected):
    assert _mart(spark, how) == expected


def test_every_dimension_sums_to_the_same_totals(spark):
    mart = _mart(spark, "full")
    totals = {}
    for (dim, _), measures in mart.items():
        prev = totals.setdefault(dim, [0] * 6)
        totals[dim] = [a + b for a, b in zip(prev, measures)]
    assert totals["os"] == totals["gender"] == totals["age"]


def test_full_mart_without_fan_out_has_equal_sent_and_received_pairs(spark):
    # One device per user: every (sender, receiver) pair is counted once on each side.
    feed = [r for r in FEED if not (r[1] == 2 and r[3] == "iOS")]
    rows = build_daily_mart(feed_df(spark, feed), message_df(spark, MESSAGES)).collect()
    os_rows = [r for r in rows if r.dimension == "os"]
    assert sum(r.users_sent for r in os_rows) == sum(r.users_received for r in os_rows)


def test_date_range_keeps_the_first_midnight_and_drops_the_second(spark):
    feed = [
        (at("2024-03-01 00:00:00"), 1, "view", "iOS", 1, 25),
        (at("2024-03-02 00:00:00"), 1, "view", "iOS", 1, 25),
    ]
    rows = build_daily_mart(
        feed_df(spark, feed),
        message_df(spark, []),
        start=at("2024-03-01 00:00:00"),
        end=at("2024-03-02 00:00:00"),
    ).collect()
    assert {r.event_date.isoformat() for r in rows} == {"2024-03-01"}
    assert all(r.views == 1 for r in rows)
