"""The alert backtest on a few made-up rows: what each poll sees, and buckets judged twice."""

from __future__ import annotations

from datetime import timedelta

from builders import at, feed_df, message_df
from feedpulse.plans import replay


def _at_polls(spark, feed, messages, first, last):
    seen = replay.bucket_metrics_at_polls(feed_df(spark, feed), message_df(spark, messages), at(first), at(last))
    return {(r["poll_time"].strftime("%d %H:%M"), r["ts"].strftime("%d %H:%M")): (r["users_feed"], r["views"], r["likes"], r["messages"]) for r in seen.collect()}


def test_each_poll_sees_only_what_had_arrived(spark):
    view = lambda time, user, received: (at(time), user, "view", "iOS", 0, 20, at(received))
    feed = [
        view("2025-11-03 10:01", 1, "2025-11-03 10:02"),
        view("2025-11-03 10:03", 1, "2025-11-03 10:20"),  # late, from a user seen before
        view("2025-11-03 10:04", 2, "2025-11-03 10:45"),  # received at a poll, so seen by the next
        view("2025-11-03 10:05", 3, "2025-11-05 09:00"),  # after the lookback has dropped the day
    ]
    messages = [(at("2025-11-03 10:01"), 1, 2, at("2025-11-03 10:16"))]
    seen = _at_polls(spark, feed, messages, "2025-11-03 10:00", "2025-11-05 12:00")
    bucket = "03 10:00"
    assert ("03 10:15", bucket) not in seen  # no message had arrived
    assert seen["03 10:30", bucket] == seen["03 10:45", bucket] == (1, 2, 0, 1)
    assert seen["03 11:00", bucket] == seen["04 23:45", bucket] == (2, 3, 0, 1)
    assert len(seen) == 2 + 4 * 37 and max(poll for poll, _ in seen) == "04 23:45"


def test_a_bucket_is_judged_again_when_newer_ones_stay_empty(spark):
    start = at("2025-11-03 10:00")
    feed, messages = [], []
    for i in range(9):
        time = start + timedelta(minutes=15 * i)
        users = 40 if i == 8 else 5 + i % 2
        feed += [(time, user, "view", "iOS", 0, 20) for user in range(users)]
        messages.append((time, 1, 2))
    found = replay.replay_alerts(feed_df(spark, feed), message_df(spark, messages), start, at("2025-11-03 12:45"))
    polls = sorted((r["poll_time"].strftime("%H:%M"), r["ts"].strftime("%H:%M"), r["value"]) for r in found.where("metric = 'views'").collect())
    assert polls == [(poll, "12:00", 40.0) for poll in ("12:15", "12:30", "12:45")]
