"""Column expressions shared by the operators."""

from feedpulse.functions.ratios import (
    click_through_rate,
    percent_of,
    ratio,
    relative_change,
    sender_receiver_ratio,
)
from feedpulse.functions.text import alert_message, two_decimals
from feedpulse.functions.time import (
    alert_lookback,
    bucket_label,
    bucket_start,
    event_date,
    floor_to_bucket,
    in_time_range,
    parse_as_of,
    report_week,
)

__all__ = [
    "alert_lookback",
    "alert_message",
    "bucket_label",
    "bucket_start",
    "click_through_rate",
    "event_date",
    "floor_to_bucket",
    "in_time_range",
    "parse_as_of",
    "percent_of",
    "ratio",
    "relative_change",
    "report_week",
    "sender_receiver_ratio",
    "two_decimals",
]
