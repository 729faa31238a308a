"""Default parameters of the jobs.

Each job takes these as keyword arguments; the defaults are the settings the analytics team
runs with.
"""

from __future__ import annotations

from datetime import timedelta

# Width of an alert bucket, in minutes.
BUCKET_MINUTES = 15

# Detector: quartiles come from the N preceding buckets; fences lie A interquartile ranges out.
DETECTOR_WINDOW = 5
IQR_MULTIPLIER = 4.0

# Decimal places both sides are rounded to before a value is compared with its band, so that
# floating-point noise from averaging fences cannot decide a verdict.
COMPARE_PLACES = 9

# The five alert metrics, in report order.
ALERT_METRICS = ("users_feed", "views", "likes", "ctr", "messages")

# Profile attributes the mart is summed by, in the order the wide table is unpivoted.
DIMENSIONS = ("age", "os", "gender")

# Label of a missing attribute value in the mart.
UNKNOWN = "unknown"

# The six mart measures, in stored column order.
MART_MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)

# Message measures of a user-day.
MESSAGE_MEASURES = ("messages_received", "messages_sent", "users_received", "users_sent")

# How long after a bucket or day ends the streaming jobs still accept its rows.
ALLOWED_LATENESS = timedelta(hours=1)

# Size of the HLL sketches that estimate distinct message peers: 2^14 slots, about 0.8%
# relative standard error on large counts; small counts are kept as exact lists.
PEER_SKETCH_LG_K = 14

# Days in the morning report's week (D-7 .. D-1).
REPORT_DAYS = 7

# Default run times when a job is called without ``as_of``: the scheduled runs of the
# archived November 2025 period (morning reports at 08:00, one 15-minute alert run).
# Pass ``as_of`` for any other run.
FEED_REPORT_AS_OF = "2025-12-01 08:00:00"
MESSENGER_REPORT_AS_OF = "2025-11-05 08:00:00"
ALERT_RUN_AS_OF = "2025-11-30 12:40:00"
MART_LOAD_AS_OF = "2025-11-05 16:20:00"

# First and last poll of the alert backtest: every quarter hour of the archived period.
REPLAY_FIRST_POLL = "2025-11-03 00:15:00"
REPLAY_LAST_POLL = "2025-12-01 00:00:00"

# A visit to the feed ends when a user does nothing there for longer than this.
SESSION_PAUSE_MINUTES = 30

# Minutes after the end of a bucket at which arrivals are counted: an alert run at once, one run
# later, the lateness that streams allow, and up to three days.
ARRIVAL_WAITS = (0, 15, 60, 240, 1440, 4320)

# Parameters that the detector is backtested with.
TUNING_MULTIPLIERS = (2, 3, 4, 5, 6)
TUNING_WINDOWS = (3, 5, 7, 9)

# The run before MART_REFRESH_AS_OF that refreshed the mart with late events, and that run.
MART_REFRESH_SINCE = "2025-11-05 16:20:00"
MART_REFRESH_AS_OF = "2025-11-06 16:20:00"
