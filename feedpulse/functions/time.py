"""Time expressions: UTC days, 15-minute buckets and run-time arithmetic.

Column expressions stay inside Spark's generated code. Run-time values (``as_of`` and the
ranges derived from it) are computed once in Python and enter plans as literals, so that
filters on raw timestamps reach the Parquet scan.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedpulse.defaults import BUCKET_MINUTES


def event_date(col: str | Column = "time") -> Column:
    """UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(col)


def bucket_start(col: str | Column = "time", minutes: int = BUCKET_MINUTES) -> Column:
    """Start of the bucket ``[start, start + minutes)`` holding a timestamp.

    Buckets start on multiples of ``minutes`` since the epoch, so 15-minute buckets start on
    the quarter hour. Exact to the microsecond.
    """
    width = minutes * 60 * 1_000_000
    micros = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def bucket_label(col: str | Column = "ts") -> Column:
    """Hour and minute of a bucket start as 24-hour ``HH:mm`` text."""
    return F.date_format(col, "HH:mm")


def parse_as_of(as_of: str | datetime | None) -> datetime:
    """The run timestamp as a naive UTC datetime; ``None`` reads the clock once."""
    if as_of is None:
        return datetime.now(timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(timezone.utc).replace(tzinfo=None)
        return as_of
    parsed = datetime.fromisoformat(as_of)
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(timezone.utc).replace(tzinfo=None)
    return parsed


def floor_to_bucket(moment: datetime, minutes: int = BUCKET_MINUTES) -> datetime:
    """Floor a naive UTC datetime to the start of its bucket."""
    midnight = datetime(moment.year, moment.month, moment.day)
    elapsed = moment - midnight
    width = timedelta(minutes=minutes)
    return midnight + width * (elapsed // width)


def day_start(day: date) -> datetime:
    """Midnight UTC at the start of ``day``."""
    return datetime(day.year, day.month, day.day)


def alert_lookback(as_of: datetime, minutes: int = BUCKET_MINUTES) -> tuple[datetime, datetime]:
    """Half-open time range the alert run reads: from midnight of the day before ``as_of`` up
    to the start of the current (still open) bucket."""
    start = day_start(as_of.date() - timedelta(days=1))
    return start, floor_to_bucket(as_of, minutes)


def report_week(as_of: datetime, days: int = 7) -> tuple[date, date]:
    """First and last date (inclusive) of the report window ``D-days .. D-1``."""
    today = as_of.date()
    return today - timedelta(days=days), today - timedelta(days=1)


def ts_literal(moment: datetime) -> Column:
    """A naive UTC datetime as a TIMESTAMP literal."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def from_micros(micros: int) -> datetime:
    """Microseconds since the epoch as a naive UTC datetime. Collected timestamps come in the
    driver's time zone, so moments leave Spark as microseconds."""
    return datetime(1970, 1, 1) + timedelta(microseconds=micros)


def in_time_range(col: str, start: datetime | None, end: datetime | None) -> Column:
    """``start <= col < end`` with either side optional; pushed down to Parquet scans."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= ts_literal(start))
    if end is not None:
        cond = cond & (F.col(col) < ts_literal(end))
    return cond
