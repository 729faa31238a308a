"""Text built from numbers: fixed two-decimal figures and alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def two_decimals(x: str | Column) -> Column:
    """A number rounded to two places (halves away from zero), printed with exactly two
    decimals, e.g. ``60.00``. NULL stays NULL."""
    return F.round(_col(x), 2).cast("decimal(38,2)").cast("string")


def alert_message(
    metric: str | Column = "metric",
    value: str | Column = "value",
    change: str | Column = "change",
) -> Column:
    """Alert text: the metric, its current value and the change from the previous bucket::

        Metric views:
        Current value 60.00
        Change from previous value 361.54%

    The change reads ``n/a`` when it is undefined.
    """
    change_text = F.coalesce(
        F.concat(two_decimals(_col(change) * F.lit(100.0)), F.lit("%")), F.lit("n/a")
    )
    return F.concat(
        F.lit("Metric "),
        _col(metric),
        F.lit(":\nCurrent value "),
        F.coalesce(two_decimals(value), F.lit("n/a")),
        F.lit("\nChange from previous value "),
        change_text,
    )
