"""Ratios and percentages.

An undefined ratio (zero or missing denominator) is NULL, never infinity or NaN, so it can
never trip an alert and never poisons an average.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def click_through_rate(likes: str | Column = "likes", views: str | Column = "views") -> Column:
    """Likes per view; may exceed 1."""
    return ratio(likes, views)


def sender_receiver_ratio(
    users_sent: str | Column = "users_sent", users_received: str | Column = "users_received"
) -> Column:
    """SRR: summed distinct recipients over summed distinct senders."""
    return ratio(users_sent, users_received)


def percent_of(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded to ``places`` decimals, halves away from zero.

    Computed exactly from non-negative integer counts: ``floor((2*s*n + d) / (2*d)) / 10^places``
    with ``s = 100 * 10^places``, using integer remainders so no binary fraction decides a tie.
    NULL when the denominator is 0 or NULL.
    """
    scale = 100 * 10**places
    num = _col(numerator).cast("long")
    den = _col(denominator).cast("long")
    top = num * F.lit(2 * scale) + den
    bottom = den * F.lit(2)
    whole = (top - F.pmod(top, bottom)) / bottom
    return F.when(den != 0, whole / F.lit(float(10**places))).cast("double")


def relative_change(value: str | Column = "value", previous: str | Column = "previous_value") -> Column:
    """``|1 - value / previous|``: the size of a change, without its direction.

    NULL when either side is NULL or the previous value is 0.
    """
    return F.abs(F.lit(1.0) - ratio(value, previous))
