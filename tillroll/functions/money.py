"""Money arithmetic shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_revenue(quantity: str = "quantity", price: str = "price") -> Column:
    """Unrounded revenue of one priced row; null when the price is null."""
    return F.col(quantity) * F.col(price)


def money_total(c: Column | str) -> Column:
    """Sum rounded once to cents, halves away from zero; null if all are null."""
    return F.round(F.sum(c), 2)


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """Percent change from ``previous`` to ``current``, rounded to 2 places.

    0.0 whenever it is undefined: previous null or zero, or current null.
    """
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return F.coalesce(F.round(F.try_divide(cur - prev, prev) * 100, 2), F.lit(0.0))
