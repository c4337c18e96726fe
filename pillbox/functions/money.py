"""Exact money arithmetic as Column expressions.

All amounts stay decimal.  Percentages are applied by multiplying with 0.01
rather than dividing by 100, which keeps the result an exact decimal of a
known scale instead of a widened quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..catalog import PRICE, TOTAL


def _hundred() -> Column:
    return F.lit(100)


def _one_percent() -> Column:
    return F.lit(0.01).cast("decimal(3,2)")


def retail_price(wholesale: Column, markup_pct: Column) -> Column:
    """Wholesale price plus a percent markup, rounded to the cent, halves away
    from zero.  A missing markup leaves the wholesale price."""
    raw = wholesale * (_hundred() + F.coalesce(markup_pct, F.lit(0))) * _one_percent()
    return F.round(raw, 2).cast(PRICE)


def apply_discount(amount: Column, pct: Column, result_type=TOTAL) -> Column:
    """`amount` less `pct` percent, exact and unrounded; null when either is null."""
    return (amount * (_hundred() - pct) * _one_percent()).cast(result_type)


def round_half_up(amount: Column) -> Column:
    """Round to a whole number, halves towards +infinity, as the till's quote does."""
    return F.floor(amount + F.lit(0.5).cast("decimal(2,1)")).cast("bigint")
