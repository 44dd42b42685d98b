"""Exact money arithmetic.

Raw prices and amounts arrive as doubles holding whole cents.  They are cast to
``decimal(10,2)`` (rounding half away from zero) before any arithmetic, so sums
and ratios are exact: a line's net is ``decimal(33,4)`` and its sums
``decimal(38,4)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type of every stored price, discount and ledger amount.
MONEY = "decimal(10,2)"


def to_money(col: str | Column) -> Column:
    """Cast to ``decimal(10,2)``; fails the job on a value that does not fit."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def try_money(col: str | Column) -> Column:
    """Cast to ``decimal(10,2)``, giving NULL where the value does not fit."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(MONEY)


def money_overflows(col: str | Column) -> Column:
    """True for a non-NULL value that cannot be stored as ``decimal(10,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & try_money(c).isNull()


def line_net(quantity: str = "quantity", price: str = "list_price",
             discount: str = "discount") -> Column:
    """Net value of an order line: quantity x line price x (1 - discount).

    Uses the price on the line, not the catalogue price.  With decimal(10,2)
    inputs the result is an exact ``decimal(33,4)``; a NULL discount gives NULL.
    """
    return F.col(quantity) * F.col(price) * (F.lit(1) - F.col(discount))
