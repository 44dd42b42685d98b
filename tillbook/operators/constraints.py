"""Key, NOT NULL, length and missing-value checks.

Each check returns the violating rows or groups as a DataFrame; :func:`enforce`
turns a non-empty result into an error, standing in for a rejected constraint.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised by :func:`enforce` when a check finds violations."""


def key_violations(df: DataFrame, keys: list[str], count_col: str = "row_count") -> DataFrame:
    """Key groups that are NULL in any part or occur more than once.

    NULLs group with NULLs.  One row per violating key value with its row count.
    """
    any_null = reduce(or_, [F.col(k).isNull() for k in keys])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
              .where(any_null | (F.col(count_col) > 1)))


def breaks_not_null(col: str, as_type: str | None = None) -> Column:
    """True where ``col`` is NULL, or cannot be converted to ``as_type`` if that is given."""
    return (F.col(col) if as_type is None else F.col(col).try_cast(as_type)).isNull()


def not_null_violations(df: DataFrame, cols: list[str], as_type: str | None = None) -> DataFrame:
    """Rows with a NULL in any of ``cols``.

    With ``as_type`` (for example ``int``), a value that cannot be converted to
    that type (unreadable text, out of range) also violates, as it would when
    the column is narrowed to ``as_type NOT NULL``.
    """
    return df.where(reduce(or_, [breaks_not_null(c, as_type) for c in cols]))


def length_violations(df: DataFrame, col: str, max_len: int = 20) -> DataFrame:
    """Rows whose text in ``col`` has more than ``max_len`` characters (NULL passes)."""
    return df.where(F.char_length(F.col(col)) > max_len)


def is_blank(col: str) -> Column:
    """Empty text or text made only of space characters."""
    return F.col(col).rlike(r"^ *\z")


def missing_values(df: DataFrame, cols: list[str] | None = None,
                   blank_cols: list[str] | None = None) -> DataFrame:
    """Rows with a NULL in any of ``cols`` (default all), or a blank in ``blank_cols``."""
    cols = cols or df.columns
    cond = reduce(or_, [F.col(c).isNull() for c in cols])
    for c in blank_cols or []:
        cond = cond | is_blank(c)
    return df.where(cond)


def enforce(violations: DataFrame, what: str) -> None:
    """Raise :class:`ConstraintViolation` if ``violations`` has any row."""
    if not violations.isEmpty():
        raise ConstraintViolation(f"constraint violated: {what}")
