"""Rounding, NULL replacement and overflow-checked decimal casts for money amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round half away from zero on the value's shortest decimal form (``round``, not ``bround``)."""
    return F.round(c, places)


def coalesce_zero(c: Column) -> Column:
    """The value, or 0.0 when it is NULL."""
    return F.coalesce(c, F.lit(0.0))


def to_decimal_checked(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Cast to ``decimal(precision, scale)``, failing the query when the value does not fit.

    The bound is checked explicitly so that an overflow raises even when the session runs with
    ANSI mode off (where a plain cast would silently give NULL). NULL stays NULL.
    """
    bound = 10 ** (precision - scale)
    target = f"decimal({precision},{scale})"
    rounded = F.round(c, scale)
    return (
        F.when(F.abs(rounded) >= F.lit(bound),
               F.raise_error(F.concat(F.lit(f"value does not fit {target}: "), c.cast("string"))))
        .otherwise(rounded)
        .cast(target)
    )
