"""Amount rules: cost floors, signs and the unit price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_at_zero(c: Column | str) -> Column:
    """NULL or negative becomes 0."""
    return F.coalesce(F.greatest(_col(c), F.lit(0)), F.lit(0))


def magnitude(c: Column | str) -> Column:
    return F.abs(_col(c))


def unit_price(sales: Column | str, quantity: Column | str) -> Column:
    """Sales over quantity, rounded half up to cents as ``decimal(10,2)``; NULL when sales is NULL
    or quantity is 0 or NULL. The decimal division is exact before rounding."""
    s, q = _col(sales), _col(quantity)
    return F.when(q != F.lit(0), F.round(s / q, 2)).cast("decimal(10,2)")
