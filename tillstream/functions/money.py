"""Money helpers.  Amounts are decimal(18,2); rounding is half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.sources.schemas import MONEY


def money(c: Column) -> Column:
    """Cast to decimal(18,2) (sums widen to decimal(28,2); results are cast back)."""
    return c.cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact decimal sum, 0.00 when there is nothing to add."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def average(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero, 0 when ``count`` is 0."""
    q = F.try_divide(total.cast("decimal(28,2)"), count.cast("decimal(20,0)"))
    r = F.round(F.coalesce(q, F.lit(0)), scale)
    return r.cast(MONEY) if scale == 2 else r


def whole(c: Column) -> Column:
    """Round to a whole number, halves away from zero, as bigint."""
    return F.round(c, 0).cast("bigint")


def money_text(c: Column, scale: int = 0, prefix: str = "Rs. ") -> Column:
    """``Rs. 1234`` or ``Rs. 1234.50``: fixed decimals, no grouping, halves away from zero."""
    return F.concat(F.lit(prefix), F.round(c, scale).cast(f"decimal(20,{scale})").cast("string"))


def money_grouped(c: Column) -> Column:
    """Thousands separators and no trailing zeros, e.g. ``1,234.5``.

    Rounded first, because ``format_number`` on its own rounds halves to even.
    """
    return F.call_function("format_number", F.round(c, 2), F.lit("#,##0.##"))
