"""Null-safe arithmetic and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so comparisons and aggregates skip it (in Spark NaN > 2 is true)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL for a zero or NULL divisor."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), F.when(d != 0, d.cast("double")))


def exact_sum(col: Column | str, scale: int = 6) -> Column:
    """Sum of doubles carried out in decimal arithmetic, then cast back.

    A decimal sum is exact and does not depend on row order or partitioning,
    so reruns and different cluster sizes give bit-identical totals. What a value
    has beyond ``scale`` digits, or beyond the range of a decimal, is summed as a
    double and added, so nothing is cut."""
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("double")
    exact = F.when(c.isNotNull(), F.coalesce(c.try_cast(f"decimal(38,{scale})"), F.lit(0).cast(f"decimal(38,{scale})")))
    return F.sum(exact).cast("double") + F.sum(c - exact.cast("double"))


def two_decimals(col: Column | str) -> Column:
    """Two-decimal text rounded half up on the shortest decimal form of the
    value (2.675 gives 2.68); ``N/A`` for NULL. No thousands separator."""
    c = F.col(col) if isinstance(col, str) else col
    dec = c.cast("string").try_cast("decimal(38,18)")
    text = F.coalesce(
        F.round(dec, 2).cast("decimal(38,2)").cast("string"),
        F.format_string("%.2f", c),
    )
    return F.when(c.isNull(), F.lit("N/A")).otherwise(text)
