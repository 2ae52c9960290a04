"""Column expressions for arrays and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_elements(array_col: str) -> Column:
    """Remove nulls and duplicates from an array column. A null array becomes empty."""
    elements = F.array_except(array_col, F.array(F.lit(None)))
    return F.coalesce(elements, F.array())


def set_fingerprint(value_col: str) -> Column:
    """Aggregate a group of distinct values into an order-independent 128-bit fingerprint."""
    hashes = [F.hex(F.bit_xor(F.xxhash64(F.lit(seed), value_col))) for seed in (1, 2)]
    return F.concat_ws("-", *hashes)


def or_zero(name: str) -> Column:
    """Replace nulls, such as those from an outer join, with 0 and keep the column name."""
    return F.coalesce(name, F.lit(0)).alias(name)


def round_estimate(estimate: Column) -> Column:
    """Round to 8 decimal places to remove floating-point noise caused by summation order."""
    return F.round(estimate, 8)


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the truncated integer quotient, exact over the full BIGINT range."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the ceiling of ``dividend / divisor``, for positive values."""
    return int_div(dividend + divisor - 1, divisor)
