"""Exact money arithmetic on decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_amount_cents(total_cents: Column, parts: Column) -> Column:
    """``round(total / parts)`` in whole cents, half away from zero, exactly.

    Works in integers so no intermediate decimal scale can cause a double
    rounding.
    """
    magnitude = F.abs(total_cents)
    remainder = F.pmod(magnitude, parts)
    quotient = ((magnitude - remainder) / parts).cast("bigint")
    rounded = quotient + F.when(remainder * 2 >= parts, 1).otherwise(0)
    return F.when(total_cents < 0, -rounded).otherwise(rounded)
