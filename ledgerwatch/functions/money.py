"""Exact money arithmetic.

Amounts are doubles in the sources.  USD conversion rounds the double product
to cents half to even (0.125 -> 0.12, 1.015 -> 1.01, 0.545 -> 0.55), which is
``rint(x * 100) / 100``; Spark's ``round`` (half up) and ``bround`` (half even
on the decimal value) both give different cents on some products.

Totals are summed as integer cents so that the result does not depend on how
the rows are partitioned, and converted back to dollars once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(x: Column) -> Column:
    """Round a double to cents, half to even on the binary value."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def usd_cents(amount: Column, usd_rate: Column) -> Column:
    """USD value of ``amount`` at ``usd_rate`` as whole cents (bigint).

    Null when either operand is null.  The product is formed first and then
    scaled, so the cents equal those of ``round_cents(amount * usd_rate)``.
    """
    return F.rint(amount * usd_rate * F.lit(100.0)).cast("bigint")


def cents_of(amount_usd: Column) -> Column:
    """Whole cents of a dollar amount that is already rounded to cents."""
    return F.rint(amount_usd * F.lit(100.0)).cast("bigint")


def cents_to_usd(cents: Column) -> Column:
    """Dollars (double) from whole cents; null stays null."""
    return cents.cast("double") / F.lit(100.0)
