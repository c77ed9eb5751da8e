"""Null-aware predicates.

A compliance flag must never be null: a null operand means "not flagged".
Membership tests compare exactly, so case and white space matter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_list(col: Column, values: Iterable[str]) -> Column:
    """True when ``col`` is exactly one of ``values``; false for null."""
    values = list(values)
    if not values:
        return F.lit(False)
    return F.coalesce(col.isin(values), F.lit(False))


def not_exactly(col: Column, value: str) -> Column:
    """True unless ``col`` equals ``value``; a null counts as different."""
    return ~col.eqNullSafe(F.lit(value))


def known_key(marker: Column) -> Column:
    """Turn the marker column of a left join into a non-null boolean."""
    return F.coalesce(marker, F.lit(False))
