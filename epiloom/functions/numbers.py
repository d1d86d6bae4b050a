"""Predicates on double columns that treat NaN as missing. Spark orders NaN above every number."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, nanvl


def nan_to_null(name: str) -> Column:
    """Replace NaN with null, preserving the column name."""
    return nanvl(name, lit(None).cast("double")).alias(name)


def is_present(name: str) -> Column:
    return col(name).isNotNull() & ~isnan(name)


def is_positive(name: str) -> Column:
    return (col(name) > 0) & ~isnan(name)


def is_finite(name: str) -> Column:
    return (col(name) > -math.inf) & (col(name) < math.inf)


def is_outside(name: str, low: float, high: float) -> Column:
    """Return true for values outside the inclusive range ``[low, high]``; false for null and NaN."""
    return is_present(name) & ~col(name).between(low, high)


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))
