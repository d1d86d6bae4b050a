"""Filter and label indicators, and format their values for chart labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, format_number, lit, replace, when

from epiloom.schema import FEMALE_CASES, MALE_CASES

SEX_LABELS = {MALE_CASES: "male", FEMALE_CASES: "female"}


def indicator_is(name: str) -> Column:
    return col("indicator") == name


def indicator_in(names: Sequence[str]) -> Column:
    return col("indicator").isin(*names)


def indicator_not_in(names: Sequence[str]) -> Column:
    """Return true if the indicator is not in ``names``. Unlike SQL's NOT IN, this keeps null indicators."""
    return col("indicator").isNull() | ~indicator_in(names)


def indicator_label(labels: Mapping[str, str] = SEX_LABELS) -> Column:
    """Look up the display label by indicator name, never by position, falling back to the name itself."""
    label_exprs = [when(indicator_is(name), label) for name, label in labels.items()]
    return coalesce(*label_exprs, col("indicator"))


def format_decimal(
    value: Column | str, decimals: int = 0, thousands: bool = False
) -> Column:
    """Format a number with fixed decimals, half-even rounding and optional comma thousands separators."""
    text = replace(format_number(value, decimals), lit("∞"), lit("inf"))
    return text if thousands else replace(text, lit(","))
