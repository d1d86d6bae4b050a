"""Exact quantiles for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task, and a full sort
shuffles every row. This module first builds a histogram of value ranges. Only the ranges that
contain a target rank are rescanned and subdivided, until they are small enough to count each
distinct value. Only histograms are shuffled, never input rows, and because no step uses
sampling, task retries are deterministic.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    isnan,
    least,
    lit,
    signum,
    sqrt,
    when,
)

from epiloom.operators.scaling import (
    broadcast_if_small,
    checkpoint_with_metrics,
    join_null_safe,
)

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Bands are equal-width buckets of a value's 256th root. Each spans about 8% of a typical value's
# magnitude, and there are at most about 100,000 of them.
_SQUARE_ROOTS = 8
_BANDS_PER_UNIT = 3072
_SPLITS = 4096


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float] = QUARTILES,
    weight: str | None = None,
    task_rows: int = 1_000_000,
) -> DataFrame:
    """Return one row per group that has values, with one quantile column per entry of ``fractions``.

    Quantile p lies at position p * (n - 1) of the sorted values, interpolated linearly.
    Null and NaN are ignored. ``weight`` optionally names a column of frequency weights.
    """
    v = col("v")
    values = df.select(
        *keys,
        col(value).cast("double").alias("v"),
        (col(weight) if weight else lit(1)).alias("w"),
        coalesce(relative_band(col(value).cast("double")), lit(0)).alias("band"),
    ).filter(v.isNotNull() & ~isnan(v))
    ranges = (
        values.groupBy(*keys, "band")
        .agg(*_range_summary())
        .withColumns(
            {"below": lit(0), "total": F.sum("n").over(Window.partitionBy(*keys))}
        )
    )
    is_unresolved = col("low") < col("high")
    ranges = _select_quantile_ranges(ranges, keys, fractions)
    while True:
        ranges, metrics = checkpoint_with_metrics(
            ranges, largest=F.max(when(is_unresolved, col("n")))
        )
        if metrics["largest"] is None:
            break
        is_final_pass = metrics["largest"] <= task_rows
        subrange_key = (
            v
            if is_final_pass
            else floor((v - col("low")) / (col("high") - col("low")) * _SPLITS)
        )
        unresolved_ranges = broadcast_if_small(
            ranges.filter(is_unresolved), metrics["bytes"]
        )
        subranges = (
            join_null_safe(values, unresolved_ranges, [*keys, "band"])
            .filter(v.between(col("low"), col("high")))
            .groupBy(*keys, "band", "below", "total", subrange_key.alias("part"))
            .agg(*_range_summary())
            .drop("part")
        )
        ranges = ranges.filter(~is_unresolved).unionByName(
            _select_quantile_ranges(subranges, keys, fractions)
        )
        if is_final_pass:
            break
    return ranges.groupBy(*keys).agg(
        *(_interpolate(fraction).alias(name) for name, fraction in fractions.items())
    )


def relative_band(v: Column) -> Column:
    """Return a band index that is monotonically non-decreasing in ``v``. Infinity gets its own band."""
    # Square roots are several times faster than a logarithm. The 256th root of any finite double is below 17.
    root = F.abs(v)
    for _ in range(_SQUARE_ROOTS):
        root = sqrt(root)
    return (signum(v) * least(root, lit(17.0)) * _BANDS_PER_UNIT).cast("int")


def _range_summary() -> list[Column]:
    return [F.sum("w").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")]


def _select_quantile_ranges(
    subranges: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute each subrange's starting rank and keep the subranges that contain a target rank."""
    window = Window.partitionBy(*keys, "below").orderBy("low")
    ranked = subranges.withColumn(
        "below", col("below") + F.sum("n").over(window) - col("n")
    )
    conditions = [
        _contains_rank(round_fn, p)
        for p in fractions.values()
        for round_fn in (floor, ceil)
    ]
    return ranked.filter(functools.reduce(operator.or_, conditions))


def _contains_rank(round_fn, fraction: float) -> Column:
    rank = round_fn((col("total") - 1) * fraction)
    return (rank >= col("below")) & (rank < col("below") + col("n"))


def _interpolate(fraction: float) -> Column:
    low, high = (
        F.max(when(_contains_rank(round_fn, fraction), col("low")))
        for round_fn in (floor, ceil)
    )
    position = (F.max("total") - 1) * fraction
    weight = position - floor(position)
    return when(low == high, low).otherwise(low * (1 - weight) + high * weight)
