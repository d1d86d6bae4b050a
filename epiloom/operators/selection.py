"""Exact quantiles of whole columns in two passes, whatever their size or distribution.

The first pass, which the caller shares with its other aggregates, takes a rank sketch of each column.
That brackets every wanted rank between two values. The second counts the values inside the brackets
one by one, and keeps only the count and the extremes of each gap between them. That leaves about
one value in fifty, in the same order, and the quantiles are selected among these.

If the number of values is roughly known, the sketch takes only a million of them, so its cost does not grow.
The sketch is random, but the result is not: the counts prove whether a bracket holds its rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile,
    posexplode,
    rand,
    when,
)

from epiloom.operators.quantiles import QUARTILES, exact_quantiles
from epiloom.operators.scaling import checkpoint

# A sketch of this size misplaces a rank by under 0.14% of the count 99 times in 100. Brackets allow twice that.
_SKETCH_SIZE = 2048
_BRACKET_MARGIN = 0.003
# A random choice of this many values misplaces a rank about as much again, which the brackets still allow.
SKETCH_SAMPLE_SIZE = 1_000_000


def sample_for_sketch(
    name: str, n_values: int, sketched_values: int = SKETCH_SAMPLE_SIZE
) -> Column:
    """What a sketch needs of a column with about ``n_values``: a random share of them, and null for the others."""
    share = sketched_values / max(n_values, 1)
    return col(name) if share >= 1 else when(rand(0) < share, col(name))


def bracket_bounds(name: str, fractions: Mapping[str, float] = QUARTILES) -> Column:
    """An aggregate of a column of doubles without NaN: a lower and an upper value for each fraction in turn."""
    ranks = [
        min(max(fraction + side, 0.0), 1.0)
        for fraction in fractions.values()
        for side in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    sketch = kll_sketch_agg_double(name, _SKETCH_SIZE)
    return when(count(name) > 0, kll_sketch_get_quantile_double(sketch, lit(ranks)))


def limit_partitions(scan: DataFrame) -> DataFrame:
    """One task merges the sketches of all others, so tie their number to the cluster, not to the data."""
    return scan.coalesce(
        max(4 * scan.sparkSession.sparkContext.defaultParallelism, 1024)
    )


def select_quantiles(
    numbers: DataFrame,
    brackets: Mapping[str, Sequence[float]],
    fractions: Mapping[str, float] = QUARTILES,
    task_rows: int = 1_000_000,
) -> dict[str, list[float]]:
    """The quantiles, as ``exact_quantiles`` defines them, of each column that has ``bracket_ends``.

    ``numbers`` is read once. Only a column whose brackets turn out wrong is read again, by histograms.
    """
    if not brackets:
        return {}
    cells = numbers.select(posexplode(array(*brackets)).alias("position", "value"))
    cells = cells.filter(col("value").isNotNull())
    is_bracketed = col("zone") % 2 == 1
    ranges = checkpoint(
        cells.withColumn("zone", _bucket_index(list(brackets.values())))
        .groupBy(
            "position",
            "zone",
            when(is_bracketed, col("value")).otherwise(0.0).alias("bracketed"),
        )
        .agg(
            count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    in_gap = F.max(when(col("low") < col("high"), col("n")).otherwise(0))
    zones = ranges.groupBy("position", "zone").agg(
        F.sum("n").alias("n"), in_gap.alias("in_gap"), count("*")
    )
    zones = sorted(zones.collect())

    # A gap counts as its least value, but for its last rank: then both of its ends are right.
    ends = "inline(array(named_struct('value', low, 'n', n - 1), named_struct('value', high, 'n', 1L)))"
    weighted = ranges.selectExpr("position", ends).filter(col("n") > 0)
    if sum(zone[-1] for zone in zones) <= task_rows:
        selected = percentile("value", list(fractions.values()), col("n"))
        found = dict(weighted.groupBy("position").agg(selected).collect())
    else:
        found = _collect_by_position(
            exact_quantiles(weighted, ["position"], "value", fractions, "n", task_rows)
        )
    by_column = groupby(zones, lambda zone: zone.position)
    if missed := [
        position
        for position, of_column in by_column
        if _has_rank_outside_brackets(list(of_column), fractions.values())
    ]:
        again = cells.filter(col("position").isin(missed))
        found |= _collect_by_position(
            exact_quantiles(
                again, ["position"], "value", fractions, task_rows=task_rows
            )
        )
    return {name: found[position] for position, name in enumerate(brackets)}


def _bucket_index(brackets: Sequence[Sequence[float]]) -> Column:
    """How many ends of its column's brackets a value has passed: an odd number inside one, even in a gap."""
    n_ends, value = len(brackets[0]), col("value")
    ends = lit(
        [
            end
            for of_column in brackets
            for end in _merge_overlapping_brackets(of_column)
        ]
    )
    own = [get(ends, col("position") * n_ends + at) for at in range(n_ends)]
    return sum(
        (value > end if at % 2 else value >= end).cast("int")
        for at, end in enumerate(own)
    )


def _merge_overlapping_brackets(ends: Sequence[float]) -> list[float]:
    """Join the brackets that touch. The ends between them become NaN, which no value passes."""
    ends = list(ends)
    for at in range(1, len(ends) - 1, 2):
        if ends[at] >= ends[at + 1]:
            ends[at] = ends[at + 1] = math.nan
    return ends


def _has_rank_outside_brackets(
    zones: Sequence[Row], fractions: Iterable[float]
) -> bool:
    """Whether a wanted rank lies between the ends of a gap."""
    last = sum(zone.n for zone in zones) - 1
    ranks, below = [
        side(last * fraction)
        for fraction in fractions
        for side in (math.floor, math.ceil)
    ], 0
    for zone in zones:
        if any(below < rank < below + zone.in_gap - 1 for rank in ranks):
            return True
        below += zone.n
    return False


def _collect_by_position(quantiles: DataFrame) -> dict[int, list[float]]:
    return {position: values for position, *values in quantiles.collect()}
