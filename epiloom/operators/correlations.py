"""Pairwise correlations between a snapshot's indicators across localities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    signum,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from epiloom.functions.cells import column_name_at
from epiloom.functions.locations import is_locality
from epiloom.functions.numbers import is_finite
from epiloom.operators.reshape import indicator_columns, explode_cells
from epiloom.operators.scaling import checkpoint, checkpoint_with_metrics, join_lookup

MIN_LOCATIONS = 3
# Correlations with an absolute value below this are reported as zero.
NEGLIGIBLE = 1e-6
_PAIR_COLUMNS = ["a", "b"]


def pairwise_correlations(wide_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each indicator pair over the ``n_locations`` localities with both.

    Each locality contributes its maximum finite value, so duplicate rows have no effect. Missing values
    are not imputed. The correlation is null below ``MIN_LOCATIONS``, or if either indicator is constant.

    Pairs are generated once per locality from its populated columns and are partially aggregated
    before the shuffle. The first pass finds each pair's extremes; the second scales by them
    to prevent overflow when squaring.
    """
    indicators = sorted(indicator_columns(wide_df))
    pairs = _build_indicator_pairs(checkpoint(_locality_values(wide_df, indicators)))
    x, y = col("x"), col("y")
    pair_stats = pairs.groupBy(*_PAIR_COLUMNS).agg(
        count("*").alias("n_locations"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies"),
        _power_of_two_scale(F.max(F.abs(x))).alias("x_unit"),
        _power_of_two_scale(F.max(F.abs(y))).alias("y_unit"),
    )
    pair_stats, metrics = checkpoint_with_metrics(pair_stats)

    x, y = x / col("x_unit"), y / col("y_unit")
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    grouped = join_lookup(
        pairs, pair_stats, _PAIR_COLUMNS, size=metrics["bytes"]
    ).groupBy(*_PAIR_COLUMNS, "n_locations", "varies")
    r = col("r")
    clamped_r = (
        when(F.abs(r) < NEGLIGIBLE, 0.0).when(F.abs(r) > 1, signum(r)).otherwise(r)
    )
    return grouped.agg(pearson.alias("r")).select(
        column_name_at(indicators, col("a")).alias("indicator_a"),
        column_name_at(indicators, col("b")).alias("indicator_b"),
        "n_locations",
        when(col("varies") & (col("n_locations") >= MIN_LOCATIONS), clamped_r).alias(
            "correlation"
        ),
    )


def _locality_values(wide_df: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Return one row per locality, with its ``values`` sorted by position in ``indicators``."""
    cells = explode_cells(wide_df, indicators).filter(
        is_locality() & is_finite("value")
    )
    max_values = cells.groupBy("location_key", "position").agg(
        F.max("value").alias("value")
    )
    values = sort_array(collect_list(struct("position", "value")))
    return (
        max_values.groupBy("location_key").agg(values.alias("values")).select("values")
    )


def _build_indicator_pairs(localities: DataFrame) -> DataFrame:
    exploded = localities.select("values", posexplode("values").alias("at", "first"))
    remaining_values = F.slice("values", col("at") + 2, size("values"))
    pairs = exploded.select("first", explode(remaining_values).alias("second"))
    return pairs.select(
        "first.position", "second.position", "first.value", "second.value"
    ).toDF(*_PAIR_COLUMNS, "x", "y")


def _power_of_two_scale(max_abs: Column) -> Column:
    """Return a power of two near ``max_abs``, so that dividing by it adds no rounding error."""
    return F.pow(2.0, least(floor(log2(greatest(max_abs, lit(1e-300)))), lit(1000)))
