"""Single-pass approximate statistics for tables that are too expensive to profile exactly.

Each task builds fixed-size sketches, and only the sketches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    unix_date,
    when,
    xxhash64,
)

from epiloom.functions.cells import quote_name
from epiloom.functions.numbers import is_finite, nan_to_null
from epiloom.operators.profile import numeric_columns
from epiloom.operators.quantiles import QUARTILES
from epiloom.operators.series import filter_dated_values

# 2**14 HyperLogLog registers give distinct counts a standard error below 1%.
_REGISTER_BITS = 14
# Items per level of a KLL sketch; the rank error is at most about 0.15%.
_KLL_SIZE = 2000


def approximate_profile(df: DataFrame) -> DataFrame:
    """Profile each column with an exact count, min and max, and an approximate distinct count and quartiles."""
    col_names = df.columns
    numeric_cols = numeric_columns(df)
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    df = df.withColumns({name: nan_to_null(quote_name(name)) for name in float_cols})
    columns = [col(quote_name(name)) for name in col_names]
    # Sketch aggregates evaluate their input row by row; precompute it in a projection to use codegen.
    sketch_inputs = df.select(
        *(_hash_value(column).alias(f"hash{i}") for i, column in enumerate(columns)),
        *(
            columns[col_names.index(name)].cast("double").alias(f"number{i}")
            for i, name in enumerate(numeric_cols)
        ),
    )

    def summarize_column(i: int, name: str) -> Column:
        n = count(f"hash{i}")
        stats = dict.fromkeys(
            ("min_value", *QUARTILES, "max_value"), lit(None).cast("double")
        )
        if name in numeric_cols:
            value_col = f"number{numeric_cols.index(name)}"
            stats |= {
                label: when(n > 0, _approximate_quantile(value_col, p))
                for label, p in QUARTILES.items()
            }
            stats |= {"min_value": F.min(value_col), "max_value": F.max(value_col)}
        return struct(
            lit(name).alias("column_name"),
            n.alias("n"),
            hll_sketch_estimate(hll_sketch_agg(f"hash{i}", _REGISTER_BITS)).alias(
                "n_distinct"
            ),
            *(column.alias(label) for label, column in stats.items()),
        )

    summaries = array(*(summarize_column(i, name) for i, name in enumerate(col_names)))
    return sketch_inputs.agg(summaries.alias("columns")).select(inline("columns"))


def approximate_quantiles(
    facts: DataFrame, fractions: Mapping[str, float]
) -> DataFrame:
    """Return the exact count and approximate quantiles of the finite values of each indicator."""
    estimates = [
        _approximate_quantile("value", fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return (
        facts.filter(is_finite("value"))
        .groupBy("indicator")
        .agg(count("*").alias("n"), *estimates)
    )


def approximate_location_counts(facts: DataFrame) -> DataFrame:
    """Estimate distinct locations per day, over the trailing 7 days and to date.

    The longer periods merge the daily sketches, so the windows process one row per calendar day.
    """
    daily_sketches = (
        filter_dated_values(facts)
        .select("date", _hash_value(col("location_key")).alias("location"))
        .groupBy("date")
        .agg(
            count("*").alias("n_values"),
            hll_sketch_agg("location", _REGISTER_BITS).alias("sketch"),
        )
    )
    date_window = Window.orderBy(unix_date("date"))

    def rolling_distinct_count(start_offset: int) -> Column:
        merged = hll_union_agg("sketch").over(date_window.rangeBetween(start_offset, 0))
        return hll_sketch_estimate(merged)

    return daily_sketches.select(
        "date",
        "n_values",
        hll_sketch_estimate("sketch").alias("locations_day"),
        rolling_distinct_count(-6).alias("locations_7d"),
        rolling_distinct_count(Window.unboundedPreceding).alias("locations_to_date"),
    )


def find_frequent_values(
    df: DataFrame, col_names: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find values with a relative frequency of at least ``min_support`` in each string column, with estimated counts.

    The sketch error is below a tenth of ``min_support``. A cutoff of ``0.75 * min_support`` therefore
    gives no false negatives, and no false positives below ``0.5 * min_support``.
    """
    top_k = math.ceil(2 / min_support) + 1
    max_items_tracked = math.ceil(40 / min_support)
    summaries = [
        struct(
            lit(name).alias("column_name"),
            expr(
                f"approx_top_k({quote_name(name)}, {top_k}, {max_items_tracked})"
            ).alias("items"),
            count(quote_name(name)).alias("n"),
        )
        for name in col_names
    ]
    return (
        df.agg(array(*summaries).alias("columns"))
        .select(inline("columns"))
        .select("column_name", inline("items").alias("value", "freq"), "n")
        .filter(
            col("value").isNotNull() & (col("freq") >= 0.75 * min_support * col("n"))
        )
    )


def _hash_value(value: Column) -> Column:
    """Hash a value of any type to a long for use in a sketch, preserving nulls."""
    return when(value.isNotNull(), xxhash64(value))


def _approximate_quantile(col_name: str, fraction: float) -> Column:
    """Return an approximate quantile aggregate. A column's quantiles share one sketch, so they are monotonic."""
    return kll_sketch_get_quantile_double(
        kll_sketch_agg_double(col_name, _KLL_SIZE), lit(fraction)
    )
