"""Exact summary statistics for a table's columns and for each indicator's values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    lit,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType

from epiloom.functions.cells import columns_to_array, column_name_at, quote_name
from epiloom.functions.dates import epoch_seconds
from epiloom.functions.numbers import is_finite, nan_to_null, sum_or_zero
from epiloom.operators.quantiles import QUARTILES, exact_quantiles
from epiloom.operators.scaling import checkpoint_with_metrics, union_all
from epiloom.operators.selection import (
    bracket_bounds,
    select_quantiles,
    sample_for_sketch,
    limit_partitions,
)
from epiloom.sources.inline import create_inline_df

DISTRIBUTION_COLUMNS = ("mean", "std", "min_value", *QUARTILES, "max_value")
_DISTRIBUTION_SCHEMA = ", ".join(f"{name} double" for name in DISTRIBUTION_COLUMNS)
_SUMMARY_SCHEMA = f"column_name string, n bigint, n_distinct bigint, top string, freq bigint, {_DISTRIBUTION_SCHEMA}"


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def timestamp_columns(df: DataFrame) -> list[str]:
    timestamp_types = (TimestampType, TimestampNTZType)
    return [
        field.name for field in df.schema if isinstance(field.dataType, timestamp_types)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the columns profiled as text: all except numeric and timestamp columns."""
    non_text_cols = {*numeric_columns(df), *timestamp_columns(df)}
    return [name for name in df.columns if name not in non_text_cols]


def describe(df: DataFrame) -> DataFrame:
    """Return one row per column: counts and mode for text, distribution statistics for the rest."""
    text_cols = text_columns(df)
    return _union_numeric_summary(
        df, [describe_text(df, text_cols)] if text_cols else []
    )


def describe_facts(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``describe`` and ``indicator_stats`` in three passes: one over text and two over numeric columns.

    The text pass also sums ``value``, which provides the per-indicator statistics and the
    counts used to choose the sampling rate for the quantile sketches.
    """
    text_cols = text_columns(facts)
    sum_cols = ("total", "n_values")
    counts = _text_counts(
        facts,
        text_cols,
        nan_to_null("value"),
        total=F.sum("value"),
        n_values=F.count("value"),
    )
    indicator = when(
        col("position") == text_cols.index("indicator"), col("text")
    ).alias("indicator")
    partial_aggs = counts.groupBy("position", indicator).agg(
        *_text_totals(), *(sum_or_zero(n).alias(n) for n in sum_cols)
    )
    count_aggs = {
        name: sum_or_zero(when(col("indicator").isNotNull(), col(name)))
        for name in ("n", "n_values")
    }
    partial_aggs, metrics = checkpoint_with_metrics(partial_aggs, **count_aggs)
    expected_counts = {
        **dict.fromkeys(facts.columns, metrics["n"]),
        "value": metrics["n_values"],
    }
    indicators = partial_aggs.select(
        "indicator", try_divide(*sum_cols).alias("mean"), *sum_cols
    ).dropna(subset="indicator")
    return (
        _union_numeric_summary(
            facts, [_text_summary(partial_aggs, text_cols)], expected_counts
        ),
        indicators,
    )


def describe_text(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each column's count, distinct count and mode. Ties go to the smallest value."""
    return _text_summary(_text_counts(df, names), names)


def _union_numeric_summary(
    df: DataFrame,
    text_summaries: list[DataFrame],
    expected_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    numeric_cols = [*numeric_columns(df), *timestamp_columns(df)]
    numeric_summaries = (
        [describe_numeric(df, numeric_cols, expected_counts)] if numeric_cols else []
    )
    return union_all(
        [
            create_inline_df(df.sparkSession, [], _SUMMARY_SCHEMA),
            *text_summaries,
            *numeric_summaries,
        ]
    )


def _text_counts(
    df: DataFrame, names: Sequence[str], *extra_cols: Column, **aggregates: Column
) -> DataFrame:
    """Count each distinct value per column, with additional ``aggregates`` over ``extra_cols``."""
    return (
        df.select(
            posexplode(columns_to_array(names)).alias("position", "text"), *extra_cols
        )
        .filter(col("text").isNotNull())
        .groupBy("position", "text")
        .agg(
            F.count("*").alias("n"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .withColumns(
            {
                "n_distinct": lit(1),
                "commonest": struct((-col("n")).alias("minus_n"), "text"),
            }
        )
    )


def _text_totals() -> list[Column]:
    return [
        *(sum_or_zero(name).alias(name) for name in ("n", "n_distinct")),
        F.min("commonest").alias("commonest"),
    ]


def _text_summary(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    # Add a placeholder row per column so that all-null columns are still reported.
    placeholders = counts.sparkSession.range(len(names), numPartitions=1).toDF(
        "position"
    )
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(
            column_name_at(names, col("position").cast("int")).alias("column_name")
        )
        .agg(*_text_totals())
        .selectExpr(
            "column_name",
            "n",
            "n_distinct",
            "commonest.text AS top",
            "-commonest.minus_n AS freq",
        )
    )


def describe_numeric(
    df: DataFrame,
    names: Sequence[str],
    expected_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles in two passes.

    NaN is treated as null. Timestamps are reported in epoch seconds, without a standard deviation.
    ``expected_counts`` is only a performance hint: a large overestimate costs extra passes for that column.
    """
    timestamp_cols, expected_counts = timestamp_columns(df), expected_counts or {}
    columns = {name: col(quote_name(name)) for name in names}
    numeric_df = df.select(
        *(
            epoch_seconds(c) if name in timestamp_cols else c.cast("double")
            for name, c in columns.items()
        )
    ).toDF(*(f"c{position}" for position in range(len(names))))
    numeric_df = numeric_df.select(*map(nan_to_null, numeric_df.columns))

    sampled_cols = {
        f"few_{c}": sample_for_sketch(c, expected_counts.get(name, 0))
        for name, c in zip(names, numeric_df.columns)
    }
    column_aggs = [
        struct(bracket_bounds(f"few_{c}"), F.count(c), *summary_aggregates(col(c)))
        for c in numeric_df.columns
    ]
    stats = (
        limit_partitions(numeric_df.withColumns(sampled_cols))
        .agg(array(*column_aggs))
        .first()[0]
    )
    stats_by_column = dict(zip(numeric_df.columns, stats))
    # Constant columns, such as the audit timestamps after a load, skip the second pass.
    # If a sketch is empty, arbitrary brackets are safe because incorrect ones are detected.
    brackets = {
        column: bounds or [min_value] * 2 * len(QUARTILES)
        for column, (bounds, n, _, _, min_value, max_value) in stats_by_column.items()
        if n and min_value < max_value
    }
    quartiles = select_quantiles(numeric_df, brackets)
    rows = [
        (
            name,
            n,
            mean,
            None if name in timestamp_cols else std,
            min_value,
            *quartiles.get(column, [min_value] * len(QUARTILES)),
            max_value,
        )
        for name, (column, (_, n, mean, std, min_value, max_value)) in zip(
            names, stats_by_column.items()
        )
    ]
    return create_inline_df(
        df.sparkSession, rows, f"column_name string, n bigint, {_DISTRIBUTION_SCHEMA}"
    )


def summary_aggregates(value: Column) -> list[Column]:
    return [
        avg(value).alias("mean"),
        stddev_samp(value).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def indicator_stats(facts: DataFrame) -> DataFrame:
    """Return the mean, sum and count of values per indicator. The total is 0 if there are no values."""
    value = nan_to_null("value")
    return (
        facts.filter(col("indicator").isNotNull())
        .select("indicator", value)
        .groupBy("indicator")
        .agg(
            avg("value").alias("mean"),
            sum_or_zero("value").alias("total"),
            F.count("value").alias("n_values"),
        )
    )


def indicator_profiles(facts: DataFrame) -> DataFrame:
    """Return distribution statistics for each indicator's finite values, with exact quartiles."""
    value = col("value")
    values = facts.select("indicator", when(is_finite("value"), value).alias("value"))
    counts = {
        "n_rows": F.count("*"),
        "n_values": F.count(value),
        "n_zero": count_if(value == 0),
        "n_negative": count_if(value < 0),
    }
    summary = values.groupBy("indicator").agg(
        *(count.alias(name) for name, count in counts.items()),
        *summary_aggregates(value),
    )
    quartiles = exact_quantiles(values, ["indicator"], "value")
    return summary.join(quartiles, "indicator", "left").select(
        "indicator", *counts, *DISTRIBUTION_COLUMNS
    )
