"""Column type inference for CSV files without a schema.

Spark's built-in inference supports only one missing-value token and parses ``1d`` as a number.
This module applies the same parsing rules as the load to every cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    transform,
    try_sum,
    when,
)

from epiloom.functions.cells import (
    columns_to_array,
    cell_number,
    nullify_missing,
    is_missing,
    is_numeric,
    quote_name,
)
from epiloom.sources.inline import create_inline_df

# Ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")
_INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"


def infer_types(raw_df: DataFrame) -> dict[str, str]:
    """Map each string column to the narrowest type in ``INFERRED_TYPES`` that fits all its values.

    A column is ``bigint`` if all values are 64-bit integers and none is missing, and ``double``
    if all are numeric or missing. Collects one row per column to the driver.
    """
    exploded_df = raw_df.select(
        posexplode(columns_to_array(raw_df.columns)).alias("position", "cell")
    )
    cell = col("cell")
    type_rank = (
        when(is_missing(cell), 1)
        .when(_parse_integer(cell).isNotNull(), 0)
        .when(is_numeric(cell), 1)
        .otherwise(2)
    )
    max_ranks = dict(exploded_df.groupBy("position").agg(F.max(type_rank)).collect())
    return {
        name: INFERRED_TYPES[max_ranks.get(position, 0)]
        for position, name in enumerate(raw_df.columns)
    }


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast each column to its type from ``infer_types``. Missing values become null; other strings are unchanged."""
    types = infer_types(raw_df)
    parsers = dict(
        zip(
            INFERRED_TYPES,
            (_parse_integer, cell_number, lambda cell: nullify_missing(cell)),
        )
    )
    names_by_type = {
        dtype: [name for name in types if types[name] == dtype]
        for dtype in INFERRED_TYPES
    }
    arrays = [
        transform(columns_to_array(names_by_type[dtype]), parsers[dtype]).alias(
            f"as_{dtype}"
        )
        for dtype in INFERRED_TYPES
    ]
    select_exprs = [
        f"as_{dtype}[{names_by_type[dtype].index(name)}]"
        for name, dtype in types.items()
    ]
    return raw_df.select(*arrays).selectExpr(*select_exprs).toDF(*types)


def summarize_columns(typed_df: DataFrame) -> DataFrame:
    """Return one row per column with its type, counts, and min/max (numeric) or total length (string)."""

    def build_measure_expr(name: str, dtype: str) -> str:
        return f"CAST({'length' if dtype == 'string' else ''}({quote_name(name)}) AS DOUBLE)"

    measures_sql = ", ".join(build_measure_expr(*column) for column in typed_df.dtypes)
    exploded_df = typed_df.select(
        posexplode(expr(f"array({measures_sql})")).alias("position", "measure")
    )
    stats_df = exploded_df.groupBy("position").agg(
        count("*").alias("n_rows"),
        count("measure").alias("n_values"),
        F.min("measure").alias("least"),
        F.max("measure").alias("greatest"),
        try_sum(col("measure").try_cast("bigint")).alias("total"),
    )
    schema_rows = [
        (name, position, dtype)
        for position, (name, dtype) in enumerate(typed_df.dtypes)
    ]
    schema_df = create_inline_df(
        typed_df.sparkSession,
        schema_rows,
        "column_name string, position int, data_type string",
    )
    is_string = col("data_type") == "string"
    return schema_df.join(stats_df, "position", "left").select(
        *schema_df.columns,
        *(coalesce(name, lit(0)).alias(name) for name in ("n_rows", "n_values")),
        when(~is_string, col("least")).alias("min_value"),
        when(~is_string, col("greatest")).alias("max_value"),
        when(is_string, col("total")).alias("n_chars"),
    )


def _parse_integer(cell: Column) -> Column:
    return when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("bigint"))
