"""Validate a wide snapshot before it is loaded. Failed checks produce warnings and never reject rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    exists,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from epiloom.functions.cells import (
    columns_to_array,
    is_missing,
    is_numeric,
    column_name_at,
)
from epiloom.schema import ID_COLUMNS, REQUIRED_COLUMNS
from epiloom.sources.inline import create_inline_df


@dataclass(frozen=True)
class SnapshotCheck:
    """Validation result for a snapshot: its dimensions and any warnings."""

    n_rows: int
    n_cols: int
    n_incomplete_rows: int
    absent_columns: tuple[str, ...]

    @property
    def warnings(self) -> list[str]:
        messages = [
            f"Required column {name} is absent." for name in self.absent_columns
        ]
        if self.n_incomplete_rows:
            messages.append(
                f"{self.n_incomplete_rows} of {self.n_rows} rows have missing cells."
            )
        return messages


def absent_columns(
    wide_df: DataFrame, required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> tuple[str, ...]:
    return tuple(name for name in required_cols if name not in wide_df.columns)


def is_incomplete(wide_df: DataFrame) -> Column:
    """Return a predicate that is true for rows of ``wide_df`` with at least one missing cell."""
    return exists(columns_to_array(wide_df.columns), is_missing)


def row_counts(wide_df: DataFrame) -> list[Column]:
    """Return aggregate expressions for the total and incomplete row counts."""
    return [
        count("*").alias("n_rows"),
        count_if(is_incomplete(wide_df)).alias("n_incomplete_rows"),
    ]


def measure_completeness(wide_df: DataFrame) -> DataFrame:
    """Return a single row with the snapshot's row, column and incomplete row counts."""
    return wide_df.agg(*row_counts(wide_df)).select(
        "n_rows", lit(len(wide_df.columns)).alias("n_cols"), "n_incomplete_rows"
    )


def check_snapshot(
    wide_df: DataFrame, required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> SnapshotCheck:
    """Measure and validate a snapshot in a single pass."""
    return SnapshotCheck(
        *measure_completeness(wide_df).first(), absent_columns(wide_df, required_cols)
    )


def check_columns(
    wide_df: DataFrame, required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the missing cell count and status of each column, including absent required columns."""
    col_names = [*wide_df.columns, *absent_columns(wide_df, required_cols)]
    missing_flags = _explode_cells(wide_df, wide_df.columns).select(
        "position",
        lit(1).alias("cells"),
        is_missing(col("cell")).cast("int").alias("missing"),
    )
    # Absent columns take their row count from the first column (position 0).
    counts = (
        missing_flags.unionByName(
            _column_positions(wide_df, wide_df.columns), allowMissingColumns=True
        )
        .groupBy("position")
        .agg(
            count("cells").alias("n_rows"),
            count_if(col("missing") == 1).alias("n_missing"),
        )
    )
    column_metadata = create_inline_df(
        wide_df.sparkSession,
        [
            (
                position if name in wide_df.columns else 0,
                name,
                name in required_cols,
                name in wide_df.columns,
            )
            for position, name in enumerate(col_names)
        ],
        "position int, column_name string, required boolean, present boolean",
    )
    status = when(~col("present"), "absent").when(col("n_missing") > 0, "has_missing")
    return counts.join(column_metadata, "position").select(
        "column_name",
        "required",
        "present",
        "n_rows",
        when(col("present"), col("n_missing")).alias("n_missing"),
        status.otherwise("complete").alias("status"),
    )


def get_overall_status(column_checks: DataFrame) -> str:
    """Return ``clean`` if ``check_columns`` reported every column as complete, otherwise ``with_warnings``."""
    return (
        "clean"
        if column_checks.filter(col("status") != "complete").isEmpty()
        else "with_warnings"
    )


def count_missing(wide_df: DataFrame) -> Column:
    """Count the missing cells in each row of ``wide_df``."""
    return size(F.filter(columns_to_array(wide_df.columns), is_missing))


def find_incomplete_rows(wide_df: DataFrame) -> DataFrame:
    """Return rows with missing cells, adding the missing count and the name of the first missing column."""
    first_missing_index = (
        array_position(transform(columns_to_array(wide_df.columns), is_missing), True)
        - 1
    )
    return wide_df.filter(is_incomplete(wide_df)).select(
        "*",
        count_missing(wide_df).alias("n_missing"),
        column_name_at(wide_df.columns, first_missing_index.cast("int")).alias(
            "first_missing"
        ),
    )


def count_coercion_losses(wide_df: DataFrame) -> DataFrame:
    """Count missing, numeric and unparseable cells per indicator, and report the most common unparseable value."""
    indicator_cols = [name for name in wide_df.columns if name not in ID_COLUMNS]
    cell, kind = col("cell"), col("kind")
    kind_expr = when(is_missing(cell), 0).when(is_numeric(cell), 1).otherwise(2)
    counts = (
        _explode_cells(wide_df, indicator_cols)
        .withColumn("kind", kind_expr)
        .groupBy("position", "kind", when(kind == 2, cell).alias("lost"))
        .count()
        .unionByName(
            _column_positions(wide_df, indicator_cols), allowMissingColumns=True
        )
    )
    totals = [
        F.sum(when(kind == kind_code, col("count")).otherwise(0)).alias(name)
        for kind_code, name in enumerate(("n_missing", "n_numeric", "n_lost"))
    ]
    top_unparseable = F.min(when(kind == 2, struct(-col("count"), "lost")))["lost"]
    return counts.groupBy(
        column_name_at(indicator_cols, col("position")).alias("indicator")
    ).agg(*totals, top_unparseable.alias("top_lost"))


def _explode_cells(wide_df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    return wide_df.select(
        posexplode(columns_to_array(col_names)).alias("position", "cell")
    )


def _column_positions(wide_df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return one row per column position, so every column is reported even for an empty snapshot."""
    positions = wide_df.sparkSession.range(len(col_names), numPartitions=1)
    return positions.select(col("id").cast("int").alias("position"))
