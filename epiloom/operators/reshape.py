"""Reshape between the wide snapshot (one column per indicator) and long facts (one row per cell)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    bit_get,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    when,
    xxhash64,
)

from epiloom.errors import SourceError
from epiloom.functions.cells import (
    columns_to_array,
    cell_number,
    nullify_missing,
    column_name_at,
    normalise_key,
    quote_name,
)
from epiloom.functions.indicators import indicator_is
from epiloom.schema import ID_COLUMNS

# Indicators per bitmask. The sign bit is unused so that masks are never negative.
_INDICATORS_PER_BLOCK = 63


def indicator_columns(
    wide: DataFrame, indicators: Sequence[str] | None = None
) -> list[str]:
    """Return the indicator columns to reshape. Raises ``SourceError`` listing any missing required columns."""
    missing_cols = [
        name for name in (*ID_COLUMNS, *(indicators or ())) if name not in wide.columns
    ]
    if missing_cols:
        raise SourceError(
            f"The snapshot lacks these columns: {', '.join(missing_cols)}"
        )
    selected_cols = wide.columns if indicators is None else indicators
    return [name for name in dict.fromkeys(selected_cols) if name not in ID_COLUMNS]


def cast_identifiers(get_raw_column: Callable[[str], Column]) -> list[Column]:
    """Return the four typed identifier columns, given a function that maps a name to its raw string column."""
    return [
        normalise_key(nullify_missing(get_raw_column("location_key"))).alias(
            "location_key"
        ),
        nullify_missing(get_raw_column("date")).alias("date"),
        cell_number(get_raw_column("latitude")).alias("latitude"),
        cell_number(get_raw_column("longitude")).alias("longitude"),
    ]


def explode_cells(wide: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per cell with typed identifiers, its ``position`` in ``names`` and its numeric value."""
    return (
        wide.select(*_identifier_columns(), columns_to_array(names).alias("cells"))
        .select(*ID_COLUMNS, posexplode("cells").alias("position", "cell"))
        .select(*ID_COLUMNS, "position", cell_number(col("cell")).alias("value"))
    )


def unpivot(
    wide: DataFrame,
    indicators: Sequence[str] | None = None,
    name_column: str = "indicator",
) -> DataFrame:
    """Unpivot to one fact per cell, keeping nulls and duplicates. Does not shuffle.

    Spark cannot push a filter on the indicator down to the wide scan, so pass ``indicators``
    here to prune the other columns.
    """
    names = indicator_columns(wide, indicators)
    indicator_name = column_name_at(names, col("position")).alias(name_column)
    return explode_cells(wide, names).select(*ID_COLUMNS, indicator_name, "value")


def pack_facts(
    wide: DataFrame, names: Sequence[str], **count_conditions: Column
) -> DataFrame:
    """The distinct facts in compact form: per report and value, a bit for each indicator.

    Snapshots are mostly empty. Each block of a row's empty cells therefore travels as one
    bit mask, a filled cell as a mask with one bit, and OR-ing the masks removes repeats. The
    shuffle is about as large as the filled cells. It is keyed on the value as well and
    combines on the map side, so neither a hot location nor a mass of copies piles up.

    Each of the ``tallies`` is a condition on a wide row, and gives a column whose sum is the number
    of rows that meet it. Being part of the result, it stays exact however often a task is run.
    """
    blocks = [
        names[start : start + _INDICATORS_PER_BLOCK]
        for start in range(0, len(names), _INDICATORS_PER_BLOCK)
    ]
    null_masks_sql = ", ".join(
        " | ".join(
            f"IF({quote_name(name)} IS NULL, {1 << bit}L, 0L)"
            for bit, name in enumerate(block)
        )
        for block in blocks
    )
    rows = wide.select(
        *_identifier_columns(),
        # Append one empty string per block as a placeholder for that block's null mask.
        concat(columns_to_array(names), array_repeat(lit(""), len(blocks))).alias(
            "cells"
        ),
        expr(f"CAST(array({null_masks_sql}) AS ARRAY<BIGINT>)").alias("gaps"),
        *(condition.alias(name) for name, condition in count_conditions.items()),
    )
    mask_index = f"position - {len(names)}"
    # The array is never empty, but without "outer" Spark would evaluate it again just to check that.
    return (
        rows.select(
            *ID_COLUMNS,
            "gaps",
            *count_conditions,
            posexplode_outer("cells").alias("position", "cell"),
        )
        .filter(col("cell").isNotNull())
        .groupBy(
            *ID_COLUMNS,
            expr(
                f"IF({mask_index} < 0, CAST(position DIV {_INDICATORS_PER_BLOCK} AS INT), {mask_index})"
            ).alias("block"),
            cell_number(col("cell")).alias("value"),
        )
        .agg(
            expr(
                f"bit_or(IF({mask_index} < 0, shiftleft(1L, position % {_INDICATORS_PER_BLOCK}), gaps[{mask_index}]))"
            ).alias("mask"),
            *(
                count_if(expr(f"{mask_index} = 0") & col(name)).alias(name)
                for name in count_conditions
            ),
        )
    )


def sort_packed_facts(packed: DataFrame) -> DataFrame:
    """Sort within partitions so that null facts unpack first, then non-null facts clustered by indicator.

    This lets reports skip most pages of each stored file, and sorting is far cheaper before unpacking.
    """
    return packed.sortWithinPartitions(
        when(col("value").isNotNull(), xxhash64("block", "mask"))
    )


def count_packed_facts() -> Column:
    """Return an aggregate that counts the facts in the result of ``pack_facts``."""
    return coalesce(F.sum(bit_count("mask")), lit(0))


def unpack_facts(packed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand the result of ``pack_facts`` into one row per fact."""
    mask = col("mask")
    start_bit = bit_count(mask.bitwiseXOR(mask - 1)) - 1
    end_bit = when(bit_count(mask) == 1, start_bit).otherwise(_INDICATORS_PER_BLOCK - 1)
    return (
        packed.filter(mask != 0)
        .withColumn("bit", explode(sequence(start_bit, end_bit)))
        .filter(bit_get(mask, col("bit")) == 1)
        .select(
            *ID_COLUMNS,
            column_name_at(
                names, col("block") * _INDICATORS_PER_BLOCK + col("bit")
            ).alias("indicator"),
            "value",
        )
    )


def to_long(wide: DataFrame, indicators: Sequence[str] | None = None) -> DataFrame:
    """Return deduplicated long facts with normalised keys and numeric values.

    Equivalent to ``unpivot(wide).distinct()``. Deduplication runs after normalisation and treats
    nulls as equal. Conflicting values for the same location and date are all kept.
    """
    names = indicator_columns(wide, indicators)
    return unpack_facts(pack_facts(wide, names), names)


def to_wide(
    long: DataFrame,
    index: Sequence[str],
    indicators: Sequence[str],
    value: str = "value",
) -> DataFrame:
    """Pivot to one row per ``index`` and one column per indicator, summing ``value``. Missing cells are null.

    Every requested indicator gets a column, and unlike ``pivot`` this needs only one shuffle.
    """
    sums = [
        F.sum(when(indicator_is(name), col(value))).alias(name) for name in indicators
    ]
    return long.groupBy(*index).agg(*sums)


def _identifier_columns() -> list[Column]:
    return cast_identifiers(lambda name: col(name).cast("string"))
