"""I/O for CSV files with headers: the wide snapshot, the gazetteer, and file drops read line by line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    transform,
)

from epiloom.errors import SourceError
from epiloom.functions.cells import (
    MISSING_TOKENS,
    columns_to_array,
    cell_number,
    nullify_missing,
)
from epiloom.schema import SNAPSHOT_TEXT_COLUMNS
from epiloom.sources.csv_ranges import SPLIT_BYTES, read_ranges

# Quotes inside a field are escaped by doubling, as in RFC 4180. Spark's default escape is a backslash.
_CSV_OPTIONS = {"header": True, "escape": '"'}


def write_csv(df: DataFrame, path: str) -> None:
    """Write new CSV files with headers, so that string values round-trip through ``read_csv``."""
    df.write.csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read UTF-8 CSV files with headers, loading every column as a string. Empty fields are null.

    Lines may end with LF, CRLF or CR. Empty lines and a byte order mark are skipped, and quoted fields
    preserve every CR and LF. Short rows are padded with nulls. Extra fields or malformed quoting fail
    the job. Files with mismatched headers also fail it, rather than being matched by position.

    Each task reads a byte range capped by ``split_bytes`` and ``spark.sql.files.maxPartitionBytes``; neither
    affects the result. A file with multiple ranges is scanned twice. If no field spans lines, disable
    ``multiline`` to skip the first scan.
    """
    return read_ranges(spark, path, multiline, split_bytes)


def cast_snapshot(
    wide_df: DataFrame, text_columns: Sequence[str] = SNAPSHOT_TEXT_COLUMNS
) -> DataFrame:
    """Cast all snapshot columns except ``text_columns`` to numbers, and replace missing values with null.

    Unparseable numbers also become null, so ``n_filled`` counts each row's non-missing values before the cast.
    """
    cells = columns_to_array(wide_df.columns)
    strings = transform(cells, lambda cell: nullify_missing(cell))
    numbers = transform(cells, cell_number)
    arrays_df = wide_df.select(strings.alias("texts"), numbers.alias("numbers"))
    select_exprs = [
        f"{'texts' if name in text_columns else 'numbers'}[{position}]"
        for position, name in enumerate(wide_df.columns)
    ]
    return arrays_df.selectExpr(*select_exprs, "size(array_compact(texts))").toDF(
        *wide_df.columns, "n_filled"
    )


def nullify_missing_tokens(
    wide_df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null in every column."""
    cleaned_cells = transform(
        columns_to_array(wide_df.columns), lambda cell: nullify_missing(cell, tokens)
    )
    select_exprs = [f"cells[{position}]" for position in range(len(wide_df.columns))]
    return (
        wide_df.select(cleaned_cells.alias("cells"))
        .selectExpr(*select_exprs)
        .toDF(*wide_df.columns)
    )


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Read the gazetteer and cast its numeric columns.

    Missing-value tokens are not applied because ``NA`` is a valid country code.
    The reports require only ``lat``, ``lng`` and ``country``.
    """
    cities_df = _read_with_required_columns(spark, path, ("lat", "lng", "country"))
    numeric_cols = {name: cell_number(col(name)) for name in ("lat", "lng")}
    numeric_cols |= {
        name: _parse_integer(name)
        for name in ("city_id", "population")
        if name in cities_df.columns
    }
    return cities_df.withColumns(numeric_cols)


def read_population(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup table with ``country`` and ``population`` columns."""
    population_df = _read_with_required_columns(spark, path, ("country", "population"))
    return population_df.select(
        "country", _parse_integer("population").alias("population")
    )


def _read_with_required_columns(
    spark: SparkSession, path: str, required_cols: Sequence[str]
) -> DataFrame:
    df = read_csv(spark, path)
    if missing_cols := [name for name in required_cols if name not in df.columns]:
        raise SourceError(
            f"The CSV files at {path} lack these columns: {', '.join(missing_cols)}"
        )
    return df


def _parse_integer(col_name: str) -> Column:
    """Parse a column as ``bigint``, also accepting spreadsheet-style integers such as ``1200.0``."""
    return col(col_name).try_cast("decimal(38, 6)").try_cast("bigint")


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file's path, block offset and modification time to each line of a batch or streaming text scan."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("value").alias("line"),
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add per-file line numbers to the output of ``add_file_metadata``, producing the ``feed_lines`` schema.

    Large files are read in blocks by multiple tasks. Lines are numbered within each block and then
    offset by the line count of the preceding blocks, so no task has to process a whole file.
    """
    block_keys = ["file_name", "block"]
    indexed_df = lines_df.withColumn("read_order", monotonically_increasing_id())
    file_window = Window.partitionBy("file_name").orderBy("block")
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .count()
        .select(
            *block_keys,
            (F.sum("count").over(file_window) - col("count")).alias("lines_before"),
        )
    )
    block_row_number = row_number().over(
        Window.partitionBy(*block_keys).orderBy("read_order")
    )
    return (
        indexed_df.withColumn("within", block_row_number)
        .join(offsets_df, block_keys)
        .select(
            "file_name",
            (col("lines_before") + col("within")).cast("int").alias("line_no"),
            "line",
            "arrived_at",
        )
    )


def read_drop_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of CSV file drops as one row per line, without parsing headers."""
    return add_line_numbers(add_file_metadata(spark.read.text(path)))
