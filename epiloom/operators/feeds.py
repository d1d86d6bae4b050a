"""Parsing of many small CSV feed files, each with its own header, given as one row per line.

Headers are joined to their lines, so a file's lines can be parsed in any partition
and one huge file is no slower than many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from epiloom.functions.cells import cell_number, nullify_missing, is_missing
from epiloom.functions.csv_lines import split_fields
from epiloom.functions.dates import try_parse_date
from epiloom.functions.numbers import sum_or_zero
from epiloom.operators.reshape import cast_identifiers
from epiloom.operators.scaling import checkpoint_with_metrics, join_lookup
from epiloom.schema import ID_COLUMNS


class FeedFiles:
    """Parses feed files from a table of ``file_name``, ``line_no``, ``line`` and ``arrived_at``.

    A file is usable if its header is well formed, includes the four identifier columns and has
    no duplicate columns. A line is malformed if its quoting is broken or it has more fields than
    its header; a short line is valid, with its trailing cells treated as missing. Lines that
    were delivered more than once are deduplicated.
    """

    def __init__(self, lines: DataFrame):
        self._lines = lines
        self.headers, metrics = checkpoint_with_metrics(_parse_headers(lines))
        self._header_bytes = metrics["bytes"]

    def facts(self, per: Sequence[str] = ()) -> DataFrame:
        """The distinct facts of all good lines, or those of each ``per``, such as the file."""
        cells = (
            self._good_lines(self._lines)
            .select(*per, *cast_identifiers(_get_cell), "fields", "columns")
            .select(
                *per,
                *ID_COLUMNS,
                "fields",
                posexplode("columns").alias("at", "indicator"),
            )
        )
        value = cell_number(get("fields", col("at"))).alias("value")
        return (
            cells.filter(~col("indicator").isin(*ID_COLUMNS))
            .select(*per, *ID_COLUMNS, "indicator", value)
            .distinct()
        )

    def keyed_facts(self) -> DataFrame:
        """Return the non-null facts from valid lines that have a location key and a parseable date.

        Dates are normalized to ``yyyy-MM-dd``. Each fact includes its ``file_name``, ``line_no``
        and the ``arrived_at`` of its file's header.
        """
        lineage_columns = "file_name", "line_no", "arrived_at"
        lines = self._good_lines(self._lines.drop("arrived_at"), "arrived_at").filter(
            _key_rejection_reason().isNull()
        )
        cells = (
            lines.select(
                *lineage_columns, *cast_identifiers(_get_cell), "fields", "columns"
            )
            .withColumn("date", try_parse_date(col("date")).cast("string"))
            .select(
                *lineage_columns,
                *ID_COLUMNS,
                "fields",
                posexplode("columns").alias("at", "indicator"),
            )
            .filter(~col("indicator").isin(*ID_COLUMNS))
        )
        value = cell_number(get("fields", col("at"))).alias("value")
        return cells.select(*lineage_columns, *ID_COLUMNS, "indicator", value).filter(
            col("value").isNotNull()
        )

    def rejects(self, need_key: bool = False) -> DataFrame:
        """Return malformed lines and all lines of unusable files, each with a rejection ``reason``.

        With ``need_key``, also include the well-formed lines that ``keyed_facts`` excludes.
        """
        lines = self._lines.filter((col("line_no") == 1) | (col("line") != ""))
        reason = coalesce(
            "file_problem",
            "problem",
            when(lit(need_key) & _is_data_line(), _key_rejection_reason()),
        )
        return (
            self._parsed(lines)
            .select("file_name", "line_no", "line", reason.alias("reason"))
            .filter(col("reason").isNotNull())
            .distinct()
        )

    def headless(self) -> DataFrame:
        """Return the data lines of files whose header line is missing from the input."""
        file_names = self.headers.select("file_name")
        return join_lookup(
            self._lines.filter(_is_data_line()),
            file_names,
            ["file_name"],
            "left_anti",
            self._header_bytes,
        )

    def verdicts(self) -> DataFrame:
        """Report whether each file is usable and how many of its lines fail each check."""
        is_valid = _is_data_line() & col("problem").isNull()
        date = nullify_missing(_get_cell("date"))
        error_conditions = {
            "n_bad": _is_data_line() & col("problem").isNotNull(),
            "n_short": is_valid & (size("fields") < size("columns")),
            "n_no_key": is_valid & is_missing(_get_cell("location_key")),
            "n_bad_date": is_valid & date.isNotNull() & try_parse_date(date).isNull(),
        }
        # Deduplicate after validation so that only the flags are shuffled, not the line text.
        line_flags = self._parsed(self._lines).select(
            "file_name",
            "line_no",
            col("file_problem").isNull().alias("usable"),
            _is_data_line().alias("is_data"),
            *(condition.alias(name) for name, condition in error_conditions.items()),
        )
        return (
            line_flags.distinct()
            .groupBy("file_name", "usable")
            .agg(
                count_if("is_data").alias("n_lines"),
                *(
                    when(col("usable"), count_if(name)).alias(name)
                    for name in error_conditions
                ),
            )
        )

    def column_history(self) -> DataFrame:
        """Report when each column of the usable files was first and last seen, and its populated cell count."""
        file_columns = self.headers.filter(col("file_problem").isNull()).select(
            "file_name", "arrived_at", explode("columns").alias("column_name")
        )
        distinct_lines = self._lines.select("file_name", "line_no", "line").distinct()
        populated_counts = (
            self._good_lines(distinct_lines)
            .select("columns", posexplode("fields").alias("at", "cell"))
            .filter(~is_missing(col("cell")))
            .groupBy(get("columns", col("at")).alias("column_name"))
            .count()
        )
        has_file = col("file_name").isNotNull()
        return (
            file_columns.unionByName(populated_counts, allowMissingColumns=True)
            .groupBy("column_name")
            .agg(
                count("file_name").alias("n_files"),
                F.min("arrived_at").alias("first_seen"),
                F.max("arrived_at").alias("last_seen"),
                F.min(when(has_file, struct("arrived_at", "file_name")))[
                    "file_name"
                ].alias("first_file"),
                sum_or_zero("count").alias("n_filled"),
            )
        )

    def _parsed(self, lines: DataFrame, *header_columns: str) -> DataFrame:
        headers = self.headers.select(
            "file_name", "columns", "file_problem", *header_columns
        )
        line_error = when(col("fields").isNull(), "broken_quoting").when(
            size("fields") > size("columns"), "too_many_fields"
        )
        no_header = when(col("columns").isNull(), "no_header")
        return (
            join_lookup(lines, headers, ["file_name"], "left", self._header_bytes)
            # Wrap the split in a generator so it is evaluated once, however often it is referenced.
            .withColumn(
                "fields", explode(array(split_fields(col("line"))))
            ).withColumns(
                {
                    "problem": line_error,
                    "file_problem": coalesce("file_problem", no_header),
                }
            )
        )

    def _good_lines(self, lines: DataFrame, *header_columns: str) -> DataFrame:
        parsed = self._parsed(lines.filter(_is_data_line()), *header_columns)
        return parsed.filter(col("file_problem").isNull() & col("problem").isNull())


def _parse_headers(lines: DataFrame) -> DataFrame:
    columns = col("columns")
    header_error = (
        when(columns.isNull(), "broken_header")
        .when(
            size(array_except(lit(list(ID_COLUMNS)), columns)) > 0, "identifier_absent"
        )
        .when(size(array_distinct(columns)) < size(columns), "column_repeated")
    )
    return (
        lines.filter(col("line_no") == 1)
        .groupBy("file_name")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            min_by("line", "arrived_at").alias("line"),
        )
        .select(
            "file_name",
            "arrived_at",
            "line",
            split_fields(col("line")).alias("columns"),
        )
        .withColumn("file_problem", header_error)
    )


def _is_data_line() -> Column:
    return (col("line_no") != 1) & (col("line") != "")


def _key_rejection_reason() -> Column:
    no_key = when(is_missing(_get_cell("location_key")), "no_location_key")
    return no_key.when(try_parse_date(_get_cell("date")).isNull(), "no_valid_date")


def _get_cell(name: str) -> Column:
    """Return a parsed line's raw value for the named column, or null if the line is too short."""
    return get("fields", (array_position("columns", name) - 1).cast("int"))
