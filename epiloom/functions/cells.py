"""Parse raw source cells: missing values, numbers and location keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, get, lit, lower, split, when

# Strings treated as missing values; matches the default NA values of the pandas CSV reader.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Decimal, exponent and infinity forms only: a bare cast would also accept 1d and 0x1p3.
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:infinity|inf))\s*+\z"

# All Unicode whitespace. The highest such code point is the ideographic space (U+3000).
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def is_missing(cell: Column) -> Column:
    """Return true for null or an exact match in ``MISSING_TOKENS``, but not for whitespace or malformed values."""
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def nullify_missing(cell: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return when(~cell.isin(*tokens), cell)


def is_numeric(cell: Column) -> Column:
    return cell.rlike(_NUMBER_PATTERN)


def cell_number(cell: Column) -> Column:
    """Parse the cell as a double, or return null if it is not numeric. Never returns NaN or raises."""
    return when(is_numeric(cell), cell.try_cast("double"))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would only remove ASCII spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def normalise_key(key: Column) -> Column:
    """Normalise a location key by stripping surrounding whitespace and lowercasing it."""
    return lower(strip_whitespace(key))


def quote_name(name: str) -> str:
    """Quote a column name as a SQL identifier, so headers with dots or spaces resolve correctly."""
    return "`" + name.replace("`", "``") + "`"


def columns_to_array(names: Sequence[str]) -> Column:
    """Combine the named columns into a single array of strings.

    A rule can then be applied once over the array rather than once per column, which keeps
    query plans small enough to compile regardless of the snapshot's column count.
    """
    cast_exprs = ", ".join(f"CAST({quote_name(name)} AS STRING)" for name in names)
    return expr(f"CAST(array({cast_exprs}) AS ARRAY<STRING>)")


def column_name_at(names: Sequence[str], position: Column) -> Column:
    """Return the column name for a zero-based position in ``columns_to_array(names)``."""
    return get(split(lit("\0".join(names)), "\0"), position)
