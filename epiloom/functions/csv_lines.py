"""Parse CSV lines whose schema is only known at runtime.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Headers vary
between incoming files and malformed lines must be reported, so fields are extracted with a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# A quoted field with doubled inner quotes, or an unquoted field that does not start with a quote.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    is_well_formed = line.rlike(rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\z")
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
