"""Small DataFrames built from hard-coded or caller-supplied rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epiloom.schema import TABLE_SCHEMAS

# Populations of the countries that the vaccination report covers by default.
DEFAULT_POPULATIONS = {
    "Singapore": 5850342,
    "United States": 331002651,
    "Germany": 83783942,
    "Poland": 38386000,
    "Argentina": 45195777,
    "Israel": 8655535,
    "Maldives": 5156963,
    "India": 1380004385,
    "Malaysia": 32365999,
    "Jersey": 108800,
    "Colombia": 50882891,
}


def create_inline_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from literal rows. Uses Arrow so executors need no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def population_table(
    spark: SparkSession, populations: Mapping[str, int] = DEFAULT_POPULATIONS
) -> DataFrame:
    return create_inline_df(
        spark, populations.items(), TABLE_SCHEMAS["country_population"]
    )
