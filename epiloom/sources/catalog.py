"""Typed tables registered in the session catalog so that SQL can query them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epiloom.functions.cells import quote_name

SECURITY_SCHEMA = "security"
SECURED_TABLE_DDL = "id bigint, region string, indicator string, value int"


def ensure_schema(spark: SparkSession, schema: str, location: str) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_name(schema)} LOCATION {quote_literal(location)}"
    )


def ensure_table(
    spark: SparkSession,
    table: str,
    location: str,
    schema: str = SECURITY_SCHEMA,
    table_ddl: str = SECURED_TABLE_DDL,
) -> str:
    """Create the schema and table under ``location`` if they do not exist, and return the qualified table name."""
    qualified_name = f"{quote_name(schema)}.{quote_name(table)}"
    columns_ddl = StructType.fromDDL(table_ddl).toDDL()
    ensure_schema(spark, schema, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns_ddl}) USING parquet"
        f" LOCATION {quote_literal(f'{location}/{table}')}"
    )
    return qualified_name


def insert_rows(df: DataFrame, table_name: str) -> None:
    """Append ``df`` to the table, matching columns by name and ignoring extra columns."""
    df.select(
        *map(quote_name, df.sparkSession.table(table_name).columns)
    ).write.insertInto(table_name)


def quote_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
