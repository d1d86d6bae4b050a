"""Corrections to the stored table, applied to a working copy so that their effect can be previewed."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epiloom.functions.numbers import is_outside
from epiloom.jobs import corrections, maintenance
from epiloom.operators.changes import build_version_history, replace_nan_with_null
from epiloom.schema import FACT_COLUMNS
from epiloom.sources.dataset import read_named, session_for_tables, create_working_copy

CORRECTION_TIME = datetime(2021, 9, 1, tzinfo=UTC)


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the upserts into a copy of the stored facts and return each row with its merge action."""
    spark = session_for_tables(spark, data_dir, "stored_facts", "fact_changes")
    table = create_working_copy(spark, data_dir, "stored_facts")
    corrections.merge_upserts(table, read_named(spark, data_dir, "fact_changes"))
    return replace_nan_with_null(corrections.read_with_merge_metadata(table)).select(
        *FACT_COLUMNS, "created_at", "updated_at", "action"
    )


def apply_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the upserts and deletes to a copy of the stored facts, month by month, and return the result."""
    spark = session_for_tables(spark, data_dir, "stored_facts", "fact_changes")
    table = create_working_copy(spark, data_dir, "stored_facts")
    corrections.apply_change_feed(table, read_named(spark, data_dir, "fact_changes"))
    return replace_nan_with_null(corrections.read_with_merge_metadata(table)).select(
        *FACT_COLUMNS, "change_id"
    )


def update_where(
    spark: SparkSession,
    data_dir: str,
    user_id: str = "admin",
    updated_at: datetime = CORRECTION_TIME,
) -> DataFrame:
    """Return a copy of the stored facts with negative cumulative values set to null.

    Updated rows record ``user_id`` and ``updated_at`` in their audit columns.
    """
    table = create_working_copy(spark, data_dir, "stored_facts")
    is_negative_total = col("indicator").startswith("cumulative_") & (col("value") < 0)
    assignments = {
        "value": lit(None),
        "user_id": lit(user_id),
        "updated_at": lit(updated_at),
        "commit_dt": lit(updated_at),
    }
    maintenance.update_where(table, is_negative_total, assignments)
    return replace_nan_with_null(table.read()).select(
        "record_id",
        "indicator",
        "value",
        "created_at",
        "updated_at",
        "commit_dt",
        "user_id",
    )


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the stored facts without rows that have a negative value or out-of-range latitude."""
    table = create_working_copy(spark, data_dir, "stored_facts")
    maintenance.delete_where(
        table, (col("value") < 0) | is_outside("latitude", -90, 90)
    )
    return replace_nan_with_null(table.read()).select(
        "record_id", "location_key", "date", "latitude", "indicator", "value"
    )


def fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each corrected fact with its validity period (SCD Type 2)."""
    return build_version_history(read_named(spark, data_dir, "fact_changes"))
