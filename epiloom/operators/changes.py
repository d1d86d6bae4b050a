"""Changes to stored facts: audit columns, updates, deletes, and corrections by key.

Corrections to the same fact are ordered by ``changed_at`` and then ``change_id``,
regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from epiloom.functions.numbers import nan_to_null
from epiloom.operators.ordering import HOT_KEY_ROWS, with_running_count_and_next
from epiloom.schema import FACT_KEY

OPERATIONS = ("upsert", "delete")
CHANGE_ORDER = ("changed_at", "change_id")
_NUMERIC_COLUMNS = ("latitude", "longitude", "value")
_CHANGE_COLUMNS = (*CHANGE_ORDER, "op", *_NUMERIC_COLUMNS, "user_id", "source")


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def with_audit_timestamps(
    df: DataFrame, timestamp: datetime | None = None
) -> DataFrame:
    """Set all three audit timestamps to ``timestamp``, which defaults to the query start time."""
    audit_time = current_timestamp() if timestamp is None else lit(timestamp)
    return df.withColumns(
        {name: audit_time for name in ("created_at", "updated_at", "commit_dt")}
    )


def with_record_id(df: DataFrame, start_id: int = 0) -> DataFrame:
    """Assign unique, non-consecutive IDs from ``start_id`` upward, without a shuffle.

    Write the result without shuffling it again. A retried task may then order its rows
    differently, but cannot introduce duplicate IDs into the table.
    """
    return df.withColumn("record_id", monotonically_increasing_id() + start_id)


def with_lineage(df: DataFrame, user_id: str, source: str | None) -> DataFrame:
    return df.withColumns(
        {"user_id": lit(user_id), "source": lit(source).cast("string")}
    )


def updated(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update the rows where ``condition`` is true. All assignments are evaluated against the old values."""
    if missing_columns := [name for name in assignments if name not in df.columns]:
        raise ValueError(f"The table lacks these columns: {', '.join(missing_columns)}")
    return df.withColumns(
        {
            name: when(condition, new_value.cast(df.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, new_value in assignments.items()
        }
    )


def drop_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows where ``condition`` is true. Rows where it is null are kept."""
    return df.filter(~coalesce(condition, lit(False)))


def has_complete_key() -> Column:
    has_location, has_date, has_indicator = (col(name).isNotNull() for name in FACT_KEY)
    return has_location & has_date & has_indicator


def is_applicable() -> Column:
    return has_complete_key() & col("op").isin(*OPERATIONS)


def filter_applicable_changes(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the upserts and deletes that have a complete key, with the columns needed to apply them."""
    return replace_nan_with_null(
        changes.filter(is_applicable()).select(
            *FACT_KEY, *extra_columns, *_CHANGE_COLUMNS
        )
    )


def get_latest_changes(changes: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest applicable change for each fact key, plus any ``per`` columns.

    Deletes are kept as tombstones so that they still supersede older, late-arriving upserts.
    The output can be passed back in as input.
    """
    return (
        filter_applicable_changes(changes, *per)
        .groupBy(*FACT_KEY, *per)
        .agg(F.max(struct(*_CHANGE_COLUMNS)).alias("winner"))
        .select(*FACT_KEY, *per, "winner.*")
    )


def build_upserted_facts(
    existing_facts: DataFrame, latest_changes: DataFrame, next_record_id: int
) -> DataFrame:
    """Build the row to store for each upsert in ``latest_changes``, with its ``change_id`` and ``action``.

    ``existing_facts`` must include all stored rows that match those changes. An existing fact
    keeps its earliest ``created_at`` and its highest ``record_id``; a new one is assigned
    an ID from ``next_record_id`` upward.
    """
    existing_metadata = existing_facts.groupBy(*FACT_KEY).agg(
        F.min("created_at").alias("created_at"), F.max("record_id").alias("kept_id")
    )
    upserts = latest_changes.filter(col("op") == "upsert").join(
        existing_metadata, list(FACT_KEY), "left"
    )
    return with_record_id(upserts, next_record_id).select(
        coalesce("kept_id", "record_id").alias("record_id"),
        *FACT_KEY,
        *_NUMERIC_COLUMNS,
        coalesce("created_at", "changed_at").alias("created_at"),
        col("changed_at").alias("updated_at"),
        current_timestamp().alias("commit_dt"),
        coalesce("user_id", lit("unknown")).alias("user_id"),
        "source",
        "change_id",
        when(col("kept_id").isNull(), "inserted").otherwise("updated").alias("action"),
    )


def build_version_history(
    changes: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history: each upsert is a numbered version, valid until the fact's next change."""
    columns = [
        "change_id",
        *FACT_KEY,
        nan_to_null("value"),
        "user_id",
        "changed_at",
        "op",
    ]
    deduplicated = changes.filter(is_applicable()).select(*columns).distinct()
    is_upsert = col("op") == "upsert"
    sequenced = with_running_count_and_next(
        deduplicated,
        FACT_KEY,
        CHANGE_ORDER,
        is_upsert,
        struct("changed_at", "op"),
        hot_rows,
    )
    return sequenced.filter(is_upsert).select(
        "change_id",
        *FACT_KEY,
        "value",
        "user_id",
        col("running").cast("int").alias("version"),
        col("changed_at").alias("valid_from"),
        col("following.changed_at").alias("valid_to"),
        col("following.op").alias("ended_by"),
    )
