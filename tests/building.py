"""Test data builders for the fact table and the change feed."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from epiloom.schema import TABLE_SCHEMAS, MALE_CASES
from epiloom.sources.inline import create_inline_df

LOAD_TIME = datetime(2021, 3, 1, tzinfo=UTC)


def day(offset: int) -> str:
    return (LOAD_TIME + timedelta(days=offset)).date().isoformat()


def make_fact(
    key="xa_r1_1", date="2021-03-01", indicator=MALE_CASES, value=1.0, point=(1.0, 2.0)
) -> tuple:
    return key, date, *point, indicator, value


def stored(spark: SparkSession, facts: list[tuple]) -> DataFrame:
    """Build a ``stored_facts`` DataFrame, assigning sequential record ids from 1 in input order."""
    rows = [
        (record_id, *row, LOAD_TIME, LOAD_TIME, LOAD_TIME, "admin", "API")
        for record_id, row in enumerate(facts, start=1)
    ]
    return create_inline_df(spark, rows, TABLE_SCHEMAS["stored_facts"])


def make_change(
    change_id: int,
    op: str,
    key: str | None,
    value: float | None,
    made: int,
    received: int,
) -> tuple:
    """Build a change feed row. ``made`` and ``received`` are offsets in days from ``LOAD_TIME``."""
    timestamps = (
        LOAD_TIME + timedelta(days=made),
        LOAD_TIME + timedelta(days=received),
    )
    return (
        change_id,
        op,
        *make_fact(key, value=value),
        *timestamps,
        "admin",
        "manual_fix",
    )


def feed(spark: SparkSession, changes: list[tuple]) -> DataFrame:
    return create_inline_df(spark, changes, TABLE_SCHEMAS["fact_changes"])
