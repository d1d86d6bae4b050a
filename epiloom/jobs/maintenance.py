"""Update, delete and clean the rows of a stored table. Every write is atomic."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from epiloom.operators import changes
from epiloom.operators.cleaning import find_duplicate_days, with_verdict
from epiloom.operators.scaling import checkpoint_with_metrics
from epiloom.sources.table import Table, replace_atomically

logger = logging.getLogger(__name__)

VALIDATION_STATUSES = (
    "clean",
    "superseded",
    "no_key",
    "bad_date",
    "no_value",
    "negative",
    "bad_coordinates",
)


def update_where(
    table: Table, condition: Column, assignments: Mapping[str, Column]
) -> int:
    """Apply ``assignments`` to the rows matching ``condition`` and return the number updated."""
    n_updated = _rewrite_if_matched(
        table, condition, lambda df: changes.updated(df, condition, assignments)
    )
    logger.info("Updated %d rows of %s", n_updated, table.path)
    return n_updated


def delete_where(table: Table, condition: Column) -> int:
    """Delete the rows matching ``condition`` and return the number deleted."""
    n_deleted = _rewrite_if_matched(
        table, condition, lambda df: changes.drop_where(df, condition)
    )
    logger.info("Deleted %d rows of %s", n_deleted, table.path)
    return n_deleted


def _rewrite_if_matched(
    table: Table, condition: Column, transform: Callable[[DataFrame], DataFrame]
) -> int:
    """Count matching rows using predicate pushdown, and rewrite the table only if there are any."""
    base_version = table.version()
    df = table.read(base_version)
    n_matched = df.filter(condition).count()
    if n_matched:
        table.replace(transform(df), base=base_version)
    return n_matched


def split_clean(facts: DataFrame, clean: Table, quarantine: Table) -> dict[str, int]:
    """Write valid facts to the clean table and the rest, with their ``verdict``, to the quarantine table.

    Neither table is published until both are written. Returns the row count per validation status.
    """
    duplicate_days, metrics = checkpoint_with_metrics(find_duplicate_days(facts))
    validated_df = with_verdict(facts, duplicate_days, metrics["bytes"])
    is_clean = col("verdict") == "clean"
    replace_atomically(
        [
            (clean, validated_df.filter(is_clean).drop("verdict")),
            (quarantine, validated_df.filter(~is_clean)),
        ]
    )
    quarantine_counts = quarantine.read().groupBy("verdict").count().collect()
    counts = {
        **dict.fromkeys(VALIDATION_STATUSES, 0),
        "clean": clean.read().count(),
        **dict(quarantine_counts),
    }
    logger.info("Rows per verdict: %s", counts)
    return counts
