"""Apply a change feed of corrections to the stored table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, left, lit, xxhash64
from pyspark.sql.types import StructType

from epiloom.functions.dates import utc_month
from epiloom.operators.bloom import split_by_key_match
from epiloom.operators.changes import (
    build_upserted_facts,
    has_complete_key,
    is_applicable,
    get_latest_changes,
)
from epiloom.operators.scaling import (
    checkpoint,
    checkpoint_as_parquet,
    checkpoint_with_metrics,
    join_lookup,
)
from epiloom.schema import FACT_KEY
from epiloom.sources.table import Table, Version

logger = logging.getLogger(__name__)

_KEY_COLUMNS = list(FACT_KEY)
_NEXT_ID_KEY = "next_record_id"
_MERGE_METADATA_SCHEMA = StructType().add("change_id", "long").add("action", "string")


@dataclass(frozen=True)
class MergeCounts:
    updated: int
    inserted: int
    rejected: int


def merge_upserts(table: Table, changes_df: DataFrame) -> MergeCounts:
    """Merge the upserts in ``changes_df`` by key; the latest upsert per key replaces the matching rows.

    Upserts with an incomplete key are rejected. The table schema is unchanged; use
    ``read_with_merge_metadata`` to see the action taken on each row. Unmatched rows are not shuffled,
    except for a few Bloom filter false positives when there are too many keys to broadcast.
    """
    base_version = table.version()
    target_df = table.read(base_version)
    upserts_df = changes_df.filter(col("op") == "upsert")
    latest_df, metrics = checkpoint_with_metrics(get_latest_changes(upserts_df))
    matched_df, unmatched_df = split_by_change_keys(
        target_df, latest_df, metrics["bytes"]
    )

    observation = Observation()
    action_counts = [
        count_if(col("action") == name).alias(name) for name in ("updated", "inserted")
    ]
    next_id = next_record_id(table, base_version)
    unchanged_df = unmatched_df.withColumn("action", lit("kept"))
    merged_df = unchanged_df.unionByName(
        build_upserted_facts(matched_df, latest_df, next_id), allowMissingColumns=True
    )
    folders = [
        table.stage(
            merged_df.observe(
                observation, F.max("record_id").alias("id"), *action_counts
            )
        )
    ]
    table.publish(
        base_version,
        folders,
        base_version.schema,
        build_next_id_metadata(folders, next_id, observation.get["id"]),
    )

    rejected_count = (
        upserts_df.filter(~has_complete_key()).select("change_id").distinct().count()
    )
    counts = MergeCounts(
        observation.get["updated"], observation.get["inserted"], rejected_count
    )
    logger.info("Merged into %s: %s", table.path, counts)
    return counts


def apply_change_feed(
    table: Table, changes_df: DataFrame, after_load: Callable[[str], None] | None = None
) -> list[str]:
    """Apply upserts and deletes in one batch per UTC month of arrival, and return the months applied.

    Each batch commits a complete table version along with a checksum of the month's changes.
    A rerun skips months that are already applied and unchanged, so the job resumes after an
    interruption and picks up changes added to a month later. ``after_load`` is called with
    each month once it is committed.

    The latest change per key and month, including deletes, is stored in a change log alongside
    the table, so an out-of-order change never overwrites a newer one. Rows unaffected by any
    pending batch are written once and shared across the versions, so backfilling many months
    takes a single pass over the table.
    """
    base_version = table.version()
    feed_df = changes_df.filter(is_applicable()).withColumn(
        "month", left(utc_month("received_at").cast("string"), lit(7))
    )
    checksums = _compute_monthly_checksums(feed_df)
    applied_months = base_version.notes.get("months", {})
    pending_months = sorted(
        month
        for month, checksum in checksums.items()
        if applied_months.get(month) != checksum
    )
    if not pending_months:
        return []

    change_log = Table(table.spark, f"{table.path}/_ledger")
    change_log.append(
        get_latest_changes(
            feed_df.filter(col("month").isin(pending_months)), per=["month"]
        )
    )
    history_df = change_log.read()
    keys_df, metrics = checkpoint_with_metrics(
        history_df.filter(col("month").isin(pending_months))
        .select(*_KEY_COLUMNS)
        .distinct()
    )
    history_df = checkpoint_as_parquet(
        join_lookup(history_df, keys_df, _KEY_COLUMNS, "left_semi", metrics["bytes"])
    )

    target_df = read_with_merge_metadata(table, base_version).drop("action")
    matched_df, unmatched_df = split_by_change_keys(
        target_df, keys_df, metrics["bytes"]
    )
    unmatched_folder = table.stage(unmatched_df)

    for month in pending_months:
        applied_months = {**applied_months, month: checksums[month]}
        latest_df = checkpoint(
            get_latest_changes(
                history_df.filter(col("month").isin(list(applied_months)))
            )
        )
        next_id = next_record_id(table, base_version)
        upserted_df = build_upserted_facts(matched_df, latest_df, next_id)
        unchanged_df = join_lookup(
            matched_df,
            latest_df.select(*_KEY_COLUMNS),
            _KEY_COLUMNS,
            "left_anti",
            metrics["bytes"],
        )
        merged_df = unchanged_df.unionByName(upserted_df, allowMissingColumns=True)
        observation = Observation()
        folder = table.stage(
            merged_df.select(*target_df.columns).observe(
                observation, F.max("record_id").alias("id")
            )
        )
        folders = [unmatched_folder, folder]
        metadata = {
            "months": applied_months,
            **build_next_id_metadata(folders, next_id, observation.get["id"]),
        }
        base_version = table.publish(
            base_version, folders, base_version.schema, metadata
        )
        matched_df = table.read_folders([folder], target_df.schema)
        logger.info("Applied the changes received in %s to %s", month, table.path)
        if after_load:
            after_load(month)
    return pending_months


def read_with_merge_metadata(table: Table, version: Version | None = None) -> DataFrame:
    """Read the table with the ``change_id`` that produced each row and the last merge's ``action``.

    The action is ``updated``, ``inserted`` or ``kept``. Both columns are stored in the data files
    outside the table schema, so they are committed with the rows; any other rewrite leaves them null.
    """
    version = version or table.version()
    data_fields = [
        field
        for field in table.read(version).schema
        if field.name not in _MERGE_METADATA_SCHEMA.names
    ]
    return table.read_folders(
        version.folders, StructType([*data_fields, *_MERGE_METADATA_SCHEMA])
    )


def split_by_change_keys(
    target_df: DataFrame, changes_df: DataFrame, size_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``target_df`` into rows that match a key in ``changes_df`` and rows that do not."""
    return split_by_key_match(target_df, changes_df, _KEY_COLUMNS, size_bytes)


def next_record_id(table: Table, version: Version) -> int:
    """Return an id greater than any in the version, scanning only if the manifest has no valid cached id."""
    cached_entry = version.notes.get(_NEXT_ID_KEY, {})
    if cached_entry.get("of") == list(version.folders):
        return cached_entry["id"]
    return (table.read(version).agg(F.max("record_id")).first()[0] or 0) + 1


def build_next_id_metadata(
    folders: Sequence[str], next_id: int, max_written_id: int | None
) -> dict:
    """Build the manifest entry for ``next_record_id``, valid only while the table has exactly these folders."""
    return {
        _NEXT_ID_KEY: {
            "of": list(folders),
            "id": max(next_id, (max_written_id or 0) + 1),
        }
    }


def _compute_monthly_checksums(feed_df: DataFrame) -> dict[str, list[int]]:
    """Return the count and hash of each month's distinct change ids. Collects one row per month."""
    checksums_df = (
        feed_df.select("month", "change_id")
        .distinct()
        .groupBy("month")
        .agg(count("*"), bit_xor(xxhash64("change_id")))
    )
    return {month: checksum for month, *checksum in checksums_df.collect()}
