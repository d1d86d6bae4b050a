"""Incremental load that upserts newly arrived CSV files into the stored table.

Two auxiliary tables live under the table's path: ``_drop_files`` tracks the files of each run, and
``_drop_rejects`` holds rejected lines. A run is committed once the table's manifest lists it,
so its facts and its list of loaded files are committed atomically.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, left, lit, struct

from epiloom.functions.dates import utc_month, try_parse_date
from epiloom.jobs.corrections import (
    build_next_id_metadata,
    next_record_id,
    split_by_change_keys,
)
from epiloom.jobs.etl import authorize
from epiloom.jobs.run_log import Run
from epiloom.operators.changes import build_upserted_facts, replace_nan_with_null
from epiloom.operators.feeds import FeedFiles
from epiloom.operators.scaling import checkpoint, checkpoint_with_metrics, join_lookup
from epiloom.schema import FACT_KEY, PERMITTED_USERS
from epiloom.sources.inline import create_inline_df
from epiloom.sources.table import Table

_RUNS_KEY = "drop_runs"
_KEY_COLUMNS = list(FACT_KEY)


@dataclass(frozen=True)
class IncrementalRun:
    """Summary of a completed run. Use ``read_loaded_files`` to get its file names."""

    run_id: int
    user_id: str
    month: str
    n_files: int
    inserted: int
    replaced: int


def load_new_files(
    table: Table,
    lines: DataFrame,
    user_id: str | None,
    log_path: str | None = None,
    permitted_users: Sequence[str] = PERMITTED_USERS,
    after_run: Callable[[IncrementalRun], None] | None = None,
) -> list[IncrementalRun]:
    """Load unprocessed files in one run per UTC arrival month and return the completed runs.

    Each numeric value in a well-formed line with a key and a valid date becomes a fact. Facts are
    deduplicated by location, calendar day and indicator, preferring the latest arrival time, then the
    greatest file name, then the last line, even if files are submitted out of order. The selected fact
    replaces all stored rows for that key, regardless of their date format. Other rows are kept, with
    NaN replaced by null. A file is deferred until its header has arrived.

    Each run publishes a complete table version, so an interrupted job resumes at the first incomplete run.
    Rows unaffected by the new files are written once and shared by all of these versions.
    """
    spark, base_version = table.spark, table.version()
    authorize(Run(spark, user_id, "drops", log_path), permitted_users)
    loaded_files = read_loaded_files(table)
    feed = FeedFiles(
        join_lookup(lines, loaded_files.select("file_name"), ["file_name"], "left_anti")
    )
    new_files = feed.headers.select("file_name", "arrived_at", _arrival_month())
    monthly_file_counts = sorted(new_files.groupBy("month").count().collect())
    if not monthly_file_counts:
        return []
    _get_auxiliary_table(table, "rejects").append(feed.rejects(need_key=True))

    stored_df = replace_nan_with_null(table.read(base_version))
    facts = _get_latest_facts_per_month(feed)
    facts, metrics = checkpoint_with_metrics(
        _filter_stale_facts(facts, stored_df, loaded_files)
        if get_completed_runs(table)
        else facts
    )
    affected_df, unaffected_df = map(
        _restore_stored_dates,
        split_by_change_keys(_normalise_dates(stored_df), facts, metrics["bytes"]),
    )
    unaffected_folder = table.stage(unaffected_df)
    affected_df = checkpoint(affected_df)

    runs = []
    for month, n_files in monthly_file_counts:
        run = Run(spark, user_id, "drops", log_path)
        with run.stage("load") as event:
            run_files = new_files.filter(col("month") == month).withColumn(
                "run_id", lit(run.run_id).cast("bigint")
            )
            _get_auxiliary_table(table, "files").append(run_files.drop("month"))
            month_facts, next_id = facts.filter(col("month") == month), next_record_id(
                table, base_version
            )
            merged_df, observation = _upsert_facts(
                affected_df, month_facts, user_id, next_id, metrics["bytes"]
            )
            folder = table.stage(merged_df)
            completed_run = IncrementalRun(
                run.run_id,
                user_id,
                month,
                n_files,
                observation.get["inserted"],
                observation.get["updated"],
            )
            metadata = {
                _RUNS_KEY: [
                    *base_version.notes.get(_RUNS_KEY, []),
                    asdict(completed_run),
                ]
            }
            metadata |= build_next_id_metadata(
                [unaffected_folder, folder], next_id, observation.get["last_id"]
            )
            base_version = table.publish(
                base_version, [unaffected_folder, folder], base_version.schema, metadata
            )
            event.n_rows, event.n_cols = (
                completed_run.inserted + completed_run.replaced,
                len(stored_df.columns),
            )
            event.message = f"{n_files} files of {month}: {completed_run.inserted} facts inserted, {completed_run.replaced} replaced."
        affected_df = table.read_folders([folder], base_version.schema)
        runs.append(completed_run)
        if after_run:
            after_run(completed_run)
    return runs


def get_completed_runs(table: Table) -> list[IncrementalRun]:
    return [IncrementalRun(**run) for run in table.version().notes.get(_RUNS_KEY, [])]


def read_loaded_files(table: Table) -> DataFrame:
    """Return the ``file_name``, ``arrived_at`` and ``run_id`` of every file loaded by a completed run."""
    if run_ids := [run.run_id for run in get_completed_runs(table)]:
        return (
            _get_auxiliary_table(table, "files")
            .read()
            .filter(col("run_id").isin(run_ids))
        )
    return create_inline_df(
        table.spark, [], "file_name string, arrived_at timestamp, run_id bigint"
    )


def read_rejected_lines(table: Table) -> DataFrame:
    """Return the ``file_name``, ``line_no``, ``line`` and ``reason`` of every rejected line."""
    return _get_auxiliary_table(table, "rejects").read().distinct()


def _get_auxiliary_table(table: Table, name: str) -> Table:
    return Table(table.spark, f"{table.path}/_drop_{name}")


def _arrival_month() -> Column:
    return left(utc_month("arrived_at").cast("string"), lit(7)).alias("month")


def _get_latest_facts_per_month(feed: FeedFiles) -> DataFrame:
    latest_fact = F.max(
        struct("arrived_at", "file_name", "line_no", "latitude", "longitude", "value")
    )
    return (
        feed.keyed_facts()
        .groupBy(*_KEY_COLUMNS, _arrival_month())
        .agg(latest_fact.alias("newest"))
        .select(*_KEY_COLUMNS, "month", "newest.*")
    )


def _filter_stale_facts(
    facts: DataFrame, stored_df: DataFrame, loaded_files: DataFrame
) -> DataFrame:
    """Drop facts whose key already has a stored row from a file that arrived later."""
    source_arrivals = loaded_files.select(
        col("file_name").alias("source"),
        struct("arrived_at", "file_name").alias("held"),
    )
    stored_arrivals = join_lookup(
        stored_df.select(*_KEY_COLUMNS, "source"), source_arrivals, ["source"]
    )
    stored_arrivals = stored_arrivals.groupBy(*_KEY_COLUMNS).agg(
        F.max("held").alias("held")
    )
    is_newer = col("held").isNull() | (struct("arrived_at", "file_name") > col("held"))
    return (
        facts.join(stored_arrivals, _KEY_COLUMNS, "left").filter(is_newer).drop("held")
    )


def _normalise_dates(stored_df: DataFrame) -> DataFrame:
    return stored_df.withColumns(
        {"stored_date": col("date"), "date": try_parse_date(col("date")).cast("string")}
    )


def _restore_stored_dates(by_day: DataFrame) -> DataFrame:
    return by_day.withColumn("date", col("stored_date")).drop("stored_date")


def _upsert_facts(
    target_df: DataFrame, facts: DataFrame, user_id: str, next_id: int, size_bytes: int
) -> tuple[DataFrame, Observation]:
    """Upsert ``facts`` into ``target_df`` and return the result with an observation populated on write."""
    upserts = facts.withColumnsRenamed(
        {"arrived_at": "changed_at", "file_name": "source", "line_no": "change_id"}
    )
    upserts = upserts.withColumns({"op": lit("upsert"), "user_id": lit(user_id)})
    unchanged_df = _restore_stored_dates(
        join_lookup(
            _normalise_dates(target_df),
            facts.select(*_KEY_COLUMNS),
            _KEY_COLUMNS,
            "left_anti",
            size_bytes,
        )
    )
    merged_df = unchanged_df.unionByName(
        build_upserted_facts(_normalise_dates(target_df), upserts, next_id),
        allowMissingColumns=True,
    )
    observation = Observation()
    action_counts = [
        count_if(col("action") == action).alias(action)
        for action in ("inserted", "updated")
    ]
    return (
        merged_df.observe(
            observation, F.max("record_id").alias("last_id"), *action_counts
        ).select(*target_df.columns),
        observation,
    )
