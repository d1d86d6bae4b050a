"""ETL job that loads a wide CSV snapshot into a long-format fact table with audit columns."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from epiloom.errors import SourceError
from epiloom.functions.numbers import sum_or_zero
from epiloom.jobs.run_log import Run, StageEvent
from epiloom.operators import changes, profile, reshape, validation
from epiloom.operators.scaling import (
    checkpoint,
    repartition_small_scan,
    repartition_text_scan,
)
from epiloom.schema import AUDIT_COLUMNS, FACT_COLUMNS, ID_COLUMNS, PERMITTED_USERS
from epiloom.sources.column_types import with_inferred_types
from epiloom.sources.csv_files import read_csv, cast_snapshot
from epiloom.sources.csv_ranges import SPLIT_BYTES
from epiloom.sources.table import overwrite_table, read_table

logger = logging.getLogger(__name__)

PROCESSES = ("extract", "transform", "load", "etl", "summary")


@dataclass(frozen=True)
class ProcessResult:
    """The output tables of a process, keyed by name, and its stage events."""

    tables: dict[str, DataFrame]
    events: list[StageEvent]


def run_process(
    spark: SparkSession,
    process: str,
    user_id: str | None,
    source: str | None,
    *,
    snapshot_path: str | None = None,
    table_path: str | None = None,
    log_path: str | None = None,
    permitted_users: Sequence[str] = PERMITTED_USERS,
    multiline: bool = True,
    split_bytes: int = SPLIT_BYTES,
    table_format: str = "parquet",
    infer_types: bool = False,
) -> ProcessResult:
    """Run one of ``PROCESSES`` by name.

    ``extract`` returns the typed ``wide`` table and ``transform`` returns ``facts``; neither writes.
    ``load`` and ``etl`` also overwrite the table and return it as ``stored``, and ``etl`` includes
    the wide table. All four start from the source files. ``summary`` reads the stored table
    and returns its ``profile`` and ``indicators``.

    ``multiline`` and ``split_bytes`` are passed to ``read_csv``. With ``infer_types``, ``extract`` infers
    each column's type from its values instead of casting all but the known string columns to numbers.
    """
    if process not in PROCESSES:
        raise ValueError(
            f"Unknown process {process!r}; choose from {', '.join(PROCESSES)}."
        )
    reads_snapshot = process != "summary"
    writes_table = process in ("load", "etl")
    if reads_snapshot and not snapshot_path:
        raise ValueError(f"Process {process} needs a snapshot path.")
    if (writes_table or not reads_snapshot) and not table_path:
        raise ValueError(f"Process {process} needs a table path.")

    run = Run(spark, user_id, source, log_path)
    if not reads_snapshot:
        return ProcessResult(summarize(run, table_path, table_format), run.events)
    if writes_table:
        authorize(run, permitted_users)
    read_args = (snapshot_path, multiline, split_bytes)
    if process == "extract":
        wide_df = (
            extract_with_inferred_schema(run, *read_args)
            if infer_types
            else cast_snapshot(extract(run, *read_args))
        )
        return ProcessResult({"wide": wide_df}, run.events)
    raw_df, facts = extract_and_transform(run, *read_args)
    tables = (
        {"wide": cast_snapshot(raw_df), "facts": facts}
        if process == "etl"
        else {"facts": facts}
    )
    if writes_table:
        tables["stored"] = load(
            run, tables["facts"], table_path, permitted_users, table_format=table_format
        )
    return ProcessResult(tables, run.events)


def authorize(run: Run, permitted_users: Sequence[str] = PERMITTED_USERS) -> None:
    """Log a denied load and raise ``PermissionError`` if the run's user is not permitted to load."""
    if run.user_id not in permitted_users:
        with run.stage("load"):
            raise PermissionError(
                f"User {run.user_id!r} may not replace the stored table."
            )


def validate(wide_df: DataFrame) -> validation.SnapshotCheck:
    """Validate a snapshot and log any issues as warnings, without failing the run."""
    return _log_validation_result(validation.check_snapshot(wide_df))


def extract(
    run: Run, snapshot_path: str, multiline: bool = True, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the snapshot as string columns and validate it in full before anything is written."""
    with _extract_stage(run, snapshot_path) as event:
        wide_df = read_csv(run.spark, snapshot_path, multiline, split_bytes)
        _record_warnings(validate(wide_df), event)
    return wide_df


def extract_with_inferred_schema(
    run: Run, snapshot_path: str, multiline: bool = True, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read and validate a snapshot with an unknown schema and infer its column types, parsing it only once."""
    with _extract_stage(run, snapshot_path) as event:
        raw_df = checkpoint(
            repartition_text_scan(
                read_csv(run.spark, snapshot_path, multiline, split_bytes)
            )
        )
        _record_warnings(validate(raw_df), event)
        return with_inferred_types(raw_df)


def transform(
    run: Run, wide_df: DataFrame, indicators: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot a raw snapshot into deduplicated long-format facts.

    The facts are checkpointed while still packed, at a fraction of their final size. This makes
    the recorded stage duration accurate and lets a retried load skip the shuffle.
    """
    with run.stage("transform") as event:
        indicator_cols = reshape.indicator_columns(wide_df, indicators)
        packed_df, counts = _checkpoint_packed_facts(
            repartition_small_scan(wide_df), indicator_cols
        )
        event.n_rows, event.n_cols = counts.n_facts, len(FACT_COLUMNS)
        return reshape.unpack_facts(packed_df, indicator_cols)


def extract_and_transform(
    run: Run, snapshot_path: str, multiline: bool = True, split_bytes: int = SPLIT_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return the raw snapshot and its facts, running both stages from a single parse.

    The task that reads a file split also parses, validates and packs it, so only packed facts
    are shuffled. Packing time is attributed to the extract stage.
    """
    with _extract_stage(run, snapshot_path) as event:
        wide_df = read_csv(run.spark, snapshot_path, multiline, split_bytes)
        if can_reshape := set(ID_COLUMNS) < set(wide_df.columns):
            indicator_cols = reshape.indicator_columns(wide_df, None)
            packed_df, counts = _checkpoint_packed_facts(
                wide_df,
                indicator_cols,
                n_rows=lit(True),
                n_incomplete=validation.is_incomplete(wide_df),
            )
            _record_warnings(
                _log_validation_result(
                    validation.SnapshotCheck(
                        counts.n_rows, len(wide_df.columns), counts.n_incomplete, ()
                    )
                ),
                event,
            )
        else:
            _record_warnings(validate(wide_df), event)
    if not can_reshape:
        return wide_df, transform(run, wide_df)
    with run.stage("transform") as event:
        event.n_rows, event.n_cols = counts.n_facts, len(FACT_COLUMNS)
        return wide_df, reshape.unpack_facts(packed_df, indicator_cols)


@contextmanager
def _extract_stage(run: Run, snapshot_path: str) -> Iterator[StageEvent]:
    with run.stage("extract") as event:
        try:
            yield event
        except (PySparkException, Py4JError) as error:
            raise SourceError(
                f"The CSV files at {snapshot_path} are malformed."
            ) from error


def _log_validation_result(
    result: validation.SnapshotCheck,
) -> validation.SnapshotCheck:
    for warning in result.warnings:
        logger.warning("%s", warning)
    return result


def _record_warnings(result: validation.SnapshotCheck, event: StageEvent) -> None:
    event.n_rows, event.n_cols = result.n_rows, result.n_cols
    event.message = " ".join(result.warnings) or None


def _checkpoint_packed_facts(
    wide_df: DataFrame, indicator_cols: Sequence[str], **count_conditions: Column
) -> tuple[DataFrame, Row]:
    """Checkpoint the packed facts, then count the facts and the input rows matching each condition.

    The counts are computed from the checkpoint because task metrics would double-count
    any work that is recomputed after an executor is lost.
    """
    packed_df = checkpoint(
        reshape.sort_packed_facts(
            reshape.pack_facts(wide_df, indicator_cols, **count_conditions)
        )
    )
    totals = (sum_or_zero(name).alias(name) for name in count_conditions)
    return (
        packed_df,
        packed_df.agg(reshape.count_packed_facts().alias("n_facts"), *totals).first(),
    )


def add_audit_columns(
    facts: DataFrame,
    user_id: str,
    source: str | None,
    at: datetime | None = None,
    first_id: int = 0,
) -> DataFrame:
    """Add the six audit columns. Other columns pass through, with NaN replaced by null."""
    data_cols = [name for name in facts.columns if name not in AUDIT_COLUMNS]
    audited_df = changes.with_record_id(
        changes.with_audit_timestamps(changes.replace_nan_with_null(facts), at),
        first_id,
    )
    return changes.with_lineage(audited_df, user_id, source).select(
        *data_cols, *AUDIT_COLUMNS
    )


def load(
    run: Run,
    facts: DataFrame,
    table_path: str,
    permitted_users: Sequence[str] = PERMITTED_USERS,
    at: datetime | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Authorize the user, add audit columns, overwrite the table and return the stored result.

    New columns in ``facts`` are added to the schema, and existing columns it lacks are filled with
    nulls. If the write fails, ``LoadError`` is raised and readers still see the previous load.
    """
    authorize(run, permitted_users)
    with run.stage("load") as event:
        stored_df = overwrite_table(
            add_audit_columns(facts, run.user_id, run.source, at),
            table_path,
            table_format,
        )
        event.n_rows, event.n_cols = stored_df.count(), len(stored_df.columns)
    return stored_df


def summarize(
    run: Run, table_path: str, table_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Return a column ``profile`` of the stored table and summary statistics for its ``indicators``."""
    with run.stage("summary") as event:
        profile_df, indicator_stats = profile.describe_facts(
            read_table(run.spark, table_path, table_format)
        )
        event.n_rows, event.n_cols = indicator_stats.count(), len(
            indicator_stats.columns
        )
        return {
            "profile": profile_df,
            "indicators": indicator_stats.orderBy("indicator"),
        }
