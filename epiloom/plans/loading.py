"""Validation and ingestion queries for the source data: the wide snapshot and the CSV feed files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epiloom.functions.cells import nullify_missing
from epiloom.jobs import etl
from epiloom.jobs.drops import load_drops
from epiloom.jobs.incremental import load_new_files
from epiloom.jobs.run_log import Run
from epiloom.operators import coverage, validation
from epiloom.operators.changes import replace_nan_with_null
from epiloom.operators.feeds import FeedFiles
from epiloom.operators.scaling import checkpoint, repartition_small_scan
from epiloom.schema import FACT_COLUMNS
from epiloom.sources.dataset import read_named, create_working_copy
from epiloom.sources.scratch import new_scratch_path
from epiloom.sources.table import Table

logger = logging.getLogger(__name__)


def transform_wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the snapshot into deduplicated facts, logging validation warnings and the output size."""
    wide_df = read_named(spark, data_dir, "snapshot_wide")
    etl.validate(wide_df)
    return etl.transform(Run(spark, None, None), wide_df)


def validate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report absent required columns and missing values per column, and log the overall status."""
    results_df = checkpoint(validation.check_columns(_read_snapshot(spark, data_dir)))
    logger.info(
        "Verdict on the snapshot: %s", validation.get_overall_status(results_df)
    )
    return results_df


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete snapshot rows with their missing-value count and first missing column."""
    key_columns = [
        nullify_missing(col(name)).alias(name) for name in ("location_key", "date")
    ]
    incomplete_df = validation.find_incomplete_rows(_read_snapshot(spark, data_dir))
    return incomplete_df.select(*key_columns, "n_missing", "first_missing")


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-missing values per indicator that a numeric cast would silently turn into null."""
    return validation.count_coercion_losses(_read_snapshot(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that loading the snapshot would add, change or remove."""
    facts_df = read_named(spark, data_dir, "stored_facts")
    return coverage.diff_snapshot(_read_snapshot(spark, data_dir), facts_df)


def parse_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct facts of all drops, as written; bad lines and files go to a second table."""
    scratch_dir = new_scratch_path(spark, "drops")
    facts_table = Table(spark, f"{scratch_dir}/facts")
    load_drops(
        read_named(spark, data_dir, "feed_lines"),
        facts_table,
        Table(spark, f"{scratch_dir}/rejects"),
    )
    return facts_table.read()


def incremental_load(
    spark: SparkSession, data_dir: str, user_id: str = "user_123"
) -> DataFrame:
    """Upsert the feed files into a copy of the stored facts, month by month, and return the result."""
    table = create_working_copy(spark, data_dir, "stored_facts")
    load_new_files(
        table,
        read_named(spark, data_dir, "feed_lines"),
        user_id,
        new_scratch_path(spark, "run-log"),
    )
    return replace_nan_with_null(table.read()).select(*FACT_COLUMNS, "source")


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed lines that a load rejects, with reasons, for reporting back to the provider."""
    return FeedFiles(read_named(spark, data_dir, "feed_lines")).rejects()


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feed file for an invalid header, malformed lines, missing keys and invalid dates."""
    return FeedFiles(read_named(spark, data_dir, "feed_lines")).verdicts()


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each feed column was first and last seen, and its count of non-missing values."""
    return FeedFiles(read_named(spark, data_dir, "feed_lines")).column_history()


def _read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_named(spark, data_dir, "snapshot_wide"))
