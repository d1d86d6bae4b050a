"""Load monitoring queries over the run log and the audit columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiloom.operators import audits, monitoring
from epiloom.sources.dataset import read_named


def denied_access_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count denied load attempts per user and day."""
    return monitoring.count_denied_loads(read_named(spark, data_dir, "run_log"))


def stage_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly failure counts, durations and throughput for each stage."""
    return monitoring.stage_performance(read_named(spark, data_dir, "run_log"))


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that never completed their load, with the last stage and the source's recovery time."""
    return monitoring.unfinished_runs(read_named(spark, data_dir, "run_log"))


def odd_sized_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed loads with under a third, or over three times, their source's weekly median row count."""
    return monitoring.odd_sized_loads(read_named(spark, data_dir, "run_log"))


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per commit, user and source, and flag whether the user was authorized."""
    return audits.audit_lineage(read_named(spark, data_dir, "stored_facts"))
