"""Data quality and completeness checks for the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epiloom.jobs.maintenance import split_clean
from epiloom.operators import cleaning, coverage
from epiloom.sources.dataset import read_named, session_for_tables
from epiloom.sources.scratch import new_scratch_path
from epiloom.sources.table import Table


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose value is negative or an outlier for its indicator."""
    facts_df = read_named(spark, data_dir, "stored_facts")
    return cleaning.find_outliers(facts_df.select("record_id", "indicator", "value"))


def flag_suspect_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations with missing, out-of-range or placeholder coordinates."""
    return cleaning.find_suspect_coordinates(
        read_named(spark, data_dir, "stored_facts")
    )


def clean_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the facts into clean and quarantine tables, and return each record's validation result."""
    spark = session_for_tables(spark, data_dir, "stored_facts")
    scratch_dir = new_scratch_path(spark, "cleaning")
    clean_table = Table(spark, f"{scratch_dir}/clean")
    quarantine_table = Table(spark, f"{scratch_dir}/quarantine")
    split_clean(
        read_named(spark, data_dir, "stored_facts"), clean_table, quarantine_table
    )
    clean_df = clean_table.read().select("record_id", lit("clean").alias("verdict"))
    return clean_df.unionByName(quarantine_table.read().select("record_id", "verdict"))


def conflicting_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts stored with different values for the same location, date and indicator."""
    return cleaning.find_value_conflicts(
        read_named(
            session_for_tables(spark, data_dir, "stored_facts"),
            data_dir,
            "stored_facts",
        )
    )


def clip_extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's mean and standard deviation after three-sigma clipping."""
    return cleaning.sigma_clipped_stats(read_named(spark, data_dir, "stored_facts"))


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each country's locations that report each indicator."""
    return coverage.indicator_coverage(read_named(spark, data_dir, "stored_facts"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's number of reporting days, longest gap and days since its last report."""
    return coverage.reporting_gaps(read_named(spark, data_dir, "stored_facts"))


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ingestion lag in days per source and week."""
    return coverage.reporting_delays(read_named(spark, data_dir, "stored_facts"))


def hierarchy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each region's and country's reported value with the sum of its child locations."""
    return coverage.reconcile_levels(read_named(spark, data_dir, "stored_facts"))
