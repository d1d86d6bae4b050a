"""Exact and approximate profiling queries for the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiloom.functions.numbers import nan_to_null
from epiloom.jobs import etl
from epiloom.jobs.run_log import Run
from epiloom.operators import profile, sketches
from epiloom.operators.correlations import pairwise_correlations
from epiloom.operators.ordering import top_n_rows
from epiloom.operators.quantiles import QUARTILES
from epiloom.operators.scaling import repartition_small_scan
from epiloom.schema import FACT_KEY
from epiloom.sources.dataset import read_named, table_path


def summarize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary job's profile of all stored columns: counts, most frequent values and quartiles."""
    return etl.summarize(Run(spark, None, None), table_path(data_dir, "stored_facts"))[
        "profile"
    ]


def indicator_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, sum and count of each indicator's values, without filtering."""
    return profile.indicator_stats(read_named(spark, data_dir, "stored_facts"))


def profile_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distribution statistics per indicator, including exact quartiles."""
    return profile.indicator_profiles(read_named(spark, data_dir, "stored_facts"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five facts in a deterministic order, for inspection after a load."""
    facts_df = read_named(spark, data_dir, "stored_facts").select(
        "record_id", *FACT_KEY, nan_to_null("value")
    )
    return top_n_rows(facts_df, [*FACT_KEY, "record_id"]).select(
        "position", *facts_df.columns
    )


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all stored columns in a single pass, with approximate distinct counts and quartiles."""
    return sketches.approximate_profile(read_named(spark, data_dir, "stored_facts"))


def approx_indicator_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each indicator."""
    facts_df = read_named(spark, data_dir, "stored_facts")
    return sketches.approximate_quantiles(facts_df, {**QUARTILES, "q99": 0.99})


def approx_reporting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative counts of distinct reporting locations."""
    return sketches.approximate_location_counts(
        read_named(spark, data_dir, "stored_facts")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that account for at least 1% of a string column."""
    facts_df = read_named(spark, data_dir, "stored_facts")
    return sketches.find_frequent_values(facts_df, profile.text_columns(facts_df))


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the snapshot's indicators across localities, for feature selection."""
    return pairwise_correlations(
        repartition_small_scan(read_named(spark, data_dir, "snapshot_wide"))
    )
