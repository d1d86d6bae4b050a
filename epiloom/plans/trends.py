"""Time series queries over the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiloom.operators import series
from epiloom.schema import NAMED_INDICATORS
from epiloom.sources.dataset import read_named


def latest_wide_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per location, with the latest values of the five named indicators as columns."""
    return series.pivot_latest_values(
        read_named(spark, data_dir, "stored_facts"), NAMED_INDICATORS
    )


def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases and vaccinations since the previous report, flagging decreases in cumulative totals."""
    return series.cumulative_to_increments(read_named(spark, data_dir, "stored_facts"))


def weekly_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases per country, sex and day, with a seven-day moving average."""
    return series.weekly_trend(read_named(spark, data_dir, "stored_facts"))


def carried_forward_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cumulative totals per country, forward-filling days on which a location did not report."""
    return series.forward_filled_totals(read_named(spark, data_dir, "stored_facts"))
