"""Reporting coverage and gaps, and reconciliation across location levels and between loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    lag,
    lit,
    percentile,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from epiloom.functions.cells import column_name_at
from epiloom.functions.dates import utc_day, utc_week, try_parse_date
from epiloom.functions.locations import country_code, parent_key
from epiloom.functions.numbers import is_present, sum_or_zero
from epiloom.operators.reshape import indicator_columns, explode_cells
from epiloom.operators.scaling import checkpoint, checkpoint_with_metrics
from epiloom.operators.series import SERIES_KEYS, filter_dated_values, get_latest_values
from epiloom.schema import NAMED_INDICATORS

_INDICATOR_BLOCKS = 32


def indicator_coverage(facts: DataFrame) -> DataFrame:
    """Compute the fraction of each country's locations that report each indicator."""
    facts_with_location = facts.filter(col("location_key").isNotNull())
    has_value = is_present("value")
    reporting_counts = checkpoint(
        facts_with_location.groupBy(*SERIES_KEYS)
        .agg(
            bool_or(has_value).alias("reports"),
            F.max(when(has_value, try_parse_date(col("date")))).alias("last_date"),
        )
        .groupBy(country_code(), "indicator")
        .agg(
            count_if("reports").alias("n_reporting"),
            F.max("last_date").alias("last_date"),
        )
    )
    countries = facts_with_location.groupBy(country_code()).agg(
        count_distinct("location_key").alias("n_locations")
    )
    # Cross join countries and indicators to expose the pairs that never occur. The join is
    # split into hash blocks so that neither side has to fit in a single task.
    block = pmod(F.hash("indicator"), lit(_INDICATOR_BLOCKS))
    indicators = (
        reporting_counts.select("indicator").distinct().withColumn("block", block)
    )
    all_blocks = explode(sequence(lit(0), lit(_INDICATOR_BLOCKS - 1)))
    n_reporting = coalesce("n_reporting", lit(0))
    return (
        countries.withColumn("block", all_blocks)
        .join(indicators, "block")
        .join(reporting_counts, ["country_code", "indicator"], "left")
        .select(
            "country_code",
            "indicator",
            "n_locations",
            n_reporting.alias("n_reporting"),
            (n_reporting / col("n_locations")).alias("coverage"),
            "last_date",
        )
    )


def reporting_gaps(facts: DataFrame) -> DataFrame:
    """Compute each location's number of reporting days, longest gap, and days since its last report.

    ``silent_days`` is relative to the latest date of any location, so it reveals those that stopped reporting.
    """
    previous_date = lag("date").over(Window.partitionBy("location_key").orderBy("date"))
    locations = (
        filter_dated_values(facts)
        .select("location_key", "date")
        .distinct()
        .withColumn("pause", coalesce(datediff("date", previous_date) - 1, lit(0)))
        .groupBy("location_key")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("n_days"),
            F.max("pause").alias("longest_pause_days"),
        )
    )
    last_day = unix_date("last_date")
    locations, metrics = checkpoint_with_metrics(locations, newest=F.max(last_day))
    return locations.withColumn(
        "silent_days", lit(metrics["newest"]).cast("int") - last_day
    )


def reporting_delays(facts: DataFrame, late_days: int = 7) -> DataFrame:
    """Summarize the delay in days between a fact's date and its first load, per source and load week.

    Facts are pre-aggregated by delay, so each percentile buffer holds one entry per distinct delay.
    """
    keys = ["source", "week_start"]
    delay, n = col("delay"), col("count")
    delay_days = datediff(utc_day("created_at"), try_parse_date(col("date")))
    return (
        facts.groupBy(
            "source",
            utc_week("created_at").alias("week_start"),
            delay_days.alias("delay"),
        )
        .count()
        .filter(delay.isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n_facts"),
            sum_or_zero(when(delay > late_days, n)).alias("n_late"),
            percentile(delay, 0.5, n).alias("median_days"),
            percentile(delay, 0.95, n).alias("p95_days"),
            F.max(delay).alias("max_days"),
        )
    )


def reconcile_levels(
    facts: DataFrame, indicators: Sequence[str] = NAMED_INDICATORS
) -> DataFrame:
    """Compare each region's or country's latest value with the sum of its direct children.

    Each value is emitted under both its parent's key and its own, so a single aggregation
    replaces a self-join.
    """
    value = col("value")
    null_value = lit(None).cast("double")
    as_child = struct(parent_key(), value.alias("part"), null_value.alias("own"))
    as_parent = struct(
        col("location_key").alias("parent_key"),
        null_value.alias("part"),
        value.alias("own"),
    )
    return (
        get_latest_values(facts, indicators)
        .select("indicator", inline(array(as_child, as_parent)))
        .filter(col("parent_key").isNotNull())
        .groupBy("parent_key", "indicator")
        .agg(
            count("part").alias("n_children"),
            F.sum("part").alias("children_total"),
            F.max("own").alias("parent_value"),
        )
        .filter(col("n_children") > 0)
        .withColumn("difference", col("parent_value") - col("children_total"))
    )


def diff_snapshot(wide_df: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the values that a snapshot would add, change or remove, relative to the latest stored values.

    If the snapshot has multiple values for a location and indicator, the maximum is used.
    """
    indicators = indicator_columns(wide_df)
    new_values = (
        explode_cells(wide_df, indicators)
        .filter(col("location_key").isNotNull() & col("value").isNotNull())
        .groupBy(
            "location_key",
            column_name_at(indicators, col("position")).alias("indicator"),
        )
        .agg(F.max("value").alias("new_value"))
    )
    old_values = get_latest_values(facts).select(
        *SERIES_KEYS, col("value").alias("old_value")
    )
    status = (
        when(col("old_value").isNull(), "added")
        .when(col("new_value").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old_values.join(new_values, list(SERIES_KEYS), "full")
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(*SERIES_KEYS, status.alias("status"), "old_value", "new_value")
    )
