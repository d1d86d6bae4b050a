"""Time series operators over the stored facts, with one value per location, indicator and day.

Revisions are deduplicated by aggregation before any window function runs, so a window partition
holds at most one row per calendar day, no matter how often a location was revised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    unix_date,
    when,
)

from epiloom.functions.dates import try_parse_date
from epiloom.functions.indicators import indicator_in, indicator_is
from epiloom.functions.locations import country_code, is_locality
from epiloom.functions.numbers import is_present
from epiloom.operators.scaling import checkpoint_with_metrics
from epiloom.schema import CASE_INDICATORS, REPORT_INDICATORS

SERIES_KEYS = ("location_key", "indicator")


def filter_dated_values(
    facts: DataFrame, indicators: Sequence[str] | None = None
) -> DataFrame:
    """Return facts that have a location, a valid date and a value, with ``date`` parsed to a date type."""
    return _filter_located_values(facts, indicators).filter(col("date").isNotNull())


def get_daily_values(
    facts: DataFrame, indicators: Sequence[str] | None = None
) -> DataFrame:
    """Return the most recently loaded value for each series and day."""
    return (
        filter_dated_values(facts, indicators)
        .groupBy(*SERIES_KEYS, "date")
        .agg(max_by("value", "record_id").alias("value"))
    )


def get_latest_values(
    facts: DataFrame, indicators: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the latest value of each series, with its date and the ``keep`` columns."""
    return (
        _filter_located_values(facts, indicators)
        .groupBy(*SERIES_KEYS)
        .agg(F.max(struct("date", "record_id", "value", *keep)).alias("latest"))
        .select(*SERIES_KEYS, "latest.*")
        .filter(col("date").isNotNull())
        .drop("record_id")
    )


def pivot_latest_values(facts: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Pivot to one row per location, with its latest date and the latest value of each indicator."""

    def latest_value(indicator: str) -> Column:
        is_candidate = indicator_is(indicator) & col("date").isNotNull()
        return F.max(when(is_candidate, struct("date", "record_id", "value")))[
            "value"
        ].alias(indicator)

    return (
        _filter_located_values(facts, indicators)
        .groupBy("location_key")
        .agg(F.max("date").alias("last_date"), *map(latest_value, indicators))
        .filter(col("last_date").isNotNull())
    )


def cumulative_to_increments(
    facts: DataFrame, indicators: Sequence[str] = REPORT_INDICATORS
) -> DataFrame:
    """Convert cumulative totals to increments since the previous report, flagging decreases."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    increment = col("value") - lag("value").over(series_window)
    return get_daily_values(facts, indicators).withColumns(
        {
            "new_count": increment,
            "gap_days": datediff("date", lag("date").over(series_window)),
            "fell": coalesce(increment < 0, lit(False)),
        }
    )


def weekly_trend(
    facts: DataFrame, indicators: Sequence[str] = CASE_INDICATORS
) -> DataFrame:
    """Sum locality increments per country, indicator and day, and add a 7-day moving average."""
    country_window = Window.partitionBy("country_code", "indicator").orderBy(
        unix_date("date")
    )
    return (
        cumulative_to_increments(facts.filter(is_locality()), indicators)
        .filter(col("new_count").isNotNull())
        .groupBy(country_code(), "indicator", "date")
        .agg(F.sum("new_count").alias("new_cases"))
        .withColumn(
            "avg_7d", F.sum("new_cases").over(country_window.rangeBetween(-6, 0)) / 7
        )
    )


def forward_filled_totals(
    facts: DataFrame, indicators: Sequence[str] = REPORT_INDICATORS
) -> DataFrame:
    """Compute daily totals per country, forward-filling each locality's last reported value.

    A value is valid from its date until the next report. Values with the same validity interval
    are summed before the intervals are exploded into days, so the exploded row count does not
    grow with the number of localities. Nothing is subtracted, so an extreme outlier affects
    only the days on which it is valid.
    """
    next_report_date = lead("date").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("date")
    )
    intervals = (
        get_daily_values(facts.filter(is_locality()), indicators)
        .withColumn("until", date_sub(next_report_date, 1))
        .groupBy(country_code(), "indicator", col("date").alias("since"), "until")
        .agg(F.sum("value").alias("total"), count("*").alias("n"))
    )
    intervals, metrics = checkpoint_with_metrics(
        intervals, last_day=F.max(unix_date("since"))
    )
    end_day = coalesce(unix_date("until"), lit(metrics["last_day"]).cast("int"))
    return (
        intervals.withColumn("day", explode(sequence(unix_date("since"), end_day)))
        .groupBy("country_code", "indicator", date_from_unix_date("day").alias("date"))
        .agg(
            F.sum("total").alias("total"),
            F.sum("n").alias("n_locations"),
            F.sum(when(col("day") == unix_date("since"), col("n")).otherwise(0)).alias(
                "n_fresh"
            ),
        )
    )


def _filter_located_values(
    facts: DataFrame, indicators: Sequence[str] | None
) -> DataFrame:
    """Return facts that have a location and a value, with invalid dates set to null.

    Callers that aggregate with max keep the null-date rows, since nulls sort first. Filtering
    them out beforehand would parse every date twice.
    """
    if indicators is not None:
        facts = facts.filter(indicator_in(indicators))
    valid_facts = facts.filter(col("location_key").isNotNull() & is_present("value"))
    return valid_facts.withColumn("date", try_parse_date(col("date")))
