"""Individual load, profiling and reporting steps, each exposed as a standalone query.

Use these to debug a report by inspecting each step's output on the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, explode, lit

from epiloom.functions import cells, coordinates, dates, indicators, numbers
from epiloom.operators import changes, geo, profile, reports, reshape, validation
from epiloom.operators.ordering import with_position
from epiloom.operators.scaling import repartition_small_scan
from epiloom.schema import (
    CASE_INDICATORS,
    FACT_COLUMNS,
    FEMALE_CASES,
    MALE_CASES,
    REPORT_INDICATORS,
    REQUIRED_COLUMNS,
    VACCINATED,
)
from epiloom.sources.dataset import (
    read_named,
    session_for_tables,
    table_path,
    create_working_copy,
)
from epiloom.sources.inline import population_table
from epiloom.sources.table import read_table

# Reading and writing


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored facts by path."""
    return changes.replace_nan_with_null(
        read_table(spark, table_path(data_dir, "stored_facts"))
    )


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a working copy of the fact table with its own rows, compacting its files, and read it back."""
    table = create_working_copy(spark, data_dir, "stored_facts")
    table.replace(changes.replace_nan_with_null(table.read()))
    return table.read()


def inline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join vaccination totals with the built-in population table to show which countries it lacks."""
    totals_df = reports.sum_by_country(
        _load_report_totals(spark, data_dir, [VACCINATED])
    )
    return totals_df.join(population_table(spark), "country", "full")


# Snapshot validation


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's row and column counts after the extract and transform stages."""
    wide_df = read_named(spark, data_dir, "snapshot_wide")
    packed_df = reshape.pack_facts(
        repartition_small_scan(wide_df), reshape.indicator_columns(wide_df)
    )
    extract_shape_df = wide_df.agg(
        lit("extract"), count("*"), lit(len(wide_df.columns))
    )
    transform_shape_df = packed_df.agg(
        lit("transform"), reshape.count_packed_facts(), lit(len(FACT_COLUMNS))
    )
    return extract_shape_df.union(transform_shape_df).toDF("stage", "n_rows", "n_cols")


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the key and date columns are present, and count their missing values."""
    wide_df = read_named(spark, data_dir, "snapshot_wide")
    # Always keep the first column so that rows are counted even if both required columns are absent.
    pruned_df = wide_df.drop(
        *(name for name in wide_df.columns[1:] if name not in REQUIRED_COLUMNS)
    )
    checks_df = validation.check_columns(pruned_df).filter("required")
    return checks_df.select("column_name", "present", "n_missing")


def has_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the snapshot has missing values, and count the affected rows."""
    summary_df = validation.measure_completeness(
        read_named(spark, data_dir, "snapshot_wide")
    )
    return summary_df.select(
        (col("n_incomplete_rows") > 0).alias("has_nulls"), "n_incomplete_rows", "n_rows"
    )


# Snapshot cleaning and reshaping


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot key with and without its leading and trailing whitespace."""
    key = col("location_key")
    return read_named(spark, data_dir, "snapshot_wide").select(
        key, cells.strip_whitespace(key).alias("stripped")
    )


def lower_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot key with the normalised form used for storage: trimmed and lowercased."""
    key = col("location_key")
    return read_named(spark, data_dir, "snapshot_wide").select(
        key, cells.normalise_key(key).alias("normalised")
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw indicator value with its parsed number and occurrence count."""
    wide_df = repartition_small_scan(read_named(spark, data_dir, "snapshot_wide"))
    cells_df = wide_df.select(
        explode(cells.columns_to_array(reshape.indicator_columns(wide_df))).alias(
            "cell"
        )
    )
    counts_df = cells_df.groupBy("cell").agg(count("*").alias("n_cells"))
    return counts_df.select(
        "cell", cells.cell_number(col("cell")).alias("value"), "n_cells"
    )


def unpivot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the snapshot to one row per indicator cell, without deduplicating."""
    return reshape.unpivot(
        repartition_small_scan(read_named(spark, data_dir, "snapshot_wide"))
    )


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts with ``indicator`` renamed to ``variable`` for legacy consumers."""
    return _read_facts(spark, data_dir).withColumnRenamed("indicator", "variable")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored facts on all six fact columns."""
    return (
        _read_facts(session_for_tables(spark, data_dir, "stored_facts"), data_dir)
        .drop("record_id")
        .distinct()
    )


# Audit and lineage columns


def audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the three audit timestamps to the facts, using the current time as the load time."""
    return changes.with_audit_timestamps(_read_facts(spark, data_dir))


def record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new unique record IDs to the facts, keeping the existing ones as ``stored_id``."""
    return changes.with_record_id(
        _read_facts(spark, data_dir).withColumnRenamed("record_id", "stored_id")
    )


def lineage_columns(
    spark: SparkSession, data_dir: str, user_id: str = "user_123", source: str = "API"
) -> DataFrame:
    """Add the user and source lineage columns of a new load to the facts."""
    return changes.with_lineage(_read_facts(spark, data_dir), user_id, source)


# Profiling the stored table


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the numeric columns."""
    facts_df = read_named(spark, data_dir, "stored_facts")
    return profile.describe_numeric(facts_df, profile.numeric_columns(facts_df))


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of the string columns."""
    facts_df = read_named(spark, data_dir, "stored_facts")
    return profile.describe_text(facts_df, profile.text_columns(facts_df))


def profile_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, min, max and exact quartiles of the audit timestamps, in epoch seconds."""
    facts_df = read_named(spark, data_dir, "stored_facts")
    return profile.describe_numeric(facts_df, profile.timestamp_columns(facts_df)).drop(
        "std"
    )


# Filtering facts for the reports


def filter_has_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that have both a latitude and a longitude."""
    return _read_facts(spark, data_dir, coordinates.has_coordinates())


def filter_indicator_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts for the three report indicators."""
    return _read_facts(spark, data_dir, indicators.indicator_in(REPORT_INDICATORS))


def filter_indicator_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts except vaccinations."""
    return _read_facts(spark, data_dir, indicators.indicator_not_in([VACCINATED]))


def filter_indicator_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vaccination facts."""
    return _read_facts(spark, data_dir, indicators.indicator_is(VACCINATED))


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts with a value greater than 0."""
    return _read_facts(spark, data_dir, numbers.is_positive("value"))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stored date string with its parsed date and row count.

    The parsed date is null for strings that would cause a report to fail.
    """
    counts_df = (
        _read_facts(spark, data_dir).groupBy("date").agg(count("*").alias("n_rows"))
    )
    return counts_df.select(
        "date", dates.try_parse_date(col("date")).alias("day"), "n_rows"
    )


# Mapping facts to countries


def round_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stored coordinate pair with its grid cell, rounded to two decimal places."""
    points_df = (
        _read_facts(spark, data_dir, coordinates.has_coordinates())
        .select(*geo.POINT_COLUMNS)
        .distinct()
    )
    rounded_cols = [
        coordinates.round_coordinate(name).alias(alias)
        for name, alias in zip(geo.POINT_COLUMNS, ("lat", "lng"))
    ]
    return points_df.select(*geo.POINT_COLUMNS, *rounded_cols)


def join_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facts of all indicators to the gazetteer by coordinates, adding each matching city's attributes."""
    facts_df = _read_facts(spark, data_dir)
    gazetteer_df = read_named(spark, data_dir, "gazetteer")
    city_cols = [name for name in gazetteer_df.columns if name not in ("lat", "lng")]
    return geo.join_cities(facts_df, gazetteer_df, city_cols).select(
        *facts_df.columns, *city_cols
    )


def join_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join vaccination totals to the population table, dropping unmatched countries."""
    population_df = read_named(spark, data_dir, "country_population")
    return reports.with_population(sum_by_country(spark, data_dir), population_df)


# Aggregation, pivoting, sorting and formatting


def sum_by_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total of each report indicator."""
    return reports.sum_by_indicator(_load_report_totals(spark, data_dir))


def pivot_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals, pivoted to one column per report indicator."""
    return reports.sum_by_day(
        _load_report_totals(spark, data_dir, by_date=True), REPORT_INDICATORS
    )


def mean_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each report indicator per country."""
    return reports.mean_by_country(_load_report_totals(spark, data_dir))


def sum_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fully vaccinated people per country, including countries absent from the population table."""
    return reports.sum_by_country(_load_report_totals(spark, data_dir, [VACCINATED]))


def unstack_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean cases per country to one column per sex, leaving missing values null."""
    return reports.pivot_mean_cases(
        _load_report_totals(spark, data_dir, CASE_INDICATORS)
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean cases per country to one column per sex, filling missing values with 0."""
    return unstack_indicators(spark, data_dir).na.fill(0.0, [FEMALE_CASES, MALE_CASES])


def sort_by_last_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the per-country pivot table by its last column, descending."""
    pivoted_df = fill_missing(spark, data_dir)
    return pivoted_df.orderBy(desc(pivoted_df.columns[-1]), "country")


def sort_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vaccination totals per country in descending order."""
    return sum_by_country(spark, data_dir).orderBy(desc("value"), "country")


def sort_by_group_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-indicator statistics, sorted by indicator name."""
    return profile.indicator_stats(read_named(spark, data_dir, "stored_facts")).orderBy(
        "indicator"
    )


def rank_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by vaccination total, including those absent from the population table."""
    return with_position(sum_by_country(spark, data_dir), desc("value"), "country")


def format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the per-country means in the three number formats used for chart labels."""
    return mean_by_country(spark, data_dir).withColumns(
        {
            "whole": indicators.format_decimal("value"),
            "one_decimal": indicators.format_decimal("value", 1),
            "grouped": indicators.format_decimal("value", thousands=True),
        }
    )


def label_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total of each report indicator with its display name."""
    return sum_by_indicator(spark, data_dir).withColumn(
        "label", indicators.indicator_label()
    )


def _read_facts(
    spark: SparkSession, data_dir: str, condition: Column | None = None
) -> DataFrame:
    facts_df = read_named(spark, data_dir, "stored_facts").select(
        "record_id", *FACT_COLUMNS
    )
    return changes.replace_nan_with_null(
        facts_df if condition is None else facts_df.filter(condition)
    )


def _load_report_totals(
    spark: SparkSession,
    data_dir: str,
    indicator_names: Sequence[str] = REPORT_INDICATORS,
    by_date: bool = False,
) -> DataFrame:
    facts_df, gazetteer_df = (
        read_named(spark, data_dir, name) for name in ("stored_facts", "gazetteer")
    )
    return reports.report_totals(facts_df, gazetteer_df, indicator_names, by_date)
