"""Report tables for the four charts.

All are derived from ``report_totals``, a small aggregate that scans the facts once. Note that
they double count: cumulative values are summed across all stored dates, and regions are included
alongside their localities. See ``epiloom.operators.rates`` for metrics that count each location once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from epiloom.functions.coordinates import has_coordinates
from epiloom.functions.dates import parse_date_strict
from epiloom.functions.indicators import (
    indicator_in,
    indicator_is,
    indicator_label,
    format_decimal,
)
from epiloom.functions.numbers import is_positive
from epiloom.operators.geo import (
    POINT_COLUMNS,
    CityMatchConfig,
    distinct_points,
    aggregate_matched_facts,
)
from epiloom.operators.nearest import nearest_city
from epiloom.operators.ordering import with_position
from epiloom.operators.reshape import to_wide
from epiloom.operators.scaling import checkpoint, union_all
from epiloom.schema import (
    CASE_INDICATORS,
    FEMALE_CASES,
    MALE_CASES,
    REPORT_INDICATORS,
    VACCINATED,
)

_CASE_INDICATORS = (FEMALE_CASES, MALE_CASES)


def report_totals(
    facts: DataFrame,
    gazetteer: DataFrame,
    indicators: Sequence[str] = REPORT_INDICATORS,
    by_date: bool = True,
    matching: CityMatchConfig = CityMatchConfig(),
) -> DataFrame:
    """Aggregate ``total`` and ``n_facts`` by country, indicator and, if ``by_date``, the date string."""
    group_cols = ["indicator", "date"] if by_date else ["indicator"]
    return aggregate_matched_facts(
        facts.filter(indicator_in(indicators)), gazetteer, group_cols, matching
    )


def sum_by_indicator(totals: DataFrame) -> DataFrame:
    return totals.groupBy("indicator").agg(F.sum("total").alias("value"))


def sum_by_country(totals: DataFrame) -> DataFrame:
    return _filter_matched(totals).groupBy("country").agg(F.sum("total").alias("value"))


def mean_by_country(totals: DataFrame) -> DataFrame:
    mean = F.sum("total") / F.sum("n_facts")
    return (
        _filter_matched(totals).groupBy("country", "indicator").agg(mean.alias("value"))
    )


def sum_by_day(
    totals: DataFrame, indicators: Sequence[str] = _CASE_INDICATORS
) -> DataFrame:
    """Pivot daily totals to one column per indicator, null where it has no facts. A malformed date fails the job."""
    dated_totals = totals.filter(indicator_in(indicators) & col("date").isNotNull())
    parsed_totals = dated_totals.withColumn("date", parse_date_strict(col("date")))
    return to_wide(parsed_totals, ["date"], indicators, value="total")


def pivot_mean_cases(totals: DataFrame) -> DataFrame:
    """Pivot mean cases to one row per country and one column per sex, null where there are no facts."""
    means = mean_by_country(totals.filter(indicator_in(CASE_INDICATORS)))
    return to_wide(means, ["country"], _CASE_INDICATORS)


def with_population(by_country: DataFrame, population: DataFrame) -> DataFrame:
    """Add each country's population, dropping countries that are not in ``population``."""
    return by_country.join(population.select("country", "population"), "country")


def cases_by_sex(totals: DataFrame) -> DataFrame:
    """Return total cases by sex with display labels. Includes facts that match no city."""
    return (
        sum_by_indicator(totals.filter(indicator_in(CASE_INDICATORS)))
        .select(
            "indicator",
            indicator_label().alias("label"),
            "value",
            format_decimal("value").alias("value_text"),
        )
        .orderBy("indicator")
    )


def cases_by_date(totals: DataFrame) -> DataFrame:
    """Return daily total cases by sex, ordered by date. Includes facts that match no city."""
    return sum_by_day(totals).orderBy("date")


def country_matrix(totals: DataFrame) -> DataFrame:
    """Build the heat map table: mean cases by country and sex, nulls filled with 0, highest male mean first."""
    matrix = pivot_mean_cases(totals).na.fill(0.0, list(_CASE_INDICATORS))
    return with_position(matrix, desc(MALE_CASES), "country").withColumns(
        {
            "female_text": format_decimal(FEMALE_CASES, 1),
            "male_text": format_decimal(MALE_CASES, 1),
        }
    )


def vaccinated_vs_population(totals: DataFrame, population: DataFrame) -> DataFrame:
    """Return the fully vaccinated count and population for countries in ``population``, highest count first."""
    joined = with_population(
        sum_by_country(totals.filter(indicator_is(VACCINATED))), population
    )
    return with_position(joined, desc("value"), "country").withColumns(
        {
            f"{name}_text": format_decimal(name, thousands=True)
            for name in ("value", "population")
        }
    )


def cases_by_country(totals: DataFrame) -> DataFrame:
    """Return male, female and total cases per country."""
    cases = _filter_matched(totals).filter(indicator_in(CASE_INDICATORS))
    return (
        to_wide(cases, ["country"], CASE_INDICATORS, value="total")
        .na.fill(0.0, list(CASE_INDICATORS))
        .withColumnsRenamed({MALE_CASES: "male_cases", FEMALE_CASES: "female_cases"})
        .withColumn("total_cases", col("male_cases") + col("female_cases"))
    )


def totals_by_match_strategy(facts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return country totals under three city matching strategies. Unmatched facts have a null country.

    ``exact`` is the reports' default, ``rounded`` also rounds the fact coordinates and uses one city
    per grid cell, and ``nearest`` uses the nearest city within the search radius.
    """
    points = checkpoint(
        facts.filter(
            indicator_in(REPORT_INDICATORS) & is_positive("value") & has_coordinates()
        )
        .groupBy(*POINT_COLUMNS, "indicator")
        .agg(F.sum("value").alias("value"))
    )
    rounded_config = CityMatchConfig(round_facts=True, one_city_per_cell=True)
    nearest = points.join(
        nearest_city(distinct_points(points), gazetteer), POINT_COLUMNS, "left"
    )
    strategy_totals = {
        "exact": aggregate_matched_facts(points, gazetteer, ["indicator"]),
        "rounded": aggregate_matched_facts(
            points, gazetteer, ["indicator"], rounded_config
        ),
        "nearest": nearest.groupBy("country", "indicator").agg(
            F.sum("value").alias("total")
        ),
    }
    return union_all(
        totals.select(lit(strategy).alias("match"), "country", "indicator", "total")
        for strategy, totals in strategy_totals.items()
    )


def build_reports(totals: DataFrame, population: DataFrame) -> dict[str, DataFrame]:
    """Build the four report tables, keyed by name."""
    return {
        "by_date": cases_by_date(totals),
        "by_sex": cases_by_sex(totals),
        "by_country": country_matrix(totals),
        "vaccination": vaccinated_vs_population(totals, population),
    }


def unpivot_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the four reports into one long table for a dashboard, with one row per cell that has facts."""

    def unpivot_report(
        report_name: str, df: DataFrame, row_label: Column, columns: Sequence[str]
    ) -> DataFrame:
        value_cols = [col(name).cast("double").alias(name) for name in columns]
        labelled = df.select(
            lit(report_name).alias("report"), row_label.alias("row_label"), *value_cols
        )
        return labelled.unpivot(
            ["report", "row_label"], list(columns), "column_label", "value"
        )

    by_sex = reports["by_sex"].select(lit("by_sex"), lit("all"), "indicator", "value")
    vaccination = reports["vaccination"].withColumnRenamed("value", "vaccinated")
    # Sums and means of positive values are positive, so null and 0 both indicate missing data.
    cases = (
        unpivot_report(
            "by_date", reports["by_date"], col("date").cast("string"), _CASE_INDICATORS
        )
        .union(
            unpivot_report(
                "by_country", reports["by_country"], col("country"), _CASE_INDICATORS
            )
        )
        .filter(col("value") > 0)
    )
    return cases.union(by_sex).union(
        unpivot_report(
            "vaccination", vaccination, col("country"), ("vaccinated", "population")
        )
    )


def _filter_matched(totals: DataFrame) -> DataFrame:
    return totals.filter(col("country").isNotNull())
