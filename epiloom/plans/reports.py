"""Case and vaccination reports by sex, date and country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from epiloom.operators import geo, rates, reports
from epiloom.schema import CASE_INDICATORS, FACT_COLUMNS, VACCINATED
from epiloom.sources.dataset import read_named


def enrich_with_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich case and vaccination facts with the city and country that match their coordinates."""
    enriched_df = geo.enrich_facts(
        read_named(spark, data_dir, "stored_facts"),
        read_named(spark, data_dir, "gazetteer"),
    )
    return enriched_df.select("record_id", "city_id", *FACT_COLUMNS, "city", "country")


def report_cases_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total confirmed cases by sex, with chart labels."""
    return reports.cases_by_sex(_load_report_totals(spark, data_dir, CASE_INDICATORS))


def report_cases_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed cases per report date, pivoted by sex."""
    return reports.cases_by_date(
        _load_report_totals(spark, data_dir, CASE_INDICATORS, by_date=True)
    )


def report_country_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean confirmed cases per country and sex, ordered for the heat map."""
    return reports.country_matrix(_load_report_totals(spark, data_dir, CASE_INDICATORS))


def report_vaccinated_vs_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's fully vaccinated count and population, with a rank and chart labels."""
    population_df = read_named(spark, data_dir, "country_population")
    return reports.vaccinated_vs_population(
        _load_report_totals(spark, data_dir, [VACCINATED]), population_df
    )


def cases_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total confirmed cases per country, split by sex."""
    return reports.cases_by_country(
        _load_report_totals(spark, data_dir, CASE_INDICATORS)
    )


def per_capita_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per capita case and vaccination rates from the latest values, counting each locality once."""
    table_names = ("stored_facts", "gazetteer", "country_population")
    return rates.per_capita(
        *(read_named(spark, data_dir, name) for name in table_names)
    )


def case_rates_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute male and female cases per 100,000, per country and overall."""
    return rates.rates_by_sex(read_named(spark, data_dir, "stored_facts"))


def vaccination_case_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between vaccination and case rates across each country's localities."""
    return rates.vaccination_correlation(read_named(spark, data_dir, "stored_facts"))


def top_locations_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten localities with the most cases in each country."""
    return rates.top_localities(read_named(spark, data_dir, "stored_facts"))


def _load_report_totals(
    spark: SparkSession, data_dir: str, indicators: Sequence[str], by_date: bool = False
) -> DataFrame:
    facts_df, gazetteer_df = (
        read_named(spark, data_dir, name) for name in ("stored_facts", "gazetteer")
    )
    return reports.report_totals(facts_df, gazetteer_df, indicators, by_date)
