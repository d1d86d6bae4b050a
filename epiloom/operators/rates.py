"""Current totals and rates, computed from the latest value of each locality.

Region and country rows already include their localities, so only localities are summed to avoid double counting.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    covar_pop,
    desc,
    stddev_pop,
    try_divide,
    when,
)

from epiloom.functions.indicators import indicator_in, indicator_is
from epiloom.functions.locations import country_code, is_locality
from epiloom.functions.numbers import is_positive, sum_or_zero
from epiloom.operators.geo import POINT_COLUMNS, CityMatchConfig, join_cities
from epiloom.operators.ordering import top_n_per_group
from epiloom.operators.series import get_latest_values, pivot_latest_values
from epiloom.schema import (
    CASE_INDICATORS,
    FEMALE_CASES,
    FEMALE_POPULATION,
    MALE_CASES,
    MALE_POPULATION,
    NAMED_INDICATORS,
    POPULATION_INDICATORS,
    REPORT_INDICATORS,
    VACCINATED,
)


def per_capita(
    facts: DataFrame, gazetteer: DataFrame, population: DataFrame
) -> DataFrame:
    """Return case and vaccination totals and per-capita rates for each country in ``population``."""
    latest = get_latest_values(
        facts.filter(is_locality()), REPORT_INDICATORS, keep=POINT_COLUMNS
    )
    geocoded = join_cities(
        latest.filter(is_positive("value")),
        gazetteer,
        ["country"],
        CityMatchConfig(one_city_per_cell=True),
    )
    country_totals = geocoded.groupBy("country").agg(
        F.sum(when(indicator_in(CASE_INDICATORS), col("value"))).alias("cases"),
        F.sum(when(indicator_is(VACCINATED), col("value"))).alias("vaccinated"),
    )
    valid_population = when(col("population") > 0, col("population"))
    return (
        population.select("country", "population")
        .join(country_totals, "country", "left")
        .na.fill(0.0, ["cases", "vaccinated"])
        .withColumns(
            {
                "case_rate": col("cases") / valid_population,
                "vaccination_rate": col("vaccinated") / valid_population,
            }
        )
    )


def rates_by_sex(facts: DataFrame, per: int = 100_000) -> DataFrame:
    """Return male and female cases per ``per`` people by country, plus an overall row with a null country code."""
    indicators = (*CASE_INDICATORS, *POPULATION_INDICATORS)
    sums = [F.sum(name).alias(name) for name in indicators]
    country_totals = (
        _complete_localities(facts, indicators)
        .groupBy(country_code())
        .agg(count("*").alias("n_locations"), *sums)
    )
    overall = country_totals.agg(sum_or_zero("n_locations").alias("n_locations"), *sums)
    male_rate = col(MALE_CASES) / col(MALE_POPULATION) * per
    female_rate = col(FEMALE_CASES) / col(FEMALE_POPULATION) * per
    return country_totals.unionByName(overall, allowMissingColumns=True).select(
        "country_code",
        "n_locations",
        male_rate.alias("male_rate"),
        female_rate.alias("female_rate"),
        try_divide(male_rate, female_rate).alias("rate_ratio"),
    )


def locality_rates(facts: DataFrame) -> DataFrame:
    """Return the case rate, vaccination rate and male share per locality, dropping rows with a rate above 1."""
    population = col(MALE_POPULATION) + col(FEMALE_POPULATION)
    rates = _complete_localities(facts, NAMED_INDICATORS).select(
        "location_key",
        ((col(MALE_CASES) + col(FEMALE_CASES)) / population).alias("case_rate"),
        (col(VACCINATED) / population).alias("vaccination_rate"),
        (col(MALE_POPULATION) / population).alias("male_share"),
    )
    return rates.filter((col("case_rate") <= 1) & (col("vaccination_rate") <= 1))


def varies(name: str) -> Column:
    """Return an aggregate that checks exactly whether a column has at least two distinct values."""
    return F.min(name) < F.max(name)


def vaccination_correlation(facts: DataFrame) -> DataFrame:
    """Return each country's mean locality case and vaccination rates and their Pearson correlation."""
    case_col = "case_rate"
    vaccination_col = "vaccination_rate"
    pearson = try_divide(
        covar_pop(case_col, vaccination_col),
        stddev_pop(case_col) * stddev_pop(vaccination_col),
    )
    is_defined = (count("*") >= 3) & varies(case_col) & varies(vaccination_col)
    return (
        locality_rates(facts)
        .groupBy(country_code())
        .agg(
            count("*").alias("n_locations"),
            avg(case_col).alias("mean_case_rate"),
            avg(vaccination_col).alias("mean_vaccination_rate"),
            when(is_defined, pearson).alias("correlation"),
        )
    )


def top_localities(facts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` localities by cases in each country, with their share of the country total."""
    male_cases, female_cases = (
        when(is_positive(name), col(name)).otherwise(0) for name in CASE_INDICATORS
    )
    cases = (
        pivot_latest_values(facts.filter(is_locality()), CASE_INDICATORS)
        .select(
            country_code(), "location_key", (male_cases + female_cases).alias("cases")
        )
        .filter(col("cases") > 0)
    )
    totals = cases.groupBy("country_code").agg(F.sum("cases").alias("all_cases"))
    return (
        top_n_per_group(
            cases, ["country_code"], [desc("cases"), asc("location_key")], n
        )
        .join(totals, "country_code")
        .select(
            "country_code",
            "position",
            "location_key",
            "cases",
            (col("cases") / col("all_cases")).alias("country_share"),
        )
    )


def _complete_localities(facts: DataFrame, indicators: Sequence[str]) -> DataFrame:
    all_positive = functools.reduce(operator.and_, map(is_positive, indicators))
    return pivot_latest_values(facts.filter(is_locality()), indicators).filter(
        all_positive
    )
