"""Queries that fit models to the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiloom.models import anomaly, forecast, imputation, regression, zones
from epiloom.operators.geo import distinct_points
from epiloom.operators.rates import locality_rates
from epiloom.sources.dataset import read_named


def case_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress locality case rates on vaccination rate and male population share."""
    rates = locality_rates(read_named(spark, data_dir, "stored_facts"))
    fit = regression.fit_least_squares(
        rates, "case_rate", "vaccination_rate", "male_share"
    )
    return fit.withColumnRenamed("n", "n_locations")


def cluster_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coordinates into twelve geographic zones for planning data collection by area."""
    return zones.cluster_into_zones(
        distinct_points(read_named(spark, data_dir, "stored_facts"))
    )


def impute_missing_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute male case counts from each location's other indicators, alongside the observed counts."""
    return imputation.impute_male_cases(read_named(spark, data_dir, "stored_facts"))


def forecast_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast by holding out each location's last seven case reports."""
    return forecast.backtest(read_named(spark, data_dir, "stored_facts"))


def project_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each location's cumulative cases for the week after its last report."""
    return forecast.forecast_series(read_named(spark, data_dir, "stored_facts"))


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each location and day by how inconsistent its indicators are, and identify the top contributor."""
    return anomaly.score_reports(read_named(spark, data_dir, "stored_facts"))
