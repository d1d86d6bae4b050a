"""Reporting job that builds and writes four report tables from the stored table and the city list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiloom.jobs.etl import run_process
from epiloom.operators.geo import CityMatchConfig
from epiloom.operators.reports import build_reports, report_totals
from epiloom.operators.scaling import checkpoint
from epiloom.sources.csv_files import read_gazetteer
from epiloom.sources.inline import population_table
from epiloom.sources.table import Table, read_table, replace_atomically


def run_reports(
    spark: SparkSession,
    table_path: str,
    cities_path: str,
    output_path: str,
    population: DataFrame | None = None,
    match_config: CityMatchConfig = CityMatchConfig(),
    table_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Write one table per report under ``output_path`` and return the written tables.

    All four reports share a single scan of the facts. None is published until all are written, so a
    malformed date leaves the previous set of reports in place.
    """
    facts = read_table(spark, table_path, table_format)
    totals = checkpoint(
        report_totals(facts, read_gazetteer(spark, cities_path), matching=match_config)
    )
    reports = build_reports(
        totals, population_table(spark) if population is None else population
    )
    tables = {name: Table(spark, f"{output_path}/{name}") for name in reports}
    replace_atomically([(tables[name], report) for name, report in reports.items()])
    return {name: table.read() for name, table in tables.items()}


def load_and_report(
    spark: SparkSession,
    user_id: str,
    source: str,
    *,
    snapshot_path: str,
    cities_path: str,
    table_path: str,
    output_path: str,
    population: DataFrame | None = None,
    log_path: str | None = None,
    table_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Load a snapshot into the stored table, then write the reports from the updated table."""
    paths = {
        "snapshot_path": snapshot_path,
        "table_path": table_path,
        "log_path": log_path,
    }
    run_process(spark, "etl", user_id, source, table_format=table_format, **paths)
    return run_reports(
        spark,
        table_path,
        cities_path,
        output_path,
        population,
        table_format=table_format,
    )
