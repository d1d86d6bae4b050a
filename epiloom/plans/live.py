"""Streaming queries, each started from scratch and run until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiloom.schema import FACT_COLUMNS
from epiloom.sources.dataset import read_named, stream_table, create_working_copy
from epiloom.sources.scratch import new_scratch_path
from epiloom.sources.table import Table
from epiloom.streaming import views
from epiloom.streaming.corrected import CorrectedReport
from epiloom.streaming.ingest import DropIngest


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, user_id: str = "user_123", source: str = "API"
) -> DataFrame:
    """Ingest CSV files as they arrive and return the facts loaded from each file."""
    lines, output_path = _open_stream_with_output_path(spark, data_dir, "feed_lines")
    ingest = DropIngest(spark, output_path, user_id, source)
    ingest.follow_lines(lines).awaitTermination()
    return ingest.facts.read().select("file_name", *FACT_COLUMNS)


def stream_upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upserts and deletes from the change stream and return the current facts."""
    current_facts = views.current_facts(
        *_open_stream_with_output_path(spark, data_dir, "fact_changes")
    ).catch_up()
    return current_facts.select(*FACT_COLUMNS, "changed_at", "change_id")


def stream_denied_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for principals denied access at least five times in a ten-minute window."""
    return views.denied_alerts(
        *_open_stream_with_output_path(spark, data_dir, "access_log")
    ).catch_up()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of change records with data quality issues per source and day."""
    return views.quality_counts(
        *_open_stream_with_output_path(spark, data_dir, "fact_changes")
    ).catch_up()


def stream_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain case and vaccination totals per country and day as facts are appended."""
    facts, output_path = _open_stream_with_output_path(spark, data_dir, "stored_facts")
    return views.country_totals(
        facts, read_named(spark, data_dir, "gazetteer"), output_path
    ).catch_up()


def stream_corrected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain case and vaccination totals per country while applying the change stream to a copy of the facts."""
    changes, output_path = _open_stream_with_output_path(
        spark, data_dir, "fact_changes"
    )
    facts_table = create_working_copy(spark, data_dir, "stored_facts")
    gazetteer = read_named(spark, data_dir, "gazetteer")
    return CorrectedReport(facts_table, Table(spark, output_path), gazetteer).catch_up(
        changes
    )


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current state of each load run."""
    return views.run_states(
        *_open_stream_with_output_path(spark, data_dir, "run_log")
    ).catch_up()


def _open_stream_with_output_path(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, str]:
    """Open a table as a stream and return it with a new scratch path for the output."""
    output_path = new_scratch_path(spark, f"live-{table_name}")
    return stream_table(spark, data_dir, table_name, follower=output_path), output_path
