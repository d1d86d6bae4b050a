"""Tests that compare each deterministic named query with its DuckDB reference SQL."""

from __future__ import annotations

import importlib

import pytest

from epiloom.plans import discover_queries
from tests.comparing import assert_equals_sql

QUERIES = discover_queries()


def get_query_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


STATIC_SQL_QUERIES = [name for name in QUERIES if get_query_sql(name)]
# Queries that fall back to a different plan when one side of a join is too large to broadcast.
QUERIES_WITH_FALLBACK = [
    "enrich_with_geo",
    "report_cases_by_date",
    "report_country_matrix",
    "per_capita_rates",
    "nearest_city",
    "flag_anomalies",
    "parse_feed_files",
    "merge_upsert",
    "row_filter_region",
    "nested_group_membership",
    "stream_country_totals",
    "country_totals_by_match",
    "odd_sized_loads",
    "apply_change_feed",
    "validate_feed_files",
    "feed_schema_drift",
    "stream_feed_ingest",
    "clean_facts",
    "incremental_load",
    "stream_corrected_reports",
    "indicator_correlations",
    "access_review",
    "key_usage_audit",
]


@pytest.mark.parametrize("name", STATIC_SQL_QUERIES)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_equals_sql(QUERIES[name](spark, small_dir), small_dir, get_query_sql(name))


@pytest.mark.parametrize("name", STATIC_SQL_QUERIES)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_equals_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, get_query_sql(name)
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not QUERIES[name].__module__.endswith("steps")]
)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if get_query_sql(name):
        assert_equals_sql(result_df, empty_dir, get_query_sql(name))
    else:
        assert result_df.count() == (12 if name == "approx_table_profile" else 0)


@pytest.mark.parametrize("name", QUERIES_WITH_FALLBACK)
def test_matches_sql_without_broadcast_joins(spark, awkward_dir, no_broadcasts, name):
    assert_equals_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, get_query_sql(name)
    )


def test_audit_timestamp_and_record_id_steps_preserve_all_rows(spark, awkward_dir):
    audited_df = QUERIES["audit_timestamps"](spark, awkward_dir)
    timestamp_counts = (
        audited_df.groupBy("created_at", "updated_at", "commit_dt").count().collect()
    )
    assert (
        len(timestamp_counts) == 1
        and len(set(timestamp_counts[0][:3])) == 1
        and timestamp_counts[0]["count"] == 6000
    )
    assert (
        QUERIES["record_id"](spark, awkward_dir).select("record_id").distinct().count()
        == 6000
    )


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
