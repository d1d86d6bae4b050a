"""Tests for the physical plan properties that the queries need in order to scale."""

from __future__ import annotations

import re

import pytest

from epiloom.operators import reshape
from epiloom.plans import discover_queries
from epiloom.sources.dataset import read_named
from tests.comparing import get_physical_plan

QUERIES = discover_queries()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "report_country_matrix",
        "per_capita_rates",
        "indicator_coverage",
        "sql_policy_function",
        "mask_column",
        "row_filter_region",
        "nearest_city",
        "unfinished_runs",
        "geo_match_audit",
        "region_violation_audit",
        "validate_feed_files",
        "forecast_cases",
        "case_rate_regression",
    ],
)
def test_no_python_udfs_or_cross_joins(spark, small_dir, no_broadcasts, name):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        get_physical_plan(QUERIES[name](spark, small_dir)),
    )


def test_reports_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(QUERIES["report_cases_by_sex"](spark, small_dir))
    assert (
        "In(indicator, [cumulative_confirmed_female,cumulative_confirmed_male])" in plan
    )
    assert "GreaterThan(value,0.0)" in plan and "BroadcastHashJoin" in plan
    assert (
        "ReadSchema: struct<latitude:double,longitude:double,indicator:string,value:double>"
        in plan
    )


def test_reshape_uses_one_shuffle(spark, small_dir):
    assert (
        count_shuffles(
            get_physical_plan(
                reshape.to_long(read_named(spark, small_dir, "snapshot_wide"))
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [("enrich_with_geo", 0), ("mask_column", 0), ("latest_wide_snapshot", 1)],
)
def test_shuffle_counts(spark, small_dir, name, expected):
    assert (
        count_shuffles(get_physical_plan(QUERIES[name](spark, small_dir))) == expected
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        QUERIES["preview_rows"](spark, small_dir)
    )
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(QUERIES["top_locations_per_country"](spark, small_dir)),
    )


def test_indicator_quantiles_share_one_kll_sketch(spark, small_dir):
    assert (
        get_physical_plan(
            QUERIES["approx_indicator_quartiles"](spark, small_dir)
        ).count("partial_kll_sketch_agg")
        == 1
    )
