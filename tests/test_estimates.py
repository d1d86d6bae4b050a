"""Tests that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

import collections
from datetime import timedelta

import numpy as np
import pytest

from epiloom.plans import profiling
from epiloom.plans.common_sql import DATED_CTE, FACTS_CTE
from tests.comparing import connect_duckdb


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def compute_exact_columns(data_dir: str) -> dict[str, list]:
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH {FACTS_CTE} SELECT * FROM _stored_facts")
        .to_arrow_table()
        .to_pydict()
    )


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def is_within_rank_error(
    values: np.ndarray, estimate: float, quantile: float, rank_error: float
) -> bool:
    return (values < estimate).mean() <= quantile + rank_error and (
        values <= estimate
    ).mean() >= quantile - rank_error


def test_table_profile(spark, data_dir):
    columns = compute_exact_columns(data_dir)
    profile = profiling.approx_table_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(columns)
    for row in profile:
        values = [value for value in columns[row.column_name] if value is not None]
        assert row.n == len(values) and is_within_tolerance(
            row.n_distinct, len(set(values))
        )
        if row.column_name in ("record_id", "latitude", "longitude", "value"):
            assert (row.min_value, row.max_value) == (min(values), max(values))
            assert all(
                is_within_rank_error(np.array(values), row[f"q{p}"], p / 100, 0.01)
                for p in (25, 50, 75)
            )
        else:
            assert set(row[3:]) == {None}


def test_indicator_quantiles(spark, data_dir):
    finite_values_sql = "SELECT indicator, list(value) FROM stored_facts WHERE isfinite(value) GROUP BY 1"
    exact = dict(connect_duckdb(data_dir).sql(finite_values_sql).fetchall())
    estimates = profiling.approx_indicator_quartiles(spark, data_dir).collect()
    assert {row.indicator: row.n for row in estimates} == {
        name: len(values) for name, values in exact.items()
    }
    for row in estimates:
        assert all(
            is_within_rank_error(
                np.array(exact[row.indicator]), row[f"q{p}"], p / 100, 0.005
            )
            for p in (25, 50, 75, 99)
        )


def test_reporting_locations(spark, data_dir):
    exact = dict(
        connect_duckdb(data_dir)
        .sql(f"WITH {DATED_CTE} SELECT date, list(location_key) FROM dated GROUP BY 1")
        .fetchall()
    )
    estimates = profiling.approx_reporting_locations(spark, data_dir).collect()
    assert {row.date: row.n_values for row in estimates} == {
        day: len(keys) for day, keys in exact.items()
    }
    for row in estimates:
        for estimate, window_days in (
            (row.locations_day, 1),
            (row.locations_7d, 7),
            (row.locations_to_date, 9999),
        ):
            window_keys = [
                keys
                for day, keys in exact.items()
                if row.date - timedelta(window_days) < day <= row.date
            ]
            assert is_within_tolerance(estimate, len(set().union(*window_keys)))


def test_frequent_values(spark, data_dir):
    columns = compute_exact_columns(data_dir)
    estimates = profiling.approx_frequent_values(spark, data_dir).collect()
    for name in ("location_key", "date", "indicator", "user_id", "source"):
        counts = collections.Counter(
            value for value in columns[name] if value is not None
        )
        n = counts.total()
        column_estimates = [row for row in estimates if row.column_name == name]
        assert {value for value, count in counts.items() if count >= 0.01 * n} <= {
            row.value for row in column_estimates
        }
        for row in column_estimates:
            assert (
                row.n == n
                and counts[row.value] >= 0.005 * n
                and abs(row.freq - counts[row.value]) <= 0.005 * n
            )
