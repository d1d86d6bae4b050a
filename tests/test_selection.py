"""Tests that compare exact quartiles, selected within sketch-derived bounds, with NumPy's."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from epiloom.jobs import etl
from epiloom.operators.profile import describe_numeric, indicator_stats
from epiloom.operators.selection import (
    SKETCH_SAMPLE_SIZE,
    bracket_bounds,
    select_quantiles,
)
from epiloom.sources.dataset import read_named, table_path
from tests.comparing import assert_same_rows


def columns(n_rows: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(n_rows)
    return {
        "heavy_tails": rng.standard_cauchy(n_rows) ** 3,
        "close_together": 1.6e9 + np.sort(rng.random(n_rows)),
        "mostly_zero": rng.random(n_rows) * (rng.random(n_rows) < 0.4),
        "two_values": np.arange(n_rows) % 2.0,
    }


def assert_quartiles_match(
    spark, values: dict[str, np.ndarray], bounds: dict | None = None, **options
) -> None:
    df = spark.createDataFrame(pa.table(values))
    bounds = (
        bounds
        or df.agg(*(bracket_bounds(name).alias(name) for name in values))
        .first()
        .asDict()
    )
    actual = select_quantiles(df, bounds, **options)
    for name, column in values.items():
        assert actual[name] == pytest.approx(
            np.quantile(column, [0.25, 0.5, 0.75]), rel=1e-15
        ), name


@pytest.mark.parametrize("n_rows", [1, 2, 6, 100_002])
def test_quartiles_are_exact(spark, n_rows):
    assert_quartiles_match(spark, columns(n_rows))


def test_quartiles_are_exact_when_candidates_exceed_task_row_limit(spark):
    assert_quartiles_match(spark, columns(30_000), task_rows=100)


def test_quartiles_are_exact_despite_incorrect_bounds(spark):
    values = columns(1000)
    assert_quartiles_match(
        spark, values, dict.fromkeys(values, [0.1, 0.2, 0.2, 0.3, 0.9, 5.0])
    )


def test_sampled_sketch_bounds_quartiles_of_large_column(spark, executed_plans):
    n_rows = 4 * SKETCH_SAMPLE_SIZE + 1
    squares_df = spark.range(n_rows).selectExpr("id * id AS square")
    (stats,) = describe_numeric(squares_df, ["square"], {"square": n_rows}).collect()
    assert (stats.n, stats.q25, stats.q50, stats.q75) == (
        n_rows,
        *((k * SKETCH_SAMPLE_SIZE) ** 2 for k in (1, 2, 3)),
    )
    assert sum(f"Range (0, {n_rows}," in plan for plan in executed_plans) == 2


@pytest.mark.parametrize("expected", [10**8, 10**18])
def test_overestimated_row_count_does_not_affect_quartiles(spark, expected):
    values = columns(1000)
    stats_df = describe_numeric(
        spark.createDataFrame(pa.table(values)),
        list(values),
        dict.fromkeys(values, expected),
    )
    assert {
        row.column_name: [row.q25, row.q50, row.q75] for row in stats_df.collect()
    } == {
        name: pytest.approx(np.quantile(column, [0.25, 0.5, 0.75]), rel=1e-15)
        for name, column in values.items()
    }


def test_summary_scans_table_three_times(spark, medium_dir, executed_plans):
    path = table_path(medium_dir, "stored_facts")
    summary = etl.run_process(spark, "summary", None, None, table_path=path).tables
    assert len(summary["profile"].collect()) == 12
    indicators = summary["indicators"].toArrow()
    assert sum(plan.count(") Scan parquet") for plan in executed_plans) == 3
    assert_same_rows(
        indicators,
        indicator_stats(read_named(spark, medium_dir, "stored_facts")).toArrow(),
    )
