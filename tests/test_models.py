"""Tests for model accuracy on held-out data and for the absence of data leakage."""

from __future__ import annotations

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from epiloom.models import anomaly, forecast, imputation, regression, zones
from epiloom.operators.geo import distinct_points
from epiloom.schema import FEMALE_CASES, MALE_CASES, NAMED_INDICATORS, VACCINATED
from epiloom.sources.dataset import read_named
from epiloom.sources.inline import create_inline_df
from tests.building import day, make_fact, stored
from tests.comparing import rows


@pytest.fixture(params=["small_dir", "medium_dir"])
def facts(request, spark):
    return read_named(spark, request.getfixturevalue(request.param), "stored_facts")


def fitted(spark, points: list[tuple]) -> list[tuple]:
    df = create_inline_df(spark, points, "y double, a double, b double")
    return [
        row[1:] for row in regression.fit_least_squares(df, "y", "a", "b").collect()
    ]


def test_regression_matches_numpy(spark):
    data = np.random.default_rng(7).random((200, 3)) + [0, 1000, 0]
    design_matrix = np.column_stack([np.ones(200), data[:, 1:]])
    coefficients, (residual,), *_ = np.linalg.lstsq(design_matrix, data[:, 0])
    r_squared = 1 - residual / (200 * data[:, 0].var())
    assert fitted(spark, data.tolist()) == [
        pytest.approx((c, 200, r_squared), rel=1e-7) for c in coefficients
    ]


@pytest.mark.parametrize("second", [lambda a: 0.1, lambda a: 0.3 * a + 0.7])
def test_rank_deficient_regression_returns_null(spark, second):
    assert (
        fitted(spark, [(a * a, a, second(a)) for a in (0.1, 0.2, 0.35, 0.9)])
        == [(None, 4, None)] * 3
    )


def test_zones_are_compact_deterministic_and_use_nearest_centroid(facts):
    assignments = rows(zones.cluster_into_zones(distinct_points(facts)))
    assert assignments == rows(
        zones.cluster_into_zones(distinct_points(facts).repartition(5))
    )
    lat, lng, _, *centroid_coords = np.array(assignments).T
    lat = np.radians(lat)
    lng = np.radians(lng)
    centroids = np.column_stack(centroid_coords)
    points = np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )
    assigned_sq_dists = ((points - centroids) ** 2).sum(axis=1)
    all_sq_dists = ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(axis=2)
    assert len(assignments) == distinct_points(facts).count() and {
        row[2] for row in assignments
    } <= set(range(12))
    assert np.allclose(assigned_sq_dists, all_sq_dists.min(axis=1), rtol=0, atol=1e-12)
    assert assigned_sq_dists.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 5


def test_clustering_handles_fewer_points_than_zones(spark):
    points_df = create_inline_df(
        spark,
        [(0.0, 0.0), (90.0, 0.0), (90.0, 10.0)],
        "latitude double, longitude double",
    )
    assert rows(zones.cluster_into_zones(points_df), "centre_x", "centre_z") == [
        (0, 1),
        (0, 1),
        (1, 0),
    ]


def test_imputation_is_accurate_on_unseen_locations(facts):
    predictions = imputation.impute_male_cases(facts).collect()
    assert all(0 <= row.predicted < math.inf for row in predictions)
    assert (
        statistics.median(
            abs(row.predicted / row.actual - 1) for row in predictions if row.actual
        )
        <= 0.12
    )


def test_imputation_fits_per_country_without_target_leakage(spark):
    def predict(target_male_cases: float) -> dict[str, float]:
        cases = {
            f"{code}_r_{n}": (100.0 * ratio, 100.0)
            for code, ratio in (("xa", 3), ("xb", 1))
            for n in range(40)
        }
        cases |= {
            "xc_r_1": (target_male_cases, 100.0),
            "xa_none": (None, 10.0),
            "xa_huge": (-1.0, math.inf),
        }
        fact_rows = [
            make_fact(key, indicator=name, value=value)
            for key, values in cases.items()
            for name, value in zip((MALE_CASES, FEMALE_CASES), values)
        ]
        return dict(
            rows(
                imputation.impute_male_cases(stored(spark, fact_rows)),
                "location_key",
                "predicted",
            )
        )

    low, high = predict(1.0), predict(1e6)
    assert low["xc_r_1"] == high["xc_r_1"] and math.isfinite(low["xa_huge"])
    assert (low["xa_none"], low["xb_r_1"]) == pytest.approx((30, 100), rel=1e-3)


def test_forecast_outperforms_naive_baseline(facts):
    predictions = forecast.backtest(facts).collect()
    model_error, baseline_error = (
        statistics.median(abs(row[name] - row.actual) for row in predictions)
        for name in ("predicted", "baseline")
    )
    assert model_error < baseline_error / 2


def test_forecast_ignores_held_out_values_and_outliers(spark):
    def predict(held_out_value: float) -> list[tuple]:
        linear_series = [10.0 * n for n in range(0, 20, 2)]
        series = {
            "steady": linear_series,
            "stray": [*linear_series[:-1], 1e9],
            "endless": [math.inf] * 10,
            "short": linear_series[:6],
        }
        fact_rows = [
            make_fact(key, day(2 * n), value=value)
            for key, values in series.items()
            for n, value in enumerate([*values, *[held_out_value] * 7])
        ]
        return rows(
            forecast.backtest(stored(spark, fact_rows)), "location_key", "predicted"
        )

    trend = [10.0 * n for n in range(20, 34, 2)]
    expected = [("endless", 0.0)] * 7 + [
        (key, value) for key in ("steady", "stray") for value in trend
    ]
    assert predict(0.0) == predict(1e12) == expected


def test_forecast_matches_backtest_predictions(spark):
    rng = random.Random(4)
    fact_rows = [
        make_fact(key, day(n), value=10.0 * n + rng.randrange(9))
        for key in ("a", "b")
        for n in range(20)
    ]
    invalid_rows = [
        make_fact(None, day(3)),
        make_fact("a", "2021-02-30"),
        make_fact("a", day(5), value=math.nan),
    ]
    training_rows = [row for row in fact_rows if row[1] < day(13)]
    columns = ("location_key", "date", "baseline", "predicted")
    predictions = rows(
        forecast.forecast_series(stored(spark, training_rows + invalid_rows)), *columns
    )
    assert len(predictions) == 14 and predictions == rows(
        forecast.backtest(stored(spark, fact_rows + invalid_rows)), *columns
    )


def test_short_series_are_forecast_from_available_reports(spark):
    series = {
        "one": [5.0],
        "two": [10.0, 14.0],
        "falling": [9.0, 7.0],
        "six": [0.0, 2.0, 4.0, 6.0, 1e9, 10.0],
    }
    fact_rows = [
        make_fact(key, day(2 * n), value=value)
        for key, values in series.items()
        for n, value in enumerate(values)
    ]
    predictions = rows(
        forecast.forecast_series(stored(spark, fact_rows), days=2),
        "location_key",
        "n_reports",
        "predicted",
    )
    assert predictions == [
        *[("falling", 2, 7.0)] * 2,
        *[("one", 1, 5.0)] * 2,
        ("six", 6, 11.0),
        ("six", 6, 12.0),
        ("two", 2, 16.0),
        ("two", 2, 18.0),
    ]


@pytest.mark.parametrize("absent", [None, VACCINATED])
def test_injected_anomalies_are_flagged_with_suspect_indicator(spark, absent):
    rng = random.Random(8)
    fact_rows, injected_anomalies = [], {}
    for n in range(600):
        population = 10 ** rng.uniform(3, 7)
        rate = 10 ** rng.uniform(-2, -1)
        means = (
            population * rate,
            population * rate,
            population * rng.uniform(0.4, 1.2),
            population,
            population,
        )
        values = {
            name: mean * rng.gauss(1, 0.04)
            for name, mean in zip(NAMED_INDICATORS, means)
        }
        if n % 30 == 0:
            # Anomalous for this location, but well within the indicator's overall range.
            injected_anomalies[f"k{n}"] = corrupted_indicator = NAMED_INDICATORS[
                2 + n // 30 % 3
            ]
            values[corrupted_indicator] *= 50 if population < 1e5 else 0.02
        elif n % 7 == 0:
            values.pop(rng.choice(NAMED_INDICATORS))
        fact_rows += [
            make_fact(f"k{n}", indicator=name, value=value)
            for name, value in values.items()
            if name != absent
        ]
    scored_df = anomaly.score_reports(stored(spark, fact_rows))
    assert scored_df.count() == 600
    assert dict(rows(scored_df.filter("is_anomaly"), "location_key", "suspect")) == {
        key: indicator
        for key, indicator in injected_anomalies.items()
        if indicator != absent
    }


def test_unscorable_reports_have_null_anomaly_flag(spark):
    rare_rows = [make_fact("rare", indicator=VACCINATED)]
    common_rows = [make_fact(f"k{n}", value=100.0 + n) for n in range(20)]
    assert rows(
        anomaly.score_reports(stored(spark, rare_rows)), "score", "is_anomaly"
    ) == [(None, None)]
    assert rows(
        anomaly.score_reports(stored(spark, rare_rows + common_rows)), "is_anomaly"
    ) == [(None,), *[(False,)] * 20]


@pytest.mark.parametrize(
    ("n_holders", "wrong", "right"), [(25, True, False), (3, None, None)]
)
def test_error_in_sparse_indicator_is_not_classified_as_normal(
    spark, n_holders, wrong, right
):
    rng, fact_rows = random.Random(3), []
    for n in range(5000):
        cases, indicators = (
            10 ** rng.uniform(2, 6),
            (MALE_CASES, FEMALE_CASES, VACCINATED)[: 2 + (n < n_holders)],
        )
        means = (cases, cases, cases * (1000 if n == 0 else 20))
        fact_rows += [
            make_fact(f"k{n}", indicator=name, value=mean * rng.gauss(1, 0.04))
            for name, mean in zip(indicators, means)
        ]
    anomaly_flags = dict(
        rows(
            anomaly.score_reports(stored(spark, fact_rows)),
            "location_key",
            "is_anomaly",
        )
    )
    assert anomaly_flags == {
        f"k{n}": right if n < n_holders else False for n in range(5000)
    } | {"k0": wrong}


def test_anomaly_model_has_high_recall_and_few_false_positives_on_held_out_reports(
    spark, medium_dir
):
    reports_df = anomaly.build_daily_reports(
        read_named(spark, medium_dir, "stored_facts")
    )
    is_held_out = F.hash("location_key") % 2 == 0
    model = anomaly.fit(reports_df.filter(~is_held_out))
    held_out_df = reports_df.filter(
        is_held_out & (col(MALE_CASES) > 0) & (col(FEMALE_CASES) > 0)
    )

    def get_anomaly_rate(df) -> float:
        return (
            model.score(df)
            .agg(avg((col("score") > anomaly.ANOMALY_THRESHOLD).cast("int")))
            .first()[0]
        )

    assert get_anomaly_rate(held_out_df) < 0.05
    assert (
        get_anomaly_rate(held_out_df.withColumn(MALE_CASES, col(MALE_CASES) * 10))
        > 0.95
    )


def test_anomaly_scores_are_finite_on_edge_case_facts(spark, awkward_dir):
    scored_rows = anomaly.score_reports(
        read_named(spark, awkward_dir, "stored_facts")
    ).collect()
    assert scored_rows and all(math.isfinite(row.score) for row in scored_rows)
