"""Multivariate anomaly detection for daily reports.

A location's cases, vaccinations and population are correlated on a log scale: male and female
populations are similar, and case counts scale with population. A multivariate Gaussian is fitted
to the indicators, then refitted with outliers trimmed. Each report is scored by its Mahalanobis
distance over its non-null indicators. This detects values that are in range for their indicator
but implausible for their location, which univariate outlier fences miss.
"""

from __future__ import annotations

import itertools
import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    bit_count,
    cbrt,
    coalesce,
    col,
    count,
    expm1,
    from_json,
    greatest,
    lit,
    log1p,
    max_by,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from epiloom.functions.cells import column_name_at
from epiloom.functions.indicators import indicator_is
from epiloom.functions.numbers import is_finite
from epiloom.operators.scaling import checkpoint
from epiloom.operators.series import filter_dated_values
from epiloom.schema import NAMED_INDICATORS

logger = logging.getLogger(__name__)

# Reports that score above this many standard deviations are flagged as anomalies.
ANOMALY_THRESHOLD = 6.0
# Variance added on the log scale, so that discrepancies of about 10% are always tolerated.
_NOISE = 0.01
# One threshold per refit. Reports that exceed it, overall or in a single indicator, are excluded.
_TRIM_SCORES = (3.0, 3.0)
# With fewer reports than this, an outlier skews the fit enough to mask itself.
_MIN_REPORTS = 20


class _Moments(NamedTuple):
    """Sufficient statistics of log-transformed reports: count, sums and sums of cross-products."""

    n: int
    sums: np.ndarray
    products: np.ndarray


@dataclass(frozen=True)
class ReportModel:
    """Mean and covariance of the indicators' signed logarithms."""

    indicators: tuple[str, ...]
    mean: np.ndarray
    covariance: np.ndarray

    def score(self, reports: DataFrame) -> DataFrame:
        """Add ``score`` and the most anomalous indicator (``suspect``) with its ``observed`` and ``expected`` values.

        ``deviations`` is the absolute standardized residual of that indicator. The score is the
        Mahalanobis distance converted to a z-score (Wilson-Hilferty transformation), so reports with
        different numbers of indicators are comparable.
        """
        size = len(self.indicators)
        indices = range(size)
        values = [col(name) for name in self.indicators]
        bitmask_sql = " + ".join(
            f"IF(`{name}` IS NULL, 0, {1 << i})"
            for i, name in enumerate(self.indicators)
        )
        residuals = [
            coalesce(_signed_log1p(value) - float(mean), lit(0.0))
            for value, mean in zip(values, self.mean)
        ]
        precisions = from_json(
            lit(json.dumps(self._precisions())), "array<array<double>>"
        )
        weighted_residual_exprs = (
            " + ".join(f"precision[{i * size + j}] * gap{j}" for j in indices)
            for i in indices
        )
        residuals_df = (
            reports.withColumns(
                {f"gap{i}": residual for i, residual in enumerate(residuals)}
            )
            .withColumns(
                {
                    "precision": precisions[F.expr(bitmask_sql)],
                    "n_indicators": bit_count(F.expr(bitmask_sql)),
                }
            )
            .withColumns(
                {
                    f"pull{i}": F.expr(expr)
                    for i, expr in enumerate(weighted_residual_exprs)
                }
            )
        )
        squared_distance = greatest(
            F.expr(" + ".join(f"gap{i} * pull{i}" for i in indices)), lit(0.0)
        )
        variance = try_divide(lit(2.0), 9 * col("n_indicators"))
        score = (
            cbrt(try_divide(squared_distance, "n_indicators")) - 1 + variance
        ) / sqrt(variance)

        def score_indicator(i: int) -> Column:
            """Measure how far indicator ``i`` is from its conditional mean given the other indicators."""
            weighted_residual = col(f"pull{i}")
            precision_ii = col("precision")[i * size + i]
            expected = _signed_log1p(values[i]) - weighted_residual / precision_ii
            fields = (
                weighted_residual * weighted_residual / precision_ii,
                lit(i),
                values[i],
                signum(expected) * expm1(F.abs(expected)),
            )
            field_names = ("weight", "position", "observed", "expected")
            return when(
                values[i].isNotNull(),
                struct(*(f.alias(name) for f, name in zip(fields, field_names))),
            )

        most_anomalous = array_max(array(*map(score_indicator, indices)))
        return residuals_df.withColumn("worst", most_anomalous).select(
            *reports.columns,
            "n_indicators",
            score.alias("score"),
            column_name_at(self.indicators, col("worst.position")).alias("suspect"),
            "worst.observed",
            "worst.expected",
            sqrt("worst.weight").alias("deviations"),
        )

    def _precisions(self) -> list[list[float]]:
        """Return a flattened precision matrix for each missingness pattern, with zeros for missing indicators."""
        size = len(self.indicators)
        matrices = []
        for bitmask in range(1 << size):
            present = np.ix_(*[[i for i in range(size) if bitmask >> i & 1]] * 2)
            matrix = np.zeros((size, size))
            matrix[present] = np.linalg.inv(self.covariance[present])
            matrices.append(matrix.ravel().tolist())
        return matrices


def build_daily_reports(
    facts: DataFrame, indicators: Sequence[str] = NAMED_INDICATORS
) -> DataFrame:
    """Pivot facts to one row per location and day, keeping each indicator's most recently loaded finite value."""
    latest_values = [
        max_by("value", when(indicator_is(name), col("record_id"))).alias(name)
        for name in indicators
    ]
    return (
        filter_dated_values(facts.filter(is_finite("value")), indicators)
        .groupBy("location_key", "date")
        .agg(*latest_values)
    )


def fit(
    reports: DataFrame, indicators: Sequence[str] = NAMED_INDICATORS
) -> ReportModel | None:
    """Fit each indicator on the reports where it is positive, even if these are a small fraction of the data.

    Each refit takes one pass. Indicators with too few positive values are logged and skipped.
    Returns ``None`` if no indicator can be fitted.
    """
    patterns = _moments_by_pattern(reports, indicators)
    counts = [
        sum(moments.n for present, moments in patterns.items() if i in present)
        for i in range(len(indicators))
    ]
    order = sorted(
        (i for i, n in enumerate(counts) if n >= _MIN_REPORTS), key=lambda i: -counts[i]
    )
    if skipped := [name for i, name in enumerate(indicators) if i not in order]:
        logger.warning(
            "Too few reports to learn these indicators from: %s", ", ".join(skipped)
        )
    if not order:
        return None
    model = _fit_gaussian(patterns, indicators, order)
    for threshold in _TRIM_SCORES:
        inliers = model.score(reports).filter(
            greatest("score", "deviations") <= threshold
        )
        model = (
            _fit_gaussian(_moments_by_pattern(inliers, indicators), indicators, order)
            or model
        )
    return model


def score_reports(facts: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score every daily report and set ``is_anomaly`` where the score exceeds ``threshold``.

    A report containing an indicator that could not be fitted is never marked normal: ``is_anomaly`` is
    null unless its other indicators exceed the threshold. With no fitted indicators, its score is also null.
    """
    reports = checkpoint(build_daily_reports(facts))
    if model := fit(reports):
        scored = model.score(reports).drop("deviations")
    else:
        column_types = {
            "score": "double",
            "suspect": "string",
            "observed": "double",
            "expected": "double",
        }
        scored = reports.withColumns(
            {
                "n_indicators": lit(0),
                **{n: lit(None).cast(t) for n, t in column_types.items()},
            }
        )
    is_fully_scored = col("n_indicators") == F.size(
        array_compact(array(*NAMED_INDICATORS))
    )
    is_anomaly = when(col("score") > threshold, True).when(is_fully_scored, False)
    return scored.withColumn("is_anomaly", is_anomaly).drop(*NAMED_INDICATORS)


def _moments_by_pattern(
    reports: DataFrame, indicators: Sequence[str]
) -> dict[frozenset[int], _Moments]:
    """Aggregate moments by missingness pattern, keyed by the indices of a report's positive indicators."""
    present = array_compact(
        array(*(when(col(name) > 0, i) for i, name in enumerate(indicators)))
    )
    log_df = reports.select(
        present.alias("held"),
        *(_signed_log1p(greatest(name, lit(0.0))).alias(name) for name in indicators),
    )
    products_sql = ", ".join(
        f"sum(`{a}` * `{b}`)" for a in indicators for b in indicators
    )
    moments_df = log_df.groupBy("held").agg(
        count("*"), array(*map(F.sum, indicators)), F.expr(f"array({products_sql})")
    )
    return {
        frozenset(pattern): _Moments(
            n, np.array(sums), np.reshape(products, (len(sums), -1))
        )
        for pattern, n, sums, products in sorted(moments_df.collect())
    }


def _fit_gaussian(
    patterns: dict[frozenset[int], _Moments],
    indicators: Sequence[str],
    order: Sequence[int],
) -> ReportModel | None:
    """Fit a joint Gaussian by regressing each indicator on more frequent ones, using reports where they co-occur.

    This yields a valid Gaussian even if a rare indicator is only observed for locations of one size.
    """

    def pool_moments(required: Sequence[int]) -> _Moments:
        matching = [
            moments
            for present, moments in patterns.items()
            if present.issuperset(required)
        ]
        return _Moments(*map(sum, zip((0, 0, 0), *matching)))

    mean = np.zeros(len(indicators))
    covariance = np.zeros((len(indicators),) * 2)
    for rank, target in enumerate(order):
        candidates = (
            list(subset)
            for size in range(rank, 0, -1)
            for subset in itertools.combinations(order[:rank], size)
        )
        predictors = next(
            (
                subset
                for subset in candidates
                if pool_moments([*subset, target]).n >= _MIN_REPORTS // 2
            ),
            [],
        )
        n, sums, products = pool_moments([*predictors, target])
        if not n:
            return None
        # Round away floating-point differences caused by nondeterministic summation order.
        sample_mean = np.round(sums / n, 8)
        sample_cov = np.round(products / n - np.outer(sums, sums) / n**2, 8)
        sample_cov += _NOISE * np.eye(len(indicators))
        slopes = np.linalg.solve(
            sample_cov[np.ix_(predictors, predictors)], sample_cov[predictors, target]
        )
        mean[target] = sample_mean[target] + slopes @ (mean - sample_mean)[predictors]
        covariance[target] = covariance[:, target] = slopes @ covariance[predictors]
        covariance[target, target] = sample_cov[target, target] + slopes @ (
            covariance[predictors, target] - sample_cov[predictors, target]
        )
    return ReportModel(
        tuple(indicators[i] for i in order),
        mean[order],
        covariance[np.ix_(order, order)],
    )


def _signed_log1p(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))
