"""Ordinary least squares with two predictors, computed in a single aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    count,
    covar_pop,
    inline,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from epiloom.operators.rates import varies

# Predictors are treated as collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame, target: str, predictor_a: str, predictor_b: str
) -> DataFrame:
    """Fit the regression and return one row per ``term`` with its ``coefficient``, ``n`` and ``r_squared``.

    ``n`` is the input row count. ``coefficient`` and ``r_squared`` are null if there is no unique
    solution. The normal equations are built from central moments, which Spark computes in a
    numerically stable way, and are small enough to solve in closed form.
    """
    var_a, var_b, var_y = (var_pop(name) for name in (predictor_a, predictor_b, target))
    cov_ab = covar_pop(predictor_a, predictor_b)
    cov_ay = covar_pop(predictor_a, target)
    cov_by = covar_pop(predictor_b, target)
    determinant = var_a * var_b - cov_ab * cov_ab
    is_full_rank = (
        (count("*") >= 3)
        & varies(predictor_a)
        & varies(predictor_b)
        & (determinant > _COLLINEARITY_TOLERANCE * var_a * var_b)
    )
    slope_a = when(is_full_rank, (cov_ay * var_b - cov_by * cov_ab) / determinant)
    slope_b = when(is_full_rank, (cov_by * var_a - cov_ay * cov_ab) / determinant)
    coefficients = {
        "intercept": avg(target)
        - slope_a * avg(predictor_a)
        - slope_b * avg(predictor_b),
        predictor_a: slope_a,
        predictor_b: slope_b,
    }
    terms = [
        struct(lit(term).alias("term"), value.alias("coefficient"))
        for term, value in coefficients.items()
    ]
    return df.agg(
        array(*terms).alias("terms"),
        count("*").alias("n"),
        when(
            varies(target), try_divide(slope_a * cov_ay + slope_b * cov_by, var_y)
        ).alias("r_squared"),
    ).select(inline("terms"), "n", "r_squared")
