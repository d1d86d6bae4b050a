"""Forecast cumulative case counts and backtest the model on each series' latest reports.

Each series is extrapolated along its recent linear trend. Slope and level are medians over
several reports, which makes both robust to a single data entry error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_from_unix_date,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zip_with,
)

from epiloom.operators.series import SERIES_KEYS, get_daily_values
from epiloom.schema import CASE_INDICATORS

# Lookback window and the lag used for each slope estimate, both measured in reports.
_HISTORY_LENGTH = 7
_STRIDE = 4


def forecast_series(
    facts: DataFrame, indicators: Sequence[str] = CASE_INDICATORS, days: int = 7
) -> DataFrame:
    """Forecast each series for ``days`` days after its last report.

    ``n_reports`` is the number of reports used for the fit. A series with one report gets a flat forecast.
    """
    forecast_days = sequence(col("last_day") + 1, col("last_day") + days)
    return (
        _fit_trends(facts, indicators, held_back=0, least=1)
        .withColumn("day", explode(forecast_days))
        .select(
            *SERIES_KEYS,
            date_from_unix_date("day").alias("date"),
            "baseline",
            _predict_value(),
            "n_reports",
        )
    )


def backtest(
    facts: DataFrame, indicators: Sequence[str] = CASE_INDICATORS, held_back: int = 7
) -> DataFrame:
    """Hold out the last ``held_back`` reports of each series and predict them from earlier reports.

    Only series with a full lookback window before the holdout are evaluated.
    """
    return (
        _fit_trends(facts, indicators, held_back, least=_HISTORY_LENGTH)
        .select("*", inline("held_back").alias("day", "actual"))
        .select(
            *SERIES_KEYS,
            date_from_unix_date("day").alias("date"),
            "actual",
            "baseline",
            _predict_value(),
        )
    )


def _fit_trends(
    facts: DataFrame, indicators: Sequence[str], held_back: int, least: int
) -> DataFrame:
    """Estimate each series' slope (``pace``) and ``level`` as of ``last_day``, its last training day.

    The last ``held_back`` reports are held out. ``baseline`` is the naive forecast, i.e. the last
    training value. Series with fewer than ``least`` training reports are dropped.
    """
    recency_window = Window.partitionBy(*SERIES_KEYS).orderBy(desc("date"))
    report = struct(unix_date("date").alias("day"), "value")
    series = (
        get_daily_values(facts, indicators)
        .withColumn("age", row_number().over(recency_window))
        .filter(col("age") <= held_back + _HISTORY_LENGTH)
        .groupBy(*SERIES_KEYS)
        .agg(sort_array(collect_list(report)).alias("reports"))
        .withColumn("n_reports", size("reports") - held_back)
        .filter(col("n_reports") >= least)
    )
    reports, n = col("reports"), col("n_reports")
    last_report = reports[n - 1]
    stride = F.least(lit(_STRIDE), (n + 1) / 2).cast("int")
    slopes = zip_with(
        F.slice(reports, 1, n - stride),
        F.slice(reports, stride + 1, n - stride),
        lambda a, b: (b["value"] - a["value"]) / (b["day"] - a["day"]),
    )
    slope = greatest(_finite_or(_median(slopes), lit(0.0)), lit(0.0))
    # A median of two reports cannot reject an outlier, so use only the latest when there are fewer than three.
    n_recent = when(n >= 3, 3).otherwise(1)
    recent_reports = F.slice(reports, n - n_recent + 1, n_recent)
    level = _median(
        transform(
            recent_reports,
            lambda r: r["value"] + col("pace") * (last_report["day"] - r["day"]),
        )
    )
    return series.withColumn("pace", slope).select(
        *SERIES_KEYS,
        "n_reports",
        "pace",
        level.alias("level"),
        last_report["day"].alias("last_day"),
        last_report["value"].alias("baseline"),
        F.slice(reports, n + 1, held_back).alias("held_back"),
    )


def _predict_value() -> Column:
    """Return the prediction for ``day``. If it is not finite, fall back to the baseline, then to 0."""
    prediction = col("level") + col("pace") * (col("day") - col("last_day"))
    return _finite_or(prediction, _finite_or(col("baseline"), lit(0.0))).alias(
        "predicted"
    )


def _median(values: Column) -> Column:
    """Return the lower median of an array, or null if it is empty."""
    return get(sort_array(values), ((size(values) - 1) / 2).cast("int"))


def _finite_or(value: Column, fallback: Column) -> Column:
    return when(F.abs(value) < math.inf, value).otherwise(fallback)
