"""Data quality checks for invalid, duplicate, conflicting and outlying facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    try_divide,
    when,
)

from epiloom.functions.coordinates import has_out_of_range_coordinates
from epiloom.functions.dates import try_parse_date
from epiloom.functions.numbers import is_finite, is_present
from epiloom.operators.bloom import might_contain
from epiloom.operators.quantiles import exact_quantiles
from epiloom.operators.scaling import (
    broadcast_if_small,
    checkpoint,
    checkpoint_as_parquet,
    checkpoint_lookup,
    checkpoint_with_metrics,
    is_broadcastable,
    join_lookup,
    measure,
    union_all,
)
from epiloom.operators.series import filter_dated_values
from epiloom.schema import FACT_KEY

# Indicators that count people, and so cannot be negative. Movement and temperature can.
COUNT_PREFIXES = ("cumulative_", "population_")
# Values this close to a bound count as within it, so rounding errors do not affect the result.
TOLERANCE = 1e-6

_DAY_KEY = ("location_key", "day", "indicator")


def find_duplicate_days(facts: DataFrame) -> DataFrame:
    """Return each location, ``day`` and indicator with multiple valid facts, and the last loaded record's ID."""
    return (
        _with_defect(facts)
        .filter(col("defect").isNull())
        .groupBy(*_DAY_KEY)
        .agg(count("*").alias("n"), F.max("record_id").alias("winner"))
        .filter(col("n") > 1)
        .drop("n")
    )


def with_verdict(
    facts: DataFrame, duplicates: DataFrame, size_bytes: int | None = None
) -> DataFrame:
    """Add a ``verdict`` to every fact: its first defect, otherwise ``clean`` or ``superseded``.

    ``duplicates`` is the result of ``find_duplicate_days``, and ``size_bytes`` is its size, if known.
    If it is too large to broadcast, only the valid facts that pass its Bloom filter are shuffled,
    and only once even if the result is read repeatedly. All others are classified without a shuffle.
    """
    validated, size_bytes = _with_defect(facts), (
        measure(duplicates) if size_bytes is None else size_bytes
    )

    def add_verdict(df: DataFrame, *reasons: Column) -> DataFrame:
        return df.select(
            *facts.columns, coalesce("defect", *reasons, lit("clean")).alias("verdict")
        )

    def flag_superseded(df: DataFrame) -> DataFrame:
        superseded = when(col("record_id") != col("winner"), "superseded")
        return add_verdict(
            join_lookup(df, duplicates, _DAY_KEY, "left", size_bytes), superseded
        )

    if is_broadcastable(duplicates, size_bytes):
        return flag_superseded(validated)
    may_be_duplicate = col("defect").isNull() & might_contain(
        duplicates, _DAY_KEY, duplicates.count()
    )
    return add_verdict(validated.filter(~may_be_duplicate)).unionByName(
        checkpoint_as_parquet(flag_superseded(validated.filter(may_be_duplicate)))
    )


def _with_defect(facts: DataFrame) -> DataFrame:
    is_count_indicator = lit(False)
    for prefix in COUNT_PREFIXES:
        is_count_indicator |= col("indicator").startswith(prefix)
    defect = (
        when(coalesce("location_key", lit("")) == "", "no_key")
        .when(col("day").isNull(), "bad_date")
        .when(~is_present("value"), "no_value")
        .when((col("value") < 0) & is_count_indicator, "negative")
        .when(has_out_of_range_coordinates(), "bad_coordinates")
    )
    return facts.withColumn("day", try_parse_date(col("date"))).withColumn(
        "defect", defect
    )


def find_value_conflicts(facts: DataFrame) -> DataFrame:
    """Return each location, date and indicator that has more than one distinct stored value."""
    return (
        filter_dated_values(facts)
        .groupBy(*FACT_KEY, "value")
        .agg(count("*").alias("n"), F.max("record_id").alias("record_id"))
        .groupBy(*FACT_KEY)
        .agg(
            F.sum("n").alias("n_rows"),
            count("*").alias("n_distinct"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            max_by("value", "record_id").alias("last_value"),
        )
        .filter(col("n_distinct") > 1)
    )


def find_suspect_coordinates(facts: DataFrame) -> DataFrame:
    """Count rows with missing, out-of-range or placeholder coordinates, per location and reason."""
    has_lat = is_present("latitude")
    has_lng = is_present("longitude")
    reason = (
        when(~has_lat & ~has_lng, "missing")
        .when(~has_lat | ~has_lng, "partial")
        .when(has_out_of_range_coordinates(), "out_of_range")
        .when(F.abs("latitude") == 90, "pole")
        .when((col("latitude") == 0) & (col("longitude") == 0), "origin")
    )
    valid_count = when(col("reason").isNull(), col("n_rows")).otherwise(0)
    return (
        facts.groupBy("location_key", reason.alias("reason"))
        .agg(count("*").alias("n_rows"))
        .withColumn(
            "n_sound_rows", F.sum(valid_count).over(Window.partitionBy("location_key"))
        )
        .filter(col("reason").isNotNull())
    )


def find_outliers(facts: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return facts with finite values that are negative or outside their indicator's IQR fences."""
    finite_facts = facts.filter(is_finite("value"))
    quartiles, metrics = checkpoint_with_metrics(
        exact_quantiles(finite_facts, ["indicator"], "value", {"q1": 0.25, "q3": 0.75})
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    value = col("value")
    is_extreme = (col("q1") - margin - value > TOLERANCE) | (
        value - (col("q3") + margin) > TOLERANCE
    )
    return (
        join_lookup(finite_facts, quartiles, ["indicator"], size=metrics["bytes"])
        .select(
            *facts.columns,
            (value < 0).alias("is_negative"),
            is_extreme.alias("is_extreme"),
        )
        .filter(col("is_negative") | col("is_extreme"))
    )


def sigma_clipped_stats(
    facts: DataFrame, sigmas: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute statistics per indicator after iteratively excluding values far from the mean.

    The facts are scanned once and aggregated into a count per distinct value. The retained values
    always form an interval, so each iteration passes on only two bounds per indicator.
    Indicators that have converged are skipped in later iterations.
    """
    value, n = col("value"), col("n")
    value_counts = checkpoint(
        facts.filter(is_finite("value"))
        .groupBy("indicator", "value")
        .agg(count("*").alias("n"))
    )
    # Center the sums on the median so they stay numerically stable once huge values are clipped.
    bounds = checkpoint_lookup(
        exact_quantiles(
            value_counts, ["indicator"], "value", {"origin": 0.5}, weight="n"
        ).select("*", lit(float("-inf")).alias("low"), lit(float("inf")).alias("high"))
    )
    offset = value - col("origin")
    mean_offset = F.sum(n * offset) / F.sum(n)
    variance = try_divide(
        F.sum(n * offset * offset) - F.sum(n) * mean_offset * mean_offset, F.sum(n) - 1
    )
    margin = sigmas * col("std") + TOLERANCE
    low = col("mean") - margin
    high = col("mean") + margin
    has_outliers = is_present("std") & (
        (col("min_value") < low) | (col("max_value") > high)
    )

    final_stats = []
    for iteration in range(max_iterations + 1):
        stats = (
            value_counts.join(bounds, "indicator")
            .filter(value.between(col("low"), col("high")))
            .groupBy("indicator", "origin")
            .agg(
                F.sum(n).alias("n_kept"),
                (col("origin") + mean_offset).alias("mean"),
                sqrt(F.abs(variance)).alias("std"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
            )
            .withColumns(
                {
                    "rounds": lit(iteration),
                    "goes_on": has_outliers & lit(iteration < max_iterations),
                }
            )
        )
        stats, metrics = checkpoint_with_metrics(stats, open=count_if("goes_on"))
        final_stats.append(stats.filter(~col("goes_on")))
        if not metrics["open"]:
            break
        bounds = stats.filter("goes_on").select(
            "indicator",
            "origin",
            greatest(low, "min_value").alias("low"),
            least(high, "max_value").alias("high"),
        )
        bounds = broadcast_if_small(bounds, metrics["bytes"])

    total_counts = value_counts.groupBy("indicator").agg(F.sum(n).alias("n_values"))
    return (
        union_all(final_stats)
        .join(total_counts, "indicator")
        .select(
            "indicator",
            "rounds",
            "n_kept",
            (col("n_values") - col("n_kept")).alias("n_removed"),
            "mean",
            "std",
            "min_value",
            "max_value",
        )
    )
