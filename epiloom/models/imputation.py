"""Impute a location's male cases from its female cases and population.

The model is ``male = female * sex ratio * relative risk``. The relative risk is the median over
other locations in the same country, shrunk towards the global median when there are few of them.
Medians are robust to occasional values that are off by orders of magnitude.

Locations are assigned to folds by hashing their key, and each fold is predicted only from the
other folds. This prevents target leakage, so the error against ``actual`` is a true out-of-fold
error.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    exp,
    explode,
    least,
    lit,
    log,
    percentile,
    pmod,
    sequence,
    when,
    xxhash64,
)

from epiloom.functions.locations import country_code
from epiloom.functions.numbers import is_finite, is_positive
from epiloom.operators.quantiles import exact_quantiles
from epiloom.operators.scaling import checkpoint, checkpoint_lookup
from epiloom.operators.series import pivot_latest_values
from epiloom.schema import (
    CASE_INDICATORS,
    FEMALE_CASES,
    FEMALE_POPULATION,
    MALE_CASES,
    MALE_POPULATION,
    POPULATION_INDICATORS,
)

# A sex ratio beyond 2:1 in either direction is treated as invalid population data.
_PLAUSIBLE_LOG_RATIO = math.log(2)
# Log risks are binned by rounding to this many decimals, which keeps the training set small.
_RISK_DECIMALS = 3


def impute_male_cases(
    facts: DataFrame, n_folds: int = 5, prior_weight: int = 10
) -> DataFrame:
    """Return ``actual`` and ``predicted`` male cases for each location that has female cases.

    Each country's median is smoothed with ``prior_weight`` pseudo-observations at the global risk.
    """
    log_sex_ratio = log(MALE_POPULATION) - log(FEMALE_POPULATION)
    locations = checkpoint(
        pivot_latest_values(facts, (*CASE_INDICATORS, *POPULATION_INDICATORS))
        .filter(is_positive(FEMALE_CASES))
        .select(
            "location_key",
            country_code(),
            pmod(xxhash64("location_key"), lit(n_folds)).cast("int").alias("fold"),
            when(is_positive(MALE_CASES), col(MALE_CASES)).alias("actual"),
            (
                log(FEMALE_CASES)
                + when(
                    F.abs(log_sex_ratio) <= _PLAUSIBLE_LOG_RATIO, log_sex_ratio
                ).otherwise(0)
            ).alias("log_expected"),
        )
    )
    risks = checkpoint_lookup(_out_of_fold_risks(locations, n_folds, prior_weight))
    global_risks = risks.filter(col("country_code").isNull()).select(
        "fold", col("risk").alias("overall")
    )
    predicted = exp(col("log_expected") + coalesce("risk", "overall", lit(0)))
    return (
        locations.join(risks, ["country_code", "fold"], "left")
        .join(global_risks, "fold", "left")
        .select(
            "location_key",
            "actual",
            least(predicted, lit(sys.float_info.max)).alias("predicted"),
        )
    )


def _out_of_fold_risks(
    locations: DataFrame, n_folds: int, prior_weight: int
) -> DataFrame:
    """Compute the out-of-fold median log risk per fold and country. Global medians have a null ``country_code``."""
    log_risk = F.round(log("actual") - col("log_expected"), _RISK_DECIMALS)
    other_folds = array_remove(sequence(lit(0), lit(n_folds - 1)), col("fold"))
    group_keys = ["country_code", "fold"]
    counts = checkpoint(
        locations.withColumn("risk", log_risk)
        .filter(is_finite("risk"))
        .withColumn("fold", explode(other_folds))
        .groupBy(*group_keys, "risk")
        .count()
    )
    # Binning keeps the number of distinct risks per fold low, so an exact percentile is cheap.
    global_risks = counts.groupBy("fold").agg(
        percentile("risk", 0.5, col("count")).alias("risk")
    )
    country_counts = counts.dropna(subset="country_code")
    priors = (
        country_counts.select(*group_keys)
        .distinct()
        .join(global_risks, "fold")
        .withColumn("count", lit(prior_weight))
    )
    medians = exact_quantiles(
        checkpoint(country_counts.unionByName(priors)),
        group_keys,
        "risk",
        {"risk": 0.5},
        weight="count",
    )
    return medians.unionByName(global_risks, allowMissingColumns=True)
