"""Country aggregates that support incremental inserts and retractions without rescanning other facts.

A floating-point sum cannot be corrected by subtraction: retracting a huge value leaves its
rounding error behind, and retracting infinity leaves NaN. Each value is therefore encoded as
``units * 2**scale`` with integer units, which are summed per scale. These partial sums (``parts``)
are exact, so the aggregates depend only on the current facts and not on the update history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    nanvl,
    sort_array,
    struct,
    xxhash64,
)

from epiloom.functions.indicators import indicator_in
from epiloom.functions.numbers import is_positive
from epiloom.operators.geo import (
    POINT_COLUMNS,
    CityMatchConfig,
    count_cities_per_cell,
    aggregate_matched_facts,
)
from epiloom.schema import REPORT_INDICATORS

PARTS_COLUMN = "parts"
_GROUP_KEYS = ("country", "indicator")
# A double has a 53-bit significand. With scales 8 apart, units fit in a long and there are fewer than 300 parts.
_DIGITS, _SCALE_STEP = 53, 8
# Base-2 exponent of the smallest positive double, and the first exponent that overflows to infinity.
_LEAST_SCALE, _INFINITE_SCALE = -1074, 1024


def country_figures(
    facts: DataFrame,
    gazetteer: DataFrame,
    matching: CityMatchConfig = CityMatchConfig(),
) -> DataFrame:
    """Aggregate positive values into ``n_facts``, ``total``, ``mean`` and ``parts`` per country and report indicator.

    A fact is counted once per matching city. Facts without a country are excluded.
    """
    return _figures(_parts(_to_signed_deltas(facts, 1), gazetteer, matching))


def update_figures_incrementally(
    figures: DataFrame,
    removed: DataFrame,
    added: DataFrame,
    gazetteer: DataFrame,
    matching: CityMatchConfig = CityMatchConfig(),
) -> DataFrame:
    """Apply ``removed`` and ``added`` facts to ``country_figures`` output, matching a full recompute bit for bit.

    City matching must be unchanged, which ``matching_digest`` can verify. Groups left with no facts are dropped.
    """
    deltas = _parts(
        _to_signed_deltas(removed, -1).unionByName(_to_signed_deltas(added, 1)),
        gazetteer,
        matching,
    )
    return _figures(
        figures.select(*_GROUP_KEYS, inline(PARTS_COLUMN)).unionByName(deltas)
    )


def matching_digest(
    gazetteer: DataFrame, matching: CityMatchConfig = CityMatchConfig()
) -> Sequence[int]:
    """Return a fingerprint that changes if any fact would be attributed to different countries."""
    cells = count_cities_per_cell(gazetteer, matching)
    n_cells, checksum = cells.agg(count("*"), bit_xor(xxhash64(*cells.columns))).first()
    return [int(matching.round_facts), n_cells, checksum or 0]


def _to_signed_deltas(facts: DataFrame, sign: int) -> DataFrame:
    eligible_facts = facts.filter(
        indicator_in(REPORT_INDICATORS) & is_positive("value")
    )
    return eligible_facts.select(
        *POINT_COLUMNS, "indicator", "value", lit(sign).alias("sign")
    )


def _parts(
    deltas: DataFrame, gazetteer: DataFrame, matching: CityMatchConfig
) -> DataFrame:
    """Compute the signed changes to ``n_facts`` and ``units`` per country, indicator and ``scale``."""
    exponent = least(log2("value") - _DIGITS, lit(_INFINITE_SCALE))
    scale = greatest(
        floor(exponent / _SCALE_STEP) * _SCALE_STEP, lit(_LEAST_SCALE)
    ).cast("int")
    # Infinity is encoded as one unit at its own scale. Cast via long, as a direct cast to decimal loses precision.
    units = (
        nanvl(col("value") / F.pow(2, "scale"), lit(1.0))
        .try_cast("long")
        .cast("decimal(19, 0)")
    )
    scaled_deltas = deltas.withColumn("scale", scale).withColumn("value", units)
    totals = aggregate_matched_facts(
        scaled_deltas, gazetteer, ["indicator", "scale", "sign"], matching
    ).dropna(subset="country")
    return totals.selectExpr(
        *_GROUP_KEYS, "scale", "sign * n_facts AS n_facts", "sign * total AS units"
    )


def _figures(parts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_facts", "units"))
    net_parts = (
        parts.groupBy(*_GROUP_KEYS, "scale").agg(*sums).filter(col("n_facts") > 0)
    )
    sorted_parts = sort_array(collect_list(struct("scale", "n_facts", "units"))).alias(
        PARTS_COLUMN
    )
    figures = net_parts.groupBy(*_GROUP_KEYS).agg(
        F.sum("n_facts").alias("n_facts"), sorted_parts
    )
    total = aggregate(
        PARTS_COLUMN,
        lit(0.0),
        lambda acc, part: acc + part["units"] * F.pow(2, part["scale"]),
    )
    return figures.select(
        *_GROUP_KEYS,
        "n_facts",
        total.alias("total"),
        (total / col("n_facts")).alias("mean"),
        PARTS_COLUMN,
    )
