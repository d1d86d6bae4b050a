"""Coordinate-based joins between facts and cities, and spatial density aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from epiloom.functions.coordinates import (
    has_coordinates,
    has_valid_coordinates,
    round_coordinate,
)
from epiloom.functions.dates import parse_date_strict
from epiloom.functions.indicators import indicator_in
from epiloom.functions.numbers import is_positive, is_present, nan_to_null, sum_or_zero
from epiloom.operators.scaling import is_broadcastable, join_lookup, measure
from epiloom.schema import REPORT_INDICATORS

POINT_COLUMNS = ["latitude", "longitude"]
# Number of salt buckets for streaming joins. The city side is replicated once per bucket.
_STREAM_SALTS = 32


@dataclass(frozen=True)
class CityMatchConfig:
    """Options for joining facts to cities.

    By default a fact matches every city whose coordinates, rounded to two decimals, equal
    its own. Facts with higher-precision coordinates are therefore unmatched, and two cities
    in one cell double-count a fact. ``round_facts`` and ``one_city_per_cell`` fix these
    cases; ``count_match_outcomes`` measures their impact.
    """

    round_facts: bool = False
    one_city_per_cell: bool = False

    def cities(self, gazetteer: DataFrame, *columns: str) -> DataFrame:
        """Return the city lookup table, keyed by rounded ``latitude`` and ``longitude``."""
        cities = round_city_coordinates(gazetteer.filter(has_coordinates("lat", "lng")))
        cities = cities.withColumnsRenamed({"lat": "latitude", "lng": "longitude"})
        if self.one_city_per_cell:
            sort_key = "city_id" if "city_id" in cities.columns else struct(*columns)
            first_city = min_by(struct(*columns), sort_key).alias("first")
            return (
                cities.groupBy(*POINT_COLUMNS)
                .agg(first_city)
                .select(*POINT_COLUMNS, "first.*")
            )
        return cities.select(*POINT_COLUMNS, *columns)

    def facts(self, facts: DataFrame) -> DataFrame:
        """Return the facts that have both coordinates, rounded if ``round_facts`` is set."""
        geocoded_facts = facts.filter(has_coordinates())
        if self.round_facts:
            return geocoded_facts.withColumns(
                {name: round_coordinate(name) for name in POINT_COLUMNS}
            )
        return geocoded_facts


def round_city_coordinates(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.withColumns(
        {name: round_coordinate(name) for name in ("lat", "lng")}
    )


def join_cities(
    facts: DataFrame,
    gazetteer: DataFrame,
    columns: Sequence[str],
    match_config: CityMatchConfig = CityMatchConfig(),
) -> DataFrame:
    """Left join geocoded facts to every matching city. Unmatched facts get null city columns."""
    lookup_size = measure(gazetteer.select("lat", "lng", *columns))
    return join_lookup(
        match_config.facts(facts),
        match_config.cities(gazetteer, *columns),
        POINT_COLUMNS,
        "left",
        lookup_size,
    )


def enrich_facts(
    facts: DataFrame,
    gazetteer: DataFrame,
    match_config: CityMatchConfig = CityMatchConfig(),
) -> DataFrame:
    """Return the case and vaccination facts with parsed dates and city and country columns."""
    report_facts = facts.filter(indicator_in(REPORT_INDICATORS)).withColumns(
        {"date": parse_date_strict(col("date")), "value": nan_to_null("value")}
    )
    columns = [
        name for name in ("city_id", "city", "country") if name in gazetteer.columns
    ]
    return join_cities(report_facts, gazetteer, columns, match_config)


def count_cities_per_cell(
    gazetteer: DataFrame, match_config: CityMatchConfig = CityMatchConfig()
) -> DataFrame:
    """Count cities per cell and country. Weighting by this count avoids join fan-out."""
    cities = match_config.cities(gazetteer, "country")
    return cities.groupBy(*POINT_COLUMNS, "country").agg(count("*").alias("n_cities"))


def aggregate_matched_facts(
    facts: DataFrame,
    gazetteer: DataFrame,
    group_by: Sequence[str],
    match_config: CityMatchConfig = CityMatchConfig(),
) -> DataFrame:
    """Sum and count positive values by ``country`` and ``group_by``, once per matching city.

    Unmatched facts count once, under a null country. A small enough gazetteer is broadcast
    to avoid shuffling the facts. Otherwise the facts are pre-aggregated per point, which
    removes hot keys from the shuffle join. A stream can aggregate only once, so its join
    key is salted instead.
    """
    geocoded_facts = match_config.facts(facts.filter(is_positive("value")))
    cells = count_cities_per_cell(gazetteer, match_config)
    join_keys = POINT_COLUMNS
    if is_broadcastable(gazetteer.select("lat", "lng", "country")):
        points = geocoded_facts.withColumn("n", lit(1))
        cells = broadcast(cells)
    elif facts.isStreaming:
        salt = pmod(xxhash64(*group_by, "value"), lit(_STREAM_SALTS)).cast("int")
        points = geocoded_facts.withColumns({"n": lit(1), "salt": salt})
        join_keys = [*POINT_COLUMNS, "salt"]
        cells = cells.withColumn(
            "salt", explode(sequence(lit(0), lit(_STREAM_SALTS - 1)))
        )
    else:
        points = geocoded_facts.groupBy(*POINT_COLUMNS, *group_by).agg(
            F.sum("value").alias("value"), count("*").alias("n")
        )
    match_weight = coalesce("n_cities", lit(1))
    return (
        points.join(cells, join_keys, "left")
        .groupBy("country", *group_by)
        .agg(
            F.sum(col("n") * match_weight).alias("n_facts"),
            F.sum(col("value") * match_weight).alias("total"),
        )
    )


def count_match_outcomes(
    facts: DataFrame,
    gazetteer: DataFrame,
    indicators: Sequence[str] = REPORT_INDICATORS,
) -> DataFrame:
    """Count the facts the default join matches, misses or duplicates, or would match if rounded."""
    points = (
        facts.filter(indicator_in(indicators))
        .groupBy("indicator", *POINT_COLUMNS)
        .agg(
            count("*").alias("n"),
            F.sum(when(is_positive("value"), col("value"))).alias("total"),
        )
    )
    # One join covers both cases: a match is exact if rounding leaves the coordinates unchanged.
    cells = (
        CityMatchConfig()
        .cities(gazetteer)
        .groupBy(*POINT_COLUMNS)
        .count()
        .toDF("lat", "lng", "n_cities")
    )
    join_condition = [
        round_coordinate("latitude") == col("lat"),
        round_coordinate("longitude") == col("lng"),
    ]
    is_exact_match = (col("latitude") == col("lat")) & (col("longitude") == col("lng"))
    outcome = (
        when(~has_coordinates(), "no_coordinates")
        .when(col("n_cities").isNull(), "no_city")
        .when(~is_exact_match, "only_if_rounded")
        .when(col("n_cities") == 1, "one_city")
        .otherwise("many_cities")
    )
    return (
        points.join(cells, join_condition, "left")
        .groupBy("indicator", outcome.alias("outcome"))
        .agg(
            F.sum("n").alias("n_facts"),
            sum_or_zero("total").alias("total"),
            sum_or_zero(when(is_exact_match, col("n") * col("n_cities"))).alias(
                "n_matches"
            ),
        )
    )


def distinct_points(facts: DataFrame) -> DataFrame:
    """Return the distinct valid coordinate pairs."""
    return facts.filter(has_valid_coordinates()).select(*POINT_COLUMNS).distinct()


def density_grid(facts: DataFrame) -> DataFrame:
    """Count rows, values and locations per one-degree cell, with each cell's share of rows."""
    cell_keys = ["cell_lat", "cell_lng"]
    cell_columns = [
        floor(name).cast("int").alias(alias)
        for name, alias in zip(POINT_COLUMNS, cell_keys)
    ]
    cells = (
        facts.filter(has_valid_coordinates())
        .groupBy(*cell_columns, "location_key")
        .agg(
            count("*").alias("n_rows"), count_if(is_present("value")).alias("n_values")
        )
        .groupBy(*cell_keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_values").alias("n_values"),
            count("location_key").alias("n_locations"),
        )
    )
    # The unpartitioned window is safe because there are at most 181 x 361 cells.
    return cells.withColumn(
        "row_share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy())
    )
