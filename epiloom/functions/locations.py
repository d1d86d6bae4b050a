"""Hierarchical location keys: ``xb`` is the parent of ``xb_r27``, which is the parent of ``xb_r27_0005``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    octet_length,
    replace,
    substring_index,
    when,
)


def is_locality(name: str = "location_key") -> Column:
    """Return true for keys at the lowest level. Summing only localities avoids double counting."""
    return octet_length(name) - octet_length(replace(name, lit("_"))) == 2


def country_code(name: str = "location_key") -> Column:
    return substring_index(name, "_", 1).alias("country_code")


def parent_key(name: str = "location_key") -> Column:
    """Return the parent location's key, or null for a country."""
    parent_length = length(name) - length(substring_index(name, "_", -1)) - 1
    return when(parent_length >= 0, left(name, parent_length)).alias("parent_key")
