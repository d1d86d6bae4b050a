"""Group membership and entitlement resolution. Names are matched exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from epiloom.operators.scaling import checkpoint_with_metrics, join_lookup
from epiloom.schema import GROUP_A, GROUP_B


def membership_flags(
    members: DataFrame, groups: Sequence[str] = (GROUP_A, GROUP_B)
) -> DataFrame:
    """Return each principal with an ``in_<group>`` flag per group and its total group count."""
    flags = [
        bool_or(col("group_name") == group).alias(f"in_{group}") for group in groups
    ]
    return (
        members.select("principal", "group_name")
        .distinct()
        .groupBy("principal")
        .agg(*flags, count("*").alias("n_groups"))
    )


def resolve_entitlements(
    members: DataFrame, grants: DataFrame, grant_type: str, target_alias: str
) -> DataFrame:
    """Return the distinct (principal, target) pairs granted through groups for one grant type.

    The join spreads a large group across tasks, even when the grants are too large to broadcast.
    """
    group_grants = (
        grants.filter(col("grant_type") == grant_type)
        .select("group_name", "target")
        .distinct()
    )
    return (
        join_lookup(
            members.select("principal", "group_name"), group_grants, ["group_name"]
        )
        .select("principal", col("target").alias(target_alias))
        .distinct()
    )


def resolve_nested_memberships(members: DataFrame) -> DataFrame:
    """Return each principal's direct and transitive groups, with the shortest path length.

    The transitive closure is computed over groups only, then joined once to the much larger
    set of users. Each iteration extends the paths of exactly the current depth by every known
    path, doubling the depth covered, so a thousand levels take ten iterations.
    The result can replace ``members`` wherever policies should honour nested groups.
    """
    direct_memberships = members.filter(col("principal") != col("group_name")).select(
        "principal", "group_name", lit(1).alias("depth")
    )
    groups = members.select(col("group_name").alias("principal")).distinct()
    paths = direct_memberships.join(groups, "principal", "left_semi").distinct()
    current_depth = 1
    while True:
        paths, metrics = checkpoint_with_metrics(paths, longest=F.max("depth"))
        if (metrics["longest"] or 0) < current_depth:
            return _extend_paths(direct_memberships.distinct(), paths, metrics["bytes"])
        extended_paths = _join_paths(
            paths.filter(col("depth") == current_depth), paths, metrics["bytes"]
        )
        paths = _keep_shortest_paths(paths.unionByName(extended_paths))
        current_depth = 2 * current_depth


def _extend_paths(
    direct_memberships: DataFrame, paths: DataFrame, size_bytes: int
) -> DataFrame:
    return _keep_shortest_paths(
        direct_memberships.unionByName(
            _join_paths(direct_memberships, paths, size_bytes)
        )
    )


def _join_paths(prefixes: DataFrame, paths: DataFrame, size_bytes: int) -> DataFrame:
    """Extend each prefix with the paths that start where it ends. Skewed join keys are salted."""
    suffixes = paths.select(
        col("principal").alias("group_name"),
        col("group_name").alias("reached"),
        col("depth").alias("further"),
    )
    return (
        join_lookup(prefixes, suffixes, ["group_name"], size=size_bytes)
        .filter(col("principal") != col("reached"))
        .select(
            "principal",
            col("reached").alias("group_name"),
            (col("depth") + col("further")).alias("depth"),
        )
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("principal", "group_name").agg(F.min("depth").alias("depth"))
