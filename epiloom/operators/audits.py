"""Audit reports on data loads, record access and key usage, with authorization checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from epiloom.operators.membership import (
    resolve_entitlements,
    resolve_nested_memberships,
)
from epiloom.operators.monitoring import deduplicate_events
from epiloom.operators.scaling import join_lookup
from epiloom.schema import PERMITTED_USERS


def audit_lineage(
    facts: DataFrame, permitted_users: Sequence[str] = PERMITTED_USERS
) -> DataFrame:
    """Count stored rows per commit, user and source, and flag whether the user may load data."""
    commit_keys = ["commit_dt", "user_id", "source"]
    return (
        facts.groupBy(*commit_keys)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("location_key").alias("n_locations"),
            count_if(col("updated_at") > col("created_at")).alias("n_revised"),
        )
        .withColumn(
            "permitted", coalesce(col("user_id").isin(*permitted_users), lit(False))
        )
    )


def audit_key_usage(
    access_log: DataFrame, members: DataFrame, grants: DataFrame
) -> DataFrame:
    """Count uses per key and principal, flagging access that was granted without an entitlement."""
    entitlements = resolve_entitlements(members, grants, "key", "key_name").withColumn(
        "entitled", lit(True)
    )
    return (
        _count_key_uses(access_log)
        .join(entitlements, ["key_name", "principal"], "left")
        .na.fill(False, ["entitled"])
        .withColumn("unauthorized", (col("n_granted") > 0) & ~col("entitled"))
    )


def find_region_violations(
    access_log: DataFrame, records: DataFrame, members: DataFrame, grants: DataFrame
) -> DataFrame:
    """Count granted accesses per principal and region where the principal's groups have no grant for it."""
    entitlements = resolve_entitlements(members, grants, "region", "region")
    return (
        _count_region_accesses(access_log, records)
        .drop("last_used")
        .join(entitlements, ["principal", "region"], "left_anti")
    )


def access_review(
    access_log: DataFrame, records: DataFrame, members: DataFrame, grants: DataFrame
) -> DataFrame:
    """List each principal's region and key entitlements, with the granting group and usage.

    Nested groups are included: ``via_group`` is the nearest group that has the grant, ``depth``
    levels away. Unused entitlements are candidates for revocation.
    """
    grant_keys = ["principal", "grant_type", "target"]
    entitlements = (
        join_lookup(
            resolve_nested_memberships(members), grants.distinct(), ["group_name"]
        )
        .groupBy(*grant_keys)
        .agg(
            F.min(struct("depth", col("group_name").alias("via_group"))).alias(
                "nearest"
            )
        )
    )
    key_usage = _count_key_uses(access_log).select(
        "principal", lit("key"), "key_name", "n_granted", "last_used"
    )
    region_usage = _count_region_accesses(access_log, records).select(
        "principal", lit("region"), "region", "n_events", "last_used"
    )
    usage = key_usage.union(region_usage).toDF(*grant_keys, "n_uses", "last_used")
    return (
        entitlements.join(usage, grant_keys, "left")
        .select(*grant_keys, "nearest.*", "n_uses", "last_used")
        .na.fill(0, ["n_uses"])
    )


def _count_key_uses(access_log: DataFrame) -> DataFrame:
    is_granted = col("outcome") == "granted"
    key_events = access_log.filter(col("key_name").isNotNull())
    return (
        deduplicate_events(
            key_events, "event_id", "key_name", "principal", "outcome", "event_time"
        )
        .groupBy("key_name", "principal")
        .agg(
            count_if(is_granted).alias("n_granted"),
            count_if(col("outcome") == "denied").alias("n_denied"),
            F.max(when(is_granted, col("event_time"))).alias("last_used"),
        )
    )


def _count_region_accesses(access_log: DataFrame, records: DataFrame) -> DataFrame:
    """Count granted accesses per principal and region of the accessed records.

    Events are aggregated before the join, so even a very active principal has only one row per record.
    """
    granted_events = access_log.filter(
        (col("outcome") == "granted") & col("secured_id").isNotNull()
    )
    access_counts = (
        deduplicate_events(
            granted_events, "event_id", "principal", "secured_id", "event_time"
        )
        .groupBy("principal", "secured_id")
        .agg(
            count("*").alias("n"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
    )
    record_regions = records.filter(col("region").isNotNull()).select(
        col("id").alias("secured_id"), "region"
    )
    return (
        access_counts.join(record_regions.distinct(), "secured_id")
        .groupBy("principal", "region")
        .agg(
            F.sum("n").alias("n_events"),
            count("*").alias("n_records"),
            F.min("first").alias("first_at"),
            F.max("last").alias("last_used"),
        )
    )
