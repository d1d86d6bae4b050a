"""Access-controlled reads of secured records: check grants, audit the decision, then mask and decrypt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    lit,
    sort_array,
    struct,
    when,
)

from epiloom.jobs.secrecy import get_active_keyring
from epiloom.operators.encryption import SENSITIVE_COLUMN, Keyring, decrypt
from epiloom.operators.membership import resolve_nested_memberships
from epiloom.operators.policies import can_see_unmasked
from epiloom.operators.scaling import (
    checkpoint,
    checkpoint_with_metrics,
    join_lookup,
    join_null_safe,
)
from epiloom.schema import GROUP_A, GROUP_B
from epiloom.sources.table import Table

ACTIONS = ("read", "decrypt")
_REQUEST_COLUMNS = ("event_id", "event_time", "principal", "action", "secured_id")


def process_access_requests(
    requests: DataFrame,
    table: Table,
    members: DataFrame,
    grants: DataFrame,
    keyring: Keyring,
    log: Table,
) -> DataFrame:
    """Evaluate access requests against the encrypted ``table`` and return the permitted data.

    Returns one row per request and record matching its ``secured_id``, or a single row if none matches.
    Requests are filtered to ``ACTIONS`` and deduplicated by ``event_id``. The ``decision`` is the first
    that applies of ``not_found``, ``no_region``, ``no_key`` and ``granted``. Only granted requests
    receive the ``value``, subject to masking, and only granted decrypt requests receive the plaintext.

    Every request is written to the audit ``log`` before anything is returned. The log holds no values,
    plaintext or keys. Reprocessing a request adds an entry only if its decisions have changed.
    """
    version = table.version()
    decisions_df = checkpoint(
        evaluate_access(
            requests,
            table.read(version),
            resolve_principal_permissions(members, grants),
        )
    )
    _append_audit_entries(decisions_df, log)
    return decrypt(decisions_df, get_active_keyring(version, keyring)).drop(
        "key_name", "ciphertext"
    )


def resolve_principal_permissions(members: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each principal's ``regions``, ``keys`` and ``sees_values`` flag across its direct and nested groups.

    Both arrays are deduplicated, so their sizes are bounded by the number of regions and keys.
    """

    def collect_targets(grant_type: str) -> Column:
        return collect_set(when(col("grant_type") == grant_type, col("target"))).alias(
            f"{grant_type}s"
        )

    membership_flags = [
        bool_or(col("group_name") == group).alias(f"in_{group}")
        for group in (GROUP_A, GROUP_B)
    ]
    principal_grants = join_lookup(
        resolve_nested_memberships(members), grants, ["group_name"], "left"
    )
    permissions = principal_grants.groupBy("principal").agg(
        collect_targets("region"), collect_targets("key"), *membership_flags
    )
    return permissions.select(
        "principal", "regions", "keys", can_see_unmasked().alias("sees_values")
    )


def evaluate_access(
    requests: DataFrame, records: DataFrame, permissions: DataFrame
) -> DataFrame:
    """Return the decision and permitted fields for each request and matching record, without decrypting."""
    unique_requests = requests.filter(col("action").isin(*ACTIONS)).groupBy("event_id")
    unique_requests = unique_requests.agg(
        F.min(struct(*_REQUEST_COLUMNS[1:])).alias("request")
    ).select("event_id", "request.*")
    protected_cols = ("key_name", "ciphertext", SENSITIVE_COLUMN)
    records = records.select(
        col("id").alias("secured_id"),
        "region",
        "value",
        *protected_cols,
        lit(True).alias("found"),
    )
    permissions, metrics = checkpoint_with_metrics(permissions)
    requests_with_permissions = join_lookup(
        checkpoint(unique_requests),
        permissions,
        ["principal"],
        "left",
        metrics["bytes"],
    )

    def lacks_grant(grants_col: str, target_col: str) -> Column:
        return ~coalesce(array_contains(grants_col, col(target_col)), lit(False))

    is_decrypt = col("action") == "decrypt"
    is_granted = col("decision") == "granted"
    decision = (
        when(col("found").isNull(), "not_found")
        .when(lacks_grant("regions", "region"), "no_region")
        .when(
            is_decrypt & col("key_name").isNotNull() & lacks_grant("keys", "key_name"),
            "no_key",
        )
        .otherwise("granted")
    )
    return (
        join_lookup(requests_with_permissions, records, ["secured_id"], "left")
        .withColumn("decision", decision)
        .select(
            *_REQUEST_COLUMNS,
            "decision",
            when(is_granted & col("sees_values"), col("value")).alias("value"),
            *(
                when(is_granted & is_decrypt, col(name)).alias(name)
                for name in protected_cols
            ),
        )
    )


def _append_audit_entries(decisions_df: DataFrame, log: Table) -> None:
    entries = decisions_df.groupBy(*_REQUEST_COLUMNS).agg(
        sort_array(collect_set("decision")).alias("decisions")
    )
    if log.exists():
        entries = checkpoint(
            join_null_safe(
                entries,
                log.read().select(*entries.columns),
                entries.columns,
                "left_anti",
            )
        )
        if entries.isEmpty():
            return
    log.append(entries.withColumn("answered_at", current_timestamp()))
