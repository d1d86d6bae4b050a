"""Queries for group membership, row-level security, column masking, encryption and access audits."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epiloom.jobs import secrecy
from epiloom.jobs.sql_access import PolicySchema
from epiloom.operators import audits, membership, policies
from epiloom.operators.encryption import SENSITIVE_COLUMN, Keyring, decrypt
from epiloom.operators.scaling import checkpoint, union_all
from epiloom.sources import catalog
from epiloom.sources.dataset import read_named, table_path, create_working_copy
from epiloom.sources.scratch import new_scratch_path
from epiloom.sources.table import Table

# Accounts for testing the policies: one per membership combination of the two manager groups.
TEST_PRINCIPALS = ("only_a", "only_b", "a_and_b", "no_group")


def create_secured_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the secured records into a new typed table in the ``security`` schema and read it by name."""
    return spark.table(_register_secured_table(spark, data_dir))


def group_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each principal's group count and direct membership flags for the two manager groups."""
    return membership.membership_flags(read_named(spark, data_dir, "group_members"))


def nested_group_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each principal's direct and transitive group memberships."""
    return membership.resolve_nested_memberships(
        read_named(spark, data_dir, "group_members")
    )


def row_filter_a(
    spark: SparkSession, data_dir: str, principals: Sequence[str] = TEST_PRINCIPALS
) -> DataFrame:
    """Return the rows visible to each principal under policy A.

    Group A sees the female population rows; everyone else sees the male population rows.
    """
    return policies.read_as_principals(
        *_read_records_and_memberships(spark, data_dir), principals, policies.policy_a()
    )


def row_filter_b(
    spark: SparkSession, data_dir: str, principals: Sequence[str] = TEST_PRINCIPALS
) -> DataFrame:
    """Return the rows visible to each principal under policy B.

    Group B sees all rows; everyone else sees the male population rows.
    """
    return policies.read_as_principals(
        *_read_records_and_memberships(spark, data_dir), principals, policies.policy_b()
    )


def row_filter_region(
    spark: SparkSession, data_dir: str, principals: Sequence[str] = TEST_PRINCIPALS
) -> DataFrame:
    """Return the rows visible to each principal, filtered by the regions granted to its groups."""
    grants_df = read_named(spark, data_dir, "group_grants")
    return policies.read_granted_regions(
        *_read_records_and_memberships(spark, data_dir), grants_df, principals
    )


def mask_column(
    spark: SparkSession, data_dir: str, principals: Sequence[str] = TEST_PRINCIPALS
) -> DataFrame:
    """Return all rows for each principal, with ``value`` masked for members of group B."""
    return policies.read_as_principals(
        *_read_records_and_memberships(spark, data_dir), principals, masked=["value"]
    )


def secured_region_report(
    spark: SparkSession, data_dir: str, principals: Sequence[str] = TEST_PRINCIPALS
) -> DataFrame:
    """Compute totals per principal and region after applying policy B and the column mask."""
    visible_df = policies.read_as_principals(
        *_read_records_and_memberships(spark, data_dir),
        principals,
        policies.policy_b(),
        ["value"],
    )
    return policies.region_totals(visible_df)


def sql_policy_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install both policies as SQL functions and count the rows visible to each principal under them."""
    schema = _install_policies(spark, data_dir)
    policy_functions = {
        name: schema.qualified(f"policy_{name}") for name in policies.POLICY_NAMES
    }
    return policies.summarize_policy_visibility(
        read_named(spark, data_dir, "secured_records"),
        schema.members(),
        policy_functions,
    )


def secured_view(
    spark: SparkSession, data_dir: str, principals: Sequence[str] = TEST_PRINCIPALS
) -> DataFrame:
    """Return the rows each principal reads from a SQL view that applies policy B and the column mask."""
    schema = _install_policies(spark, data_dir)
    table_name = _register_secured_table(spark, data_dir)
    views = {
        principal: schema.offer(f"records_{i}", table_name, "b", principal=principal)
        for i, principal in enumerate(principals)
    }
    return union_all(
        spark.table(view).select(lit(principal).alias("principal"), "*")
        for principal, view in views.items()
    )


def encrypt_column(
    spark: SparkSession,
    data_dir: str,
    keyring: Keyring | None = None,
    key_name: str = "key_old",
    region: str = "SP",
) -> DataFrame:
    """Write a new table with one region's sensitive values encrypted, and return it with the decrypted values.

    If ``keyring`` is omitted, an ephemeral random key is used that lasts only as long as the result.
    """
    keyring = keyring or Keyring.generate(key_name)
    plaintext_table = create_working_copy(spark, data_dir, "secured_records")
    encrypted_table = Table(spark, new_scratch_path(spark, "encrypted"))
    secrecy.encrypt_table(
        plaintext_table,
        keyring,
        key_name,
        col("region") == region,
        into=encrypted_table,
    )
    return decrypt(encrypted_table.read(), keyring, into="recovered").select(
        "id",
        "region",
        "key_name",
        "ciphertext",
        col(SENSITIVE_COLUMN).alias("clear_text"),
        "recovered",
    )


def retire_key(
    spark: SparkSession, data_dir: str, keyring: Keyring | None = None
) -> DataFrame:
    """Return the encryption inventory after encrypting a plaintext copy by region and after retiring a key.

    SP is encrypted with ``key_old`` and RJ with ``key_lab``; then ``key_old`` is rotated to ``key_new``.
    Each phase ends with a purge. If ``keyring`` is omitted, random keys are generated.
    """
    keyring = keyring or Keyring.generate("key_old", "key_lab", "key_new")
    table = Table(spark, new_scratch_path(spark, "retiring"))
    source_path = table_path(data_dir, "secured_records")

    def capture_inventory(phase: str) -> DataFrame:
        return checkpoint(
            secrecy.build_encryption_inventory(table, keyring, ["region"]).select(
                lit(phase).alias("phase"), "*"
            )
        )

    table.replace(read_named(spark, data_dir, "secured_records"))
    for region, key_name in (("SP", "key_old"), ("RJ", "key_lab")):
        secrecy.encrypt_table(table, keyring, key_name, col("region") == region)
    secrecy.purge(table, keyring, [source_path])
    pre_rotation_df = capture_inventory("encrypted")

    secrecy.rotate_key(table, keyring, "key_old", "key_new")
    secrecy.purge(table, keyring, [source_path])
    secrecy.retire_key(table, keyring, "key_old")
    return pre_rotation_df.unionByName(capture_inventory("retired"))


def key_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key usage per principal, flagging usage that no grant covers."""
    table_names = ("access_log", "group_members", "group_grants")
    return audits.audit_key_usage(
        *(read_named(spark, data_dir, name) for name in table_names)
    )


def region_violation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find allowed accesses to records outside the regions granted to the principal's groups."""
    table_names = ("access_log", "secured_records", "group_members", "group_grants")
    return audits.find_region_violations(
        *(read_named(spark, data_dir, name) for name in table_names)
    )


def access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regions and keys each principal can access through its groups, with their actual usage."""
    table_names = ("access_log", "secured_records", "group_members", "group_grants")
    return audits.access_review(
        *(read_named(spark, data_dir, name) for name in table_names)
    )


def _register_secured_table(spark: SparkSession, data_dir: str) -> str:
    """Load the secured records into a new table in the ``security`` schema and return its name."""
    table_name = f"records_{uuid.uuid4().hex}"
    location = new_scratch_path(spark, "security")
    catalog.insert_rows(
        read_named(spark, data_dir, "secured_records"),
        catalog.ensure_table(spark, table_name, location),
    )
    # Readers resolve the table with the same call, which is a no-op once the table exists.
    return catalog.ensure_table(spark, table_name, location)


def _install_policies(spark: SparkSession, data_dir: str) -> PolicySchema:
    """Install the policies for the memberships in ``data_dir``, in a new schema to leave existing ones unchanged."""
    schema = PolicySchema(
        spark, f"policies_{uuid.uuid4().hex}", new_scratch_path(spark, "policies")
    )
    return schema.install(read_named(spark, data_dir, "group_members"))


def _read_records_and_memberships(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the secured records without the sensitive column, and the group memberships."""
    records_df = read_named(spark, data_dir, "secured_records").drop(SENSITIVE_COLUMN)
    return records_df, read_named(spark, data_dir, "group_members")
