"""Row-level security policies and column masking for the secured table.

A policy is a predicate over a row and the principal's membership flags. It filters query
results but does not prevent direct access to the underlying files, so combine it with
storage-level permissions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from epiloom.operators.encryption import Keyring, decrypt
from epiloom.operators.membership import resolve_entitlements, membership_flags
from epiloom.operators.scaling import checkpoint_lookup
from epiloom.schema import FEMALE_POPULATION, GROUP_A, GROUP_B, MALE_POPULATION

IN_A, IN_B = f"in_{GROUP_A}", f"in_{GROUP_B}"
# Maps a group name to a SQL predicate that tests whether the principal is a member.
MembershipPredicate = Callable[[str], str]

# Maps each policy name to the group it checks and the SQL row filter for that group's members.
# Non-members see only the male population.
_POLICIES = {
    "a": (GROUP_A, f"indicator = '{FEMALE_POPULATION}'"),
    "b": (GROUP_B, "TRUE"),
}
POLICY_NAMES = tuple(_POLICIES)


def policy_a() -> Column:
    """Return a row filter limiting group A to the female population and others to the male."""
    return expr(policy_sql("a", _membership_column))


def policy_b() -> Column:
    """Return a row filter allowing group B all rows and others only the male population."""
    return expr(policy_sql("b", _membership_column))


def can_see_unmasked() -> Column:
    """Return a predicate that is false only for members of group B who are not also in group A."""
    return expr(can_see_unmasked_sql(_membership_column))


def policy_sql(name: str, is_member: MembershipPredicate) -> str:
    if name not in _POLICIES:
        raise ValueError(
            f"Unknown policy {name!r}; choose from {', '.join(_POLICIES)}."
        )
    group, member_filter = _POLICIES[name]
    return f"IF({is_member(group)}, {member_filter}, indicator = '{MALE_POPULATION}')"


def can_see_unmasked_sql(is_member: MembershipPredicate) -> str:
    return f"({is_member(GROUP_A)} OR NOT {is_member(GROUP_B)})"


def _membership_column(group: str) -> str:
    return f"in_{group}"


def read_as_principals(
    records: DataFrame,
    members: DataFrame,
    principals: Sequence[str],
    policy: Column | None = None,
    masked: Sequence[str] = (),
) -> DataFrame:
    """Return the rows visible to each principal under ``policy``, with a ``principal`` column.

    The ``masked`` columns are null for members of group B who are not also in group A.
    Memberships are collected first, one row per principal, so the records are neither
    joined nor shuffled. For a single principal the policy is pushed down to the scan.
    """
    membership_rows = membership_flags(
        members.filter(col("principal").isin(*principals))
    ).collect()
    flags_by_principal = {
        row.principal: (row[IN_A], row[IN_B]) for row in membership_rows
    }
    principal_literals = [
        [
            lit(value).alias(name)
            for name, value in zip(("principal", IN_A, IN_B), values)
        ]
        for values in (
            (p, *flags_by_principal.get(p, (False, False)))
            for p in dict.fromkeys(principals)
        )
    ]
    if len(principal_literals) == 1:
        visible_records = records.select(*principal_literals[0], "*")
    else:
        visible_records = records.select(
            inline(array(*(struct(*literals) for literals in principal_literals))), "*"
        )
    if policy is not None:
        visible_records = visible_records.filter(policy)
    return visible_records.withColumns(
        {name: when(can_see_unmasked(), col(name)) for name in masked}
    ).drop(IN_A, IN_B)


def read_granted_regions(
    records: DataFrame, members: DataFrame, grants: DataFrame, principals: Sequence[str]
) -> DataFrame:
    """Return the rows in regions granted to each principal's groups, with a ``principal`` column."""
    memberships = members.filter(col("principal").isin(*principals))
    region_grants = checkpoint_lookup(
        resolve_entitlements(memberships, grants, "region", "region")
    )
    return records.join(region_grants, "region").select("principal", *records.columns)


def read_with_granted_keys(
    records: DataFrame,
    members: DataFrame,
    grants: DataFrame,
    keyring: Keyring,
    principals: Sequence[str],
    policy: Column | None = None,
) -> DataFrame:
    """Apply ``read_as_principals`` to an encrypted table and decrypt with each principal's group keys.

    Text encrypted with any other key stays null, and its row is flagged as ``withheld``.
    """
    memberships = members.filter(col("principal").isin(*principals))
    key_grants = checkpoint_lookup(
        resolve_entitlements(memberships, grants, "key", "key_name").withColumn(
            "granted", lit(True)
        )
    )
    visible_records = read_as_principals(records, members, principals, policy).join(
        key_grants, ["principal", "key_name"], "left"
    )
    is_withheld = col("key_name").isNotNull() & col("granted").isNull()
    return decrypt(visible_records, keyring, where=col("granted")).select(
        "principal", *records.drop("ciphertext").columns, is_withheld.alias("withheld")
    )


def region_totals(visible_records: DataFrame) -> DataFrame:
    """Aggregate ``read_as_principals`` output to row count, value count and sum per principal and region."""
    return visible_records.groupBy("principal", "region").agg(
        count("*").alias("n_rows"),
        count("value").alias("n_values"),
        F.sum("value").alias("total"),
    )


def summarize_policy_visibility(
    records: DataFrame, members: DataFrame, policy_functions: Mapping[str, str]
) -> DataFrame:
    """Return the row count and total visible to each principal under each policy's SQL function.

    Principals with the same two membership flags see the same rows, so ``policy_functions``
    are evaluated for one representative of each of the four flag combinations, against the
    records pre-aggregated by indicator.
    """
    principals = membership_flags(members).select("principal", IN_A, IN_B)
    representatives = principals.groupBy(IN_A, IN_B).agg(
        F.min("principal").alias("reader")
    )
    indicator_totals = records.groupBy("indicator").agg(
        count("*").alias("n_rows"), F.sum("value").alias("total")
    )
    flag_values = array(lit(False), lit(True))
    totals_by_flags = indicator_totals.withColumn(
        IN_A, explode(flag_values)
    ).withColumn(IN_B, explode(flag_values))
    policy_predicates = {
        name: expr(f"{function}(reader, indicator)")
        for name, function in policy_functions.items()
    }
    visible_totals = (
        representatives.join(totals_by_flags, [IN_A, IN_B], "left")
        .withColumns(policy_predicates)
        .unpivot(
            [IN_A, IN_B, "n_rows", "total"],
            list(policy_predicates),
            "policy",
            "visible",
        )
        .groupBy(IN_A, IN_B, "policy")
        .agg(
            *(
                coalesce(F.sum(when(col("visible"), col(name))), lit(0)).alias(name)
                for name in ("n_rows", "total")
            )
        )
    )
    # Safe to broadcast: at most four flag combinations times two policies.
    return principals.join(broadcast(visible_totals), [IN_A, IN_B]).drop(IN_A, IN_B)
