"""Row-level security policies and column masking as catalog objects for SQL users.

All objects are persistent and reference each other by schema-qualified name. Later sessions on the same
catalog can use them without any setup, and temporary views or functions cannot shadow them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from epiloom.functions.cells import quote_name
from epiloom.operators.policies import (
    POLICY_NAMES,
    MembershipPredicate,
    can_see_unmasked_sql,
    policy_sql,
)
from epiloom.sources.catalog import ensure_schema, quote_literal
from epiloom.sources.files import Folder


class PolicySchema:
    """A catalog schema whose policies and masked views all use the schema's own group membership data.

    Only direct memberships count. They are read at query time, so changing them requires no redefinition.
    Schemas are isolated, so use one per set of memberships. ``location`` is the schema's persistent storage path.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = Folder(spark, str(location)).uri

    def qualified(self, name: str) -> str:
        """Return the schema-qualified name of an object."""
        return f"{quote_name(self.name)}.{quote_name(name)}"

    def install(self, members: DataFrame | str | None = None) -> PolicySchema:
        """Create ``policy_a(principal, indicator)``, ``policy_b`` and ``mask_value(principal, value)``.

        Reinstalling replaces the definitions. Existing memberships are kept if ``members`` is omitted.
        """
        ensure_schema(self.spark, self.name, self.location)
        if members is not None:
            self.set_members(members)
        functions = {
            f"policy_{policy}": (
                "indicator STRING",
                "BOOLEAN",
                policy_sql(policy, self._tester("reader")),
            )
            for policy in POLICY_NAMES
        }
        functions["mask_value"] = (
            "value INT",
            "INT",
            f"IF({can_see_unmasked_sql(self._tester('reader'))}, value, NULL)",
        )
        for name, (parameter, return_type, body) in functions.items():
            signature = f"{self.qualified(name)}(reader STRING, {parameter}) RETURNS {return_type}"
            self.spark.sql(f"CREATE OR REPLACE FUNCTION {signature} RETURN {body}")
        return self

    def members(self) -> DataFrame:
        return self.spark.table(self.qualified("members"))

    def set_members(self, members: DataFrame | str) -> None:
        """Set the memberships from a DataFrame or named catalog table with ``principal`` and ``group_name`` columns.

        A DataFrame is written to a new folder and takes effect in all open sessions on their next query.
        A named table is read live, but a session that has already read it only sees writes from
        other sessions after ``REFRESH TABLE``, because Spark caches table file listings.
        """
        if isinstance(members, DataFrame):
            folder = f"{self.location}/members/{uuid.uuid4().hex}"
            members.select("principal", "group_name").write.parquet(folder)
            members = f"parquet.{quote_name(folder)}"
        self._define_view("members", f"SELECT principal, group_name FROM {members}")

    def offer(
        self,
        view_name: str,
        table: str,
        policy: str | None = None,
        masked: Sequence[str] = ("value",),
        principal: str | None = None,
    ) -> str:
        """Create or replace a view of a catalog table that enforces the session user's permissions.

        Returns the view's qualified name. Filters and aggregates on the view only see the ``masked``
        columns after masking. If ``policy`` is given, rows are filtered too. Both rules are inlined
        in the view definition, so replacing the schema's functions cannot bypass them.

        If ``principal`` is given, the view applies that principal's permissions regardless of who queries it.
        This is useful for testing policies, and for readers who share a login but have different view permissions.
        """
        column_names = self.spark.table(table).columns
        if missing_cols := [name for name in masked if name not in column_names]:
            raise ValueError(
                f"The table {table} lacks these columns: {', '.join(missing_cols)}"
            )
        is_member = self._tester(
            "current_user()" if principal is None else quote_literal(principal)
        )
        select_exprs = {name: quote_name(name) for name in column_names}
        select_exprs |= {
            name: f"IF({can_see_unmasked_sql(is_member)}, {select_exprs[name]}, NULL) AS {select_exprs[name]}"
            for name in masked
        }
        condition = "TRUE" if policy is None else policy_sql(policy, is_member)
        return self._define_view(
            view_name,
            f"SELECT {', '.join(select_exprs.values())} FROM {table} WHERE {condition}",
        )

    def _tester(self, principal_expr: str) -> MembershipPredicate:
        from_clause = f"{self.qualified('members')} WHERE principal = {principal_expr}"
        return (
            lambda group: f"(SELECT count(*) > 0 FROM {from_clause} AND group_name = '{group}')"
        )

    def _define_view(self, name: str, query: str) -> str:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.qualified(name)
