"""The policies and the mask as catalog objects. The records and memberships are made up."""

from __future__ import annotations

import uuid

import pytest

from epiloom import cli
from epiloom.jobs.sql_access import PolicySchema
from epiloom.schema import TABLE_SCHEMAS
from epiloom.sources.inline import create_inline_df
from tests.comparing import get_physical_plan, rows

UNMASKED_ROWS = [
    ("other", 5, "ana"),
    ("population_female", 6, "bo"),
    ("population_male", 7, None),
]
MASKED_ROWS = [(indicator, None, other) for indicator, _, other in UNMASKED_ROWS]


@pytest.fixture(scope="module")
def table(spark) -> str:
    create_inline_df(
        spark, UNMASKED_ROWS, "indicator string, value int, principal string"
    ).write.saveAsTable("offered")
    return "default.offered"


@pytest.fixture
def install(spark, tmp_path, table):
    """Installs a new schema in which Ana and the session's user are in the given groups."""

    def installed(*groups: str) -> PolicySchema:
        schema = PolicySchema(
            spark, f"s{uuid.uuid4().hex}", tmp_path / "a folder"
        ).install(members(spark, *groups))
        schema.offer("records", table)
        return schema

    return installed


def members(spark, *groups: str):
    principals = ("ana", spark.sql("SELECT current_user()").first()[0])
    return create_inline_df(
        spark,
        [(one, group) for one in principals for group in groups] * 2,
        TABLE_SCHEMAS["group_members"],
    )


def test_a_later_session_gets_two_memberships_side_by_side(spark, install, table):
    in_a = install("gestor_a").name
    in_b = install("gestor_b").name
    later = spark.newSession()
    assert (
        rows(later.table(f"{in_a}.records")) == UNMASKED_ROWS
        and rows(later.table(f"{in_b}.records")) == MASKED_ROWS
    )
    assert tuple(
        later.sql(f"SELECT count_if(value > 0), sum(value) FROM {in_b}.records").first()
    ) == (0, None)
    calls = [
        f"{schema}.policy_{policy}('ana', indicator)"
        for schema in (in_a, in_b)
        for policy in "ab"
    ]
    assert rows(
        later.sql(
            f"SELECT value, {', '.join(calls)}, {in_b}.mask_value('ana', value) FROM {table}"
        )
    ) == [
        (5, False, False, False, True, None),
        (6, True, False, False, True, None),
        (7, False, True, True, True, None),
    ]


def test_nothing_that_is_defined_later_lifts_the_mask(spark, install, table):
    schema = install("gestor_b")
    later = spark.newSession()
    for_ana = schema.offer("for_ana", table, principal="ana")
    install("gestor_a")
    members(later, "gestor_a").createOrReplaceTempView("members")
    for name in ("TEMPORARY FUNCTION mask_value", f"FUNCTION {schema.name}.mask_value"):
        later.sql(
            f"CREATE OR REPLACE {name}(reader STRING, value INT) RETURNS INT RETURN value"
        )
    assert (
        rows(later.table(f"{schema.name}.records"))
        == rows(later.table(for_ana))
        == MASKED_ROWS
    )


def test_open_sessions_follow_a_change_of_membership(spark, install):
    schema = install("gestor_a", "gestor_b")
    other = spark.newSession()
    query = f"SELECT * FROM {schema.name}.records WHERE {schema.name}.policy_a(current_user(), indicator)"
    assert rows(other.sql(query)) == UNMASKED_ROWS[1:2]
    schema.set_members(schema.members().filter("group_name = 'gestor_b'"))
    assert rows(other.sql(query)) == MASKED_ROWS[2:]
    schema.install()
    assert rows(other.sql(query)) == MASKED_ROWS[2:]


def test_a_schema_can_follow_a_catalog_table(spark, install):
    members(spark, "gestor_b").write.saveAsTable("followed")
    schema = install()
    schema.set_members("default.followed")
    assert rows(spark.table(f"{schema.name}.records")) == MASKED_ROWS
    members(spark, "gestor_a").write.insertInto("followed")
    assert rows(spark.table(f"{schema.name}.records")) == UNMASKED_ROWS


def test_the_records_are_neither_joined_nor_shuffled(
    spark, install, table, no_broadcasts
):
    plan = get_physical_plan(
        spark.table(install("gestor_b").offer("filtered", table, "b"))
    ).partition("Subqueries")[0]
    assert "Join" not in plan and "Exchange" not in plan


def test_a_misspelt_column_or_policy_is_refused(install, table):
    schema = install()
    for mistake in ({"masked": ["valeu"]}, {"policy": "c"}):
        with pytest.raises(ValueError):
            schema.offer("records", table, **mistake)


def test_the_command_installs_a_schema(spark, tmp_path, table):
    members(spark, "gestor_b").write.parquet(f"{tmp_path}/members")
    places = [
        "--schema",
        "by_command",
        "--location",
        f"{tmp_path}/schema",
        "--members",
        f"{tmp_path}/members",
    ]
    assert (
        cli.main(
            ["install-policies", *places, "--offer", "records", table, "--policy", "a"],
            spark,
        )
        == 0
    )
    assert rows(spark.newSession().table("by_command.records")) == MASKED_ROWS[2:]
