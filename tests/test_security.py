"""Tests for SQL access policies, encryption and key rotation. All keys and plaintexts are dummy values."""

from __future__ import annotations

import base64

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, when

from epiloom.errors import LoadError
from epiloom.jobs import secrecy
from epiloom.jobs.sql_access import PolicySchema
from epiloom.operators import policies
from epiloom.operators.encryption import Keyring, decrypt, encrypt
from epiloom.operators.membership import resolve_nested_memberships
from epiloom.plans.security import TEST_PRINCIPALS, encrypt_column
from epiloom.schema import TABLE_SCHEMAS
from epiloom.sources.dataset import read_named
from epiloom.sources.inline import create_inline_df
from epiloom.sources.table import Table
from tests.comparing import get_physical_plan, rows

KEYS = {
    "old": b"made-up-old-key!",
    "lab": b"made-up-lab-key!",
    "new": b"made-up-new-key!",
}
KEYRING = Keyring(KEYS)
PLAINTEXT_ROWS = [
    (1, "SP", "case 1: née 😀"),
    (2, "SP", ""),
    (3, "SP", None),
    (4, "RJ", "case 4"),
    (5, None, "case 5"),
]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, tmp_path)
    table.replace(
        create_inline_df(
            spark, PLAINTEXT_ROWS, "id int, region string, sensitive_data string"
        )
    )
    assert secrecy.encrypt_table(table, KEYRING, "old", col("region") == "SP") == 2
    assert secrecy.encrypt_table(table, KEYRING, "lab", col("region") == "RJ") == 1
    return table


def texts(table: Table, keyring: Keyring) -> list[tuple]:
    return rows(decrypt(table.read(), keyring), "id", "region", "sensitive_data")


def test_encryption_removes_plaintext_and_is_idempotent(table):
    before = rows(table.read())
    assert [row[2] for row in before] == [None, None, None, None, "case 5"]
    assert [row[3] for row in before] == ["old", "old", None, "lab", None]
    assert secrecy.encrypt_table(table, KEYRING, "new", col("region") == "SP") == 0
    assert (
        rows(table.read())
        == before
        == rows(encrypt(table.read(), KEYRING, when(col("id") < 5, "new")))
    )
    assert texts(table, KEYRING) == PLAINTEXT_ROWS


def test_principals_decrypt_only_with_keys_granted_to_their_groups(spark, table):
    members_df = create_inline_df(
        spark,
        [("ana", "lab_team"), ("ana", "lab_team"), ("bo", "other")],
        TABLE_SCHEMAS["group_members"],
    )
    grants_df = create_inline_df(
        spark,
        [("lab_team", "key", "lab"), ("other", "region", "old")],
        TABLE_SCHEMAS["group_grants"],
    )
    # Omit the ungranted key from the keyring so that any attempt to use it fails.
    visible_df = policies.read_with_granted_keys(
        table.read(), members_df, grants_df, KEYRING.without("old"), ["ana", "bo"]
    )
    assert "ciphertext" not in visible_df.columns and visible_df.count() == 10
    assert rows(visible_df.filter("withheld"), "principal", "id") == [
        ("ana", 1),
        ("ana", 2),
        ("bo", 1),
        ("bo", 2),
        ("bo", 4),
    ]
    assert rows(
        visible_df.na.drop(subset="sensitive_data"), "principal", "sensitive_data"
    ) == [
        ("ana", "case 4"),
        ("ana", "case 5"),
        ("bo", "case 5"),
    ]


def test_invalid_or_missing_key_raises(table):
    with pytest.raises(PySparkException, match="AES"):
        texts(table, Keyring({**KEYS, "old": KEYS["new"]}))
    with pytest.raises(PySparkException, match="No key was supplied for old"):
        texts(table, KEYRING.without("old"))
    with pytest.raises(ValueError, match="bytes long"):
        Keyring({"short": b"123"})


def test_key_rotation_recovers_from_failure_and_leaves_other_rows_unchanged(table):
    unaffected_rows = rows(
        table.read().filter("id > 2"), "id", "key_name", "ciphertext"
    )
    with pytest.raises(LoadError):
        secrecy.rotate_key(table, KEYRING.without("new"), "old", "new")
    assert texts(table, KEYRING) == PLAINTEXT_ROWS
    assert [
        secrecy.rotate_key(table, KEYRING.without("lab"), "old", "new")
        for _ in range(2)
    ] == [2, 0]
    assert texts(table, KEYRING.without("old")) == PLAINTEXT_ROWS
    assert (
        rows(table.read().filter("id > 2"), "id", "key_name", "ciphertext")
        == unaffected_rows
    )


def test_keys_do_not_leak_into_plans_or_files(table, tmp_path, capsys):
    decrypt(encrypt(table.read(), KEYRING, lit("new")), KEYRING).explain(True)
    output_bytes = (capsys.readouterr().out + repr(KEYRING)).encode()
    output_bytes += b"".join(
        path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    )
    for key in KEYS.values():
        encoded_keys = (
            key,
            key.hex().encode(),
            key.hex().upper().encode(),
            base64.b64encode(key),
        )
        assert not any(encoded_key in output_bytes for encoded_key in encoded_keys)


def test_full_table_encryption_round_trips(spark, awkward_dir):
    result_df = encrypt_column(spark, awkward_dir)
    records_df = read_named(spark, awkward_dir, "secured_records")
    assert rows(result_df, "id", "region", "recovered") == rows(
        records_df, "id", "region", "sensitive_data"
    )
    encrypted_rows = [
        row
        for row in result_df.collect()
        if row.region == "SP" and row.recovered is not None
    ]
    assert (
        len({bytes(row.ciphertext) for row in encrypted_rows})
        == len(encrypted_rows)
        == result_df.filter("key_name = 'key_old'").count()
    )
    assert all(row.clear_text is None for row in encrypted_rows)


@pytest.mark.parametrize("principal", [*TEST_PRINCIPALS, "stranger"])
def test_sql_functions_match_dataframe_policies(
    spark, awkward_dir, tmp_path, principal
):
    records_df, members_df = (
        read_named(spark, awkward_dir, name)
        for name in ("secured_records", "group_members")
    )
    # Install twice to verify that the second definition replaces the first.
    schema = (
        PolicySchema(spark, "agreeing", tmp_path)
        .install(members_df.limit(0))
        .install(members_df)
    )
    function_names = map(schema.qualified, ("policy_a", "policy_b"))
    for name, policy in zip(function_names, (policies.policy_a(), policies.policy_b())):
        sql_df = spark.sql(
            f"SELECT * FROM {{t}} WHERE {name}(:who, indicator)",
            {"who": principal},
            t=records_df,
        )
        assert rows(sql_df) == rows(
            policies.read_as_principals(
                records_df, members_df, [principal], policy
            ).drop("principal")
        )


def test_single_principal_policy_is_pushed_down_to_scan(spark, small_dir):
    records_df, members_df = (
        read_named(spark, small_dir, name)
        for name in ("secured_records", "group_members")
    )
    plan = get_physical_plan(
        policies.read_as_principals(
            records_df, members_df, ["only_a"], policies.policy_a()
        )
    )
    assert "EqualTo(indicator,population_female)" in plan and "Exchange" not in plan


def test_policies_support_nested_groups(spark):
    members_df = create_inline_df(
        spark, [("ana", "team"), ("team", "gestor_b")], TABLE_SCHEMAS["group_members"]
    )
    records_df = create_inline_df(spark, [("other", 5)], "indicator string, value int")

    def get_visible_rows(memberships_df):
        return rows(
            policies.read_as_principals(
                records_df, memberships_df, ["ana"], policies.policy_b(), ["value"]
            )
        )

    assert get_visible_rows(members_df) == [] and get_visible_rows(
        resolve_nested_memberships(members_df)
    ) == [("ana", "other", None)]


def test_sql_view_applies_row_filter_and_column_mask(spark, tmp_path):
    members = [
        ("ana", "gestor_b"),
        ("bo", "gestor_b"),
        ("bo", "gestor_a"),
        (spark.sql("SELECT current_user()").first()[0], "gestor_b"),
    ]
    members = create_inline_df(spark, members, TABLE_SCHEMAS["group_members"])
    create_inline_df(
        spark, [("other", 5), ("population_male", 7)], "indicator string, value int"
    ).write.saveAsTable("plain")
    schema = PolicySchema(spark, "filtering", tmp_path).install(members)
    rows_by_principal = {
        principal: rows(
            spark.sql(
                f"SELECT * FROM {schema.offer('guarded', 'plain', 'b', principal=principal)}"
            )
        )
        for principal in ("ana", "bo", "stranger", None)
    }
    masked_rows = [("other", None), ("population_male", None)]
    assert rows_by_principal == {
        "ana": masked_rows,
        None: masked_rows,
        "bo": [("other", 5), ("population_male", 7)],
        "stranger": [("population_male", 7)],
    }


def read_stored_values(directory: Path, column: str) -> set:
    """Return the column's distinct values from every data file under the directory, across all table versions."""
    tables = [pq.read_table(file) for file in directory.rglob("part-*.parquet")]
    return {
        value
        for table in tables
        if column in table.column_names
        for value in table[column].to_pylist()
    }


def test_new_table_files_contain_no_sensitive_plaintext_or_retired_key(spark, tmp_path):
    # The sensitive_data values are dummy data.
    create_inline_df(
        spark,
        [("SP", "private"), ("RJ", "public")],
        "region string, sensitive_data string",
    ).write.parquet(f"{tmp_path}/source")
    source_table = Table(spark, tmp_path / "clear").adopt(f"{tmp_path}/source")
    encrypted_table = Table(spark, tmp_path / "sealed")
    rotated_table = Table(spark, tmp_path / "rotated")
    secrecy.encrypt_table(
        source_table, KEYRING, "old", col("region") == "SP", into=encrypted_table
    )
    secrecy.rotate_key(encrypted_table, KEYRING, "old", "new", into=rotated_table)
    assert (
        read_stored_values(tmp_path / "sealed", "sensitive_data")
        == read_stored_values(tmp_path / "rotated", "sensitive_data")
        == {None, "public"}
    )
    assert (
        read_stored_values(tmp_path / "rotated", "key_name") == {None, "new"}
        and secrecy.find_exposed_folders(rotated_table) == []
    )
    with pytest.raises(LoadError, match="already"):
        secrecy.rotate_key(encrypted_table, KEYRING, "old", "new", into=rotated_table)

    secrecy.encrypt_table(source_table, KEYRING, "old", col("region") == "SP")
    old_key_locations = source_table.locations()
    secrecy.rotate_key(source_table, KEYRING, "old", "new")
    assert secrecy.find_exposed_folders(source_table) == [
        *old_key_locations,
        f"file:{tmp_path}/source",
    ]
