"""Test access control and audit logging for secured records. All users, texts and keys are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from epiloom import cli
from epiloom.errors import LoadError
from epiloom.jobs.guarded_reads import process_access_requests
from epiloom.operators.encryption import Keyring, encrypt
from epiloom.schema import TABLE_SCHEMAS
from epiloom.sources.inline import create_inline_df
from epiloom.sources.table import Table
from tests.building import LOAD_TIME
from tests.comparing import rows

KEY = b"made-up-key-text"
RECORDS = [
    (1, "SP", "x", 10, "sealed"),
    (2, "RJ", "x", 20, "open"),
    (2, None, "x", 21, "lost"),
    (3, "SP", "x", 30, ""),
]
MEMBERS = [
    ("ana", "team"),
    ("team", "gestor_a"),
    ("gestor_a", "team"),
    ("bo", "gestor_b"),
    ("bo", "gestor_b"),
]
GRANTS = [("gestor_a", "region", "SP"), ("gestor_a", "key", "k")]
GRANTS += [("gestor_b", "region", region) for region in ("SP", "RJ", "RJ")]
# Each case is a request followed by its expected (decision, value, sensitive_data) rows.
CASES = [
    (("ana", "decrypt", 1), ("granted", 10, "sealed")),
    (("ana", "read", 1), ("granted", 10, None)),
    (("ana", "decrypt", 3), ("granted", 30, "")),
    (("bo", "decrypt", 1), ("no_key", None, None)),
    (("bo", "read", 1), ("granted", None, None)),
    (("bo", "decrypt", 2), ("granted", None, "open"), ("no_region", None, None)),
    (("gestor_a", "read", 1), ("no_region", None, None)),
    ((None, "decrypt", 1), ("no_region", None, None)),
    (("ana", "read", 9), ("not_found", None, None)),
    (("ana", "read", None), ("not_found", None, None)),
    (("ana", "update", 1),),
]
EXPECTED_RESULTS = [
    (event_id, *result)
    for event_id, (_, *results) in enumerate(CASES)
    for result in results
]


@pytest.fixture
def given(spark, tmp_path) -> dict:
    table = Table(spark, tmp_path / "records")
    keyring = Keyring({"k": KEY})
    records = create_inline_df(spark, RECORDS, TABLE_SCHEMAS["secured_records"])
    table.replace(encrypt(records, keyring, when(col("region") == "SP", "k")))
    events = [
        (event_id, LOAD_TIME, LOAD_TIME, *request, None, "denied")
        for event_id, (request, *_) in enumerate(CASES)
    ]
    return {
        "requests": create_inline_df(spark, events * 2, TABLE_SCHEMAS["access_log"]),
        "table": table,
        "members": create_inline_df(spark, MEMBERS, TABLE_SCHEMAS["group_members"]),
        "grants": create_inline_df(spark, GRANTS, TABLE_SCHEMAS["group_grants"]),
        "keyring": keyring,
        "log": Table(spark, tmp_path / "log"),
    }


def test_requests_are_authorized_by_group_grants(given, no_broadcasts):
    assert (
        rows(
            process_access_requests(**given),
            "event_id",
            "decision",
            "value",
            "sensitive_data",
        )
        == EXPECTED_RESULTS
    )


def test_audit_log_appends_only_new_decisions_and_omits_record_content(given):
    process_access_requests(**given)
    initial_log = given["log"].read()
    assert initial_log.columns == [
        "event_id",
        "event_time",
        "principal",
        "action",
        "secured_id",
        "decisions",
        "answered_at",
    ]
    assert initial_log.count() == 10 and rows(
        initial_log.filter("event_id = 5"), "decisions"
    ) == [(["granted", "no_region"],)]
    process_access_requests(**given)
    assert given["log"].version().number == 1
    process_access_requests(
        **{**given, "grants": given["grants"].filter("grant_type = 'region'")}
    )
    assert rows(
        given["log"].read().exceptAll(initial_log), "event_id", "decisions"
    ) == [(0, ["no_key"]), (2, ["no_key"])]


def test_requests_fail_if_audit_log_is_not_writable(given, tmp_path):
    (tmp_path / "log").write_text("a file where the folder should be")
    with pytest.raises(LoadError):
        process_access_requests(**given)


def test_cli_processes_requests_and_writes_audit_log(spark, given, tmp_path, capsys):
    (tmp_path / "k.key").write_text(KEY.hex())
    for name, file_stem in (
        ("requests", "requests"),
        ("members", "group_members"),
        ("grants", "group_grants"),
    ):
        given[name].write.parquet(f"{tmp_path}/{file_stem}.parquet")
    table_args = [
        "--requests",
        f"{tmp_path}/requests.parquet",
        "--table",
        given["table"].path,
    ]
    path_args = [
        "--data",
        str(tmp_path),
        "--keys",
        str(tmp_path),
        "--audit-log",
        given["log"].path,
    ]
    assert cli.main(["answer", *table_args, *path_args], spark) == 0
    output = capsys.readouterr().out
    assert (
        "sealed" in output
        and "lost" not in output
        and given["log"].read().count() == 10
    )
