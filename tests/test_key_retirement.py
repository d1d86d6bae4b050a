"""Test purging superseded data and retiring encryption keys. All sensitive values are synthetic."""

from __future__ import annotations

import re
import secrets
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from epiloom import cli
from epiloom.errors import KeyUseError
from epiloom.jobs import secrecy
from epiloom.operators.encryption import Keyring, decrypt
from epiloom.sources.files import Folder
from epiloom.sources.inline import create_inline_df
from epiloom.sources.table import Table
from tests.comparing import rows


@pytest.fixture
def keyring() -> Keyring:
    return Keyring.generate("old", "new")


@pytest.fixture
def table(spark, tmp_path, keyring) -> Table:
    table = Table(spark, tmp_path / "records")
    table.replace(
        create_inline_df(
            spark,
            [("SP", "hidden"), ("MG", "open")],
            "region string, sensitive_data string",
        )
    )
    secrecy.encrypt_table(table, keyring, "old", col("region") == "SP")
    return table


def read_stored_values(table: Table, column: str) -> list[str]:
    values = (
        row.get(column)
        for file in Path(table.path).rglob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    )
    return sorted(filter(None, values))


def test_key_is_retired_only_when_no_file_uses_it(table, keyring, monkeypatch):
    def interrupt_remove(folder, name):
        raise InterruptedError

    secrecy.rotate_key(table, keyring, "old", "new")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "remove", interrupt_remove)
        secrecy.purge(table, keyring)
    with pytest.raises(KeyUseError):
        secrecy.retire_key(table, keyring, "old")

    assert secrecy.purge(table, keyring, copies=["backup"]) == ["backup"]
    secrecy.retire_key(table, keyring, "old")
    assert read_stored_values(table, "sensitive_data") == [
        "open"
    ] and read_stored_values(table, "key_name") == ["new"]
    with pytest.raises(KeyUseError):
        secrecy.encrypt_table(table, Keyring.generate("old"), "old", lit(True))
    with pytest.raises(KeyUseError):
        secrecy.rotate_key(table, keyring, "new", "old")


def test_purge_aborts_if_current_rows_cannot_be_decrypted(table):
    with pytest.raises(PySparkException):
        secrecy.purge(table, Keyring.generate("old"))
    assert "hidden" in read_stored_values(table, "sensitive_data")


def test_purge_reports_and_keeps_folders_from_other_runs(spark, table, keyring):
    assert (
        secrecy.purge(Table(spark, table.path), keyring) == table.unused_folders() != []
    )
    assert "hidden" in read_stored_values(table, "sensitive_data")


def test_cli_rotates_and_retires_key_in_separate_commands(spark, tmp_path, capsys):
    table = Table(spark, tmp_path / "a+b c")
    keys = {name: secrets.token_hex(16) for name in ("old", "new")}
    table.replace(
        create_inline_df(
            spark,
            [("SP", "hidden"), ("MG", "open")],
            "region string, sensitive_data string",
        )
    )
    for name, key in keys.items():
        (tmp_path / f"{name}.key").write_text(key)

    def run_cli(*command: str) -> tuple[int, str]:
        exit_code = cli.main([*command, "--table", table.path], spark)
        return exit_code, "".join(capsys.readouterr())

    encrypt_args = (
        "encrypt",
        "--keys",
        str(tmp_path),
        "--key",
        "old",
        "--where",
        "region = 'SP'",
    )
    retire_args = ("retire-key", "--old-key", "old")
    assert run_cli(*encrypt_args)[0] == 0
    exit_code, output = run_cli(*retire_args)
    assert exit_code == 1 and f"{table.locations()[0]}: 1 current rows" in output

    assert (
        run_cli(
            "rotate-key", "--keys", str(tmp_path), "--old-key", "old", "--key", "new"
        )[0]
        == 0
    )
    exit_code, output = run_cli(*retire_args)
    assert exit_code == 1 and table.version().number == 3
    # Simulate the table owner deleting the superseded folder listed in the error message.
    (superseded_path,) = re.findall(r"file:(.*): 1 superseded rows", output)
    shutil.rmtree(tmp_path / Path(superseded_path).relative_to(tmp_path))

    assert run_cli(*retire_args)[0] == run_cli(*retire_args)[
        0
    ] == 0 and read_stored_values(table, "key_name") == ["new"]
    exit_code, output = run_cli(*encrypt_args)
    assert exit_code == 1 and "retired: old" in output and table.version().number == 4
    key_listing = [line.split("\t")[:2] for line in run_cli("keys")[1].splitlines()]
    assert key_listing == [
        ["current", "(clear)"],
        ["current", "new"],
        ["superseded", "(clear)"],
        ["retired", "old"],
    ]
    decrypted_df = decrypt(
        table.read(), Keyring.from_folder(str(tmp_path)).without("old")
    )
    assert rows(decrypted_df, "sensitive_data") == [("hidden",), ("open",)]
