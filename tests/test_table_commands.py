"""The commands that change a table, guard it, or keep a live one."""

from __future__ import annotations

import shlex

import pytest

from epiloom import cli
from epiloom.errors import SourceError
from epiloom.operators.encryption import Keyring, decrypt
from epiloom.plans import live_sql
from epiloom.sources.dataset import read_named
from epiloom.sources.table import read_table
from epiloom.streaming.live_table import read_live_table
from tests.building import make_change, make_fact, feed, stored
from tests.comparing import assert_same_rows, connect_duckdb, rows

STREAMING_QUERIES = {
    "facts": live_sql.STREAM_UPSERT_FACTS,
    "totals": live_sql.STREAM_COUNTRY_TOTALS,
}


@pytest.fixture
def run(spark):
    return lambda line: cli.main(shlex.split(line), spark)


def test_updating_deleting_and_merging_adopted_files(spark, run, tmp_path, capsys):
    facts = stored(
        spark,
        [
            make_fact("a", value=-1.0),
            make_fact("b", value=2.0),
            make_fact("c", value=3.0),
        ],
    )
    facts.write.parquet(str(tmp_path / "plain"))
    feed(spark, [make_change(1, "upsert", "d", 4.0, made=1, received=1)]).write.parquet(
        str(tmp_path / "changes")
    )
    table = f"--table {tmp_path}/facts"

    assert run(f"adopt {table} --parquet {tmp_path}/plain") == 0
    assert (
        run(
            f"update {table} --where 'value < 0' --set value NULL --set user_id \"'fixer'\""
        )
        == 0
    )
    assert run(f"delete {table} --where \"location_key = 'b'\"") == 0
    assert run(f"merge {table} --changes {tmp_path}/changes") == 0
    after = rows(
        read_table(spark, f"{tmp_path}/facts"), "location_key", "value", "user_id"
    )
    assert after == [("a", None, "fixer"), ("c", 3.0, "admin"), ("d", 4.0, "admin")]

    capsys.readouterr()
    assert (
        run(f"unused {table}") == 0 and len(capsys.readouterr().out.splitlines()) == 2
    )
    assert (
        run(f"delete {table} --where 'nothing > 0'") == 1
        and "nothing" in capsys.readouterr().err
    )
    assert (
        run(f"update {table} --where TRUE --set nothing 1") == 1
        and "nothing" in capsys.readouterr().err
    )
    assert run(f"adopt {table} --parquet {tmp_path}/plain") == 1


def test_loading_drops_and_following_corrections(spark, run, awkward_dir, tmp_path):
    table = tmp_path / "facts"
    drops = tmp_path / "drops"
    assert (
        run(f"adopt --table {table} --parquet {awkward_dir}/stored_facts.parquet") == 0
    )
    assert (
        run(
            f"follow-corrections --data {awkward_dir} --table {table} --output {tmp_path}/report"
        )
        == 0
    )
    expected = (
        connect_duckdb(awkward_dir)
        .sql(live_sql.STREAM_CORRECTED_REPORTS)
        .to_arrow_table()
    )
    assert_same_rows(read_table(spark, f"{tmp_path}/report").toArrow(), expected)

    drops.mkdir()
    (drops / "one.csv").write_text(
        "location_key,date,latitude,longitude,beds\nXZ,2021-3-2,1,2,30\n"
    )
    assert run(f"load-drops --folder {drops} --table {table} --user admin") == 0
    beds = read_table(spark, str(table)).filter("indicator = 'beds'")
    assert rows(beds, "location_key", "date", "value") == [("xz", "2021-03-02", 30.0)]


def test_encrypting_and_rotating_with_keys_from_a_folder(
    spark, run, awkward_dir, tmp_path, capsys
):
    # Made-up keys.
    (tmp_path / "first.key").write_text("01" * 32 + "\n")
    (tmp_path / "second.key").write_text("02" * 16)
    table = f"--table {tmp_path}/records"

    assert run(f"adopt {table} --parquet {awkward_dir}/secured_records.parquet") == 0
    assert (
        run(f"encrypt {table} --keys {tmp_path} --key first --where \"region = 'SP'\"")
        == 0
    )
    assert run(f"rotate-key {table} --keys {tmp_path} --old-key first --key third") == 1
    assert "No key was supplied for third" in capsys.readouterr().err
    assert (
        run(f"rotate-key {table} --keys {tmp_path} --old-key first --key second") == 0
    )

    rotated = read_table(spark, f"{tmp_path}/records")
    original = read_named(spark, awkward_dir, "secured_records")
    assert rows(rotated.select("key_name").distinct()) == [(None,), ("second",)]
    opened = decrypt(rotated, Keyring.from_folder(str(tmp_path)).without("first"))
    assert rows(opened, *original.columns) == rows(original)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_a_watched_table_can_be_read_by_its_path(
    spark, run, awkward_dir, tmp_path, name
):
    with pytest.raises(SourceError):
        read_live_table(spark, str(tmp_path))
    for _ in range(2):
        assert (
            run(f"--show 0 watch {name} --data {awkward_dir} --output {tmp_path}") == 0
        )
    expected = connect_duckdb(awkward_dir).sql(STREAMING_QUERIES[name]).to_arrow_table()
    assert_same_rows(
        read_live_table(spark, str(tmp_path)).select(*expected.column_names).toArrow(),
        expected,
    )
