"""Test loading a snapshot file that is split across many tasks. The snapshot is synthetic."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from epiloom import cli
from epiloom.jobs import etl
from epiloom.jobs.run_log import read_run_log
from epiloom.schema import FACT_COLUMNS
from epiloom.sources.table import read_table
from tests.comparing import rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.fixture
def snapshot(tmp_path) -> str:
    """Write a CSV of 600 rows for 500 locations, with two-line remarks and `cases` missing in every third row."""
    lines = [
        f'XA_{n % 500},2021-03-01,1,2,{n % 500 if n % 3 else ""},"first\r\nsecond"'
        for n in range(600)
    ]
    path = tmp_path / "snapshot.csv"
    path.write_bytes(
        "\n".join(
            ["", "location_key,date,latitude,longitude,cases,remarks", *lines]
        ).encode()
    )
    return str(path)


def test_large_file_is_scanned_twice_without_shuffling_raw_lines(
    spark, snapshot, tmp_path, executed_plans
):
    table_path = str(tmp_path / "facts")
    etl.run_process(
        spark,
        "load",
        "admin",
        "API",
        snapshot_path=snapshot,
        table_path=table_path,
        split_bytes=4000,
    )
    plan_operators = map(
        re.compile(
            r"(?m)^\(\d+\) (Scan text|MapInArrow|HashAggregate|Exchange)"
        ).findall,
        executed_plans,
    )
    assert [operators for operators in plan_operators if "Scan text" in operators] == [
        ["Scan text", "MapInArrow"],
        ["Scan text", "MapInArrow", "HashAggregate", "Exchange", "HashAggregate"],
    ]


def test_cli_loads_same_facts_regardless_of_split_size(spark, snapshot, tmp_path):
    def load_facts(table_name: str, *options: str) -> list[tuple]:
        table_path = str(tmp_path / table_name)
        command = [
            "load",
            "--snapshot",
            snapshot,
            "--table",
            table_path,
            "--user",
            "admin",
            "--source",
            "API",
        ]
        assert cli.main(["--show", "0", *command, *options], spark) == 0
        return rows(read_table(spark, table_path), *FACT_COLUMNS)

    facts = load_facts("whole")
    assert len(facts) == 1067 and facts == load_facts("split", "--split-bytes", "3001")


def test_logged_counts_are_exact_when_tasks_are_retried(
    spark, snapshot, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_after_executor_loss(df):
        # Run the plan once to produce shuffle files; losing them forces Spark to rerun their tasks.
        df.collect()
        simulate_executor_loss(spark)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_after_executor_loss)
    paths = {
        "snapshot_path": snapshot,
        "table_path": str(tmp_path / "facts"),
        "log_path": str(tmp_path / "log"),
    }
    etl.run_process(spark, "etl", "admin", "API", split_bytes=8000, **paths)
    assert rows(
        read_run_log(spark, paths["log_path"]), "stage", "n_rows", "message"
    ) == [
        ("extract", 600, "200 of 600 rows have missing cells."),
        ("load", 1067, None),
        ("transform", 1067, None),
    ]


def test_load_writes_audit_timestamps_as_int64_in_any_session(
    spark, snapshot, tmp_path
):
    result = etl.run_process(
        spark,
        "load",
        "admin",
        "API",
        snapshot_path=snapshot,
        table_path=str(tmp_path / "facts"),
    )
    row_group = pq.read_metadata(
        max(tmp_path.glob("facts/data/*/*.parquet"), key=lambda f: f.stat().st_size)
    ).row_group(0)
    columns = {
        column.path_in_schema: column
        for column in map(row_group.column, range(row_group.num_columns))
    }
    assert {
        columns[name].physical_type
        for name in ("created_at", "updated_at", "commit_dt")
    } == {"INT64"}
    assert (
        result.tables["stored"].sparkSession is spark
        and result.tables["stored"].count() == 1067
    )
