"""Tests that a long-running stream processes appended rows exactly once, from plain files or a versioned table."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from epiloom import cli
from epiloom.errors import SourceError
from epiloom.sources.dataset import read_named, table_path
from epiloom.sources.table import Table
from epiloom.streaming.following import follow_named
from epiloom.streaming.live_table import append_batch, read_live_table, start
from tests.comparing import rows

_TIMEOUT_SECONDS = 180


def wait_until(condition: Callable[[], bool], job: Future) -> None:
    deadline = time.monotonic() + _TIMEOUT_SECONDS
    while not condition():
        assert not job.done(), job.result()
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.fixture
def thirds(spark, awkward_dir) -> list:
    facts_df = read_named(spark, awkward_dir, "stored_facts")
    return [facts_df.filter(f"pmod(record_id, 3) = {bucket}") for bucket in range(3)]


@pytest.fixture
def copy(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "copy")


@contextmanager
def copying(spark, data_dir: str, copy: Table) -> Iterator[Future]:
    """Stream ``stored_facts`` into ``copy`` on a background thread until the context exits."""

    def start_query(facts_df, interval):
        writer = facts_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: append_batch(copy, batch_df, batch_id)
        )
        return start(spark, writer, f"{copy.path}/_checkpoint", interval)

    stop_event = Event()
    with ThreadPoolExecutor(1) as pool:
        try:
            yield pool.submit(
                follow_named,
                spark,
                data_dir,
                "stored_facts",
                start_query,
                copy.path,
                "1 second",
                stop_event,
            )
        finally:
            stop_event.set()


def wait_for_rows(copy: Table, expected_dfs: list, job: Future) -> None:
    expected = sorted(row for df in expected_dfs for row in rows(df, "record_id"))
    wait_until(lambda: copy.exists() and copy.read().count() >= len(expected), job)
    assert expected and rows(copy.read(), "record_id") == expected


def test_stream_ingests_appends_and_ignores_uncommitted_rows(
    spark, tmp_path, thirds, copy
):
    table = Table(spark, table_path(str(tmp_path), "stored_facts"))
    table.stage(thirds[2])
    with copying(spark, str(tmp_path), copy) as job:
        for n_appended in (1, 2):
            table.append(thirds[n_appended - 1])
            wait_for_rows(copy, thirds[:n_appended], job)
    assert job.result() is None and not spark.streams.active

    table.append(thirds[2])
    with copying(spark, str(tmp_path), copy) as job:
        wait_for_rows(copy, thirds, job)
        table.replace(thirds[0])
        with pytest.raises(SourceError, match="rewritten"):
            job.result(_TIMEOUT_SECONDS)


def test_stream_ingests_new_parquet_files(spark, tmp_path, thirds, copy):
    path = table_path(str(tmp_path), "stored_facts")
    thirds[0].write.parquet(path)
    with copying(spark, str(tmp_path), copy) as job:
        wait_for_rows(copy, thirds[:1], job)
        thirds[1].write.parquet(path, mode="append")
        wait_for_rows(copy, thirds[:2], job)
    assert job.result() is None and not spark.streams.active


def test_watch_command_preserves_state_across_appends(
    spark, awkward_dir, tmp_path, settings, capsys
):
    settings({"spark.sql.shuffle.partitions": 2})
    log_df = read_named(spark, awkward_dir, "run_log")
    table = Table(spark, table_path(str(tmp_path), "run_log"))
    live_table = Table(spark, tmp_path / "live")
    full_load_path = str(tmp_path / "whole")
    table.append(log_df.filter("pmod(event_id, 2) = 0"))
    command = [
        "watch",
        "runs",
        "--data",
        str(tmp_path),
        "--output",
        live_table.path,
        "--every",
        "1 second",
    ]
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(cli.main, command, spark)
        try:
            wait_until(live_table.exists, job)
            table.append(log_df.filter("pmod(event_id, 2) = 1"))
            wait_until(lambda: live_table.version().number > 1, job)
        finally:
            table.replace(log_df)
    assert job.result() == 1 and "rewritten" in capsys.readouterr().err
    assert (
        cli.main(
            ["watch", "runs", "--data", awkward_dir, "--output", full_load_path], spark
        )
        == 0
    )
    assert rows(read_live_table(spark, live_table.path)) == rows(
        read_live_table(spark, full_load_path)
    )
