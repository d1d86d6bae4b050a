"""Jobs that change a stored table: what they report, repeats, and stops midway."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from epiloom.errors import BackupError, SourceError
from epiloom.jobs import backup, corrections, etl, maintenance
from epiloom.jobs.drops import load_drops
from epiloom.jobs.run_log import Run
from epiloom.schema import TABLE_SCHEMAS
from epiloom.sources.inline import create_inline_df
from epiloom.sources.table import Table
from tests.building import LOAD_TIME, make_change, make_fact, feed, stored
from tests.comparing import rows

CHANGES = [
    make_change(1, "upsert", "a", 10.0, made=20, received=20),
    make_change(2, "delete", "b", None, made=21, received=21),
    make_change(3, "upsert", "new", 30.0, made=22, received=22),
    make_change(4, "upsert", "a", 11.0, made=5, received=40),
    make_change(5, "upsert", "b", 21.0, made=6, received=41),
    make_change(6, "upsert", "newer", 40.0, made=70, received=70),
    *[make_change(7, "upsert", None, 0.0, made=70, received=70)] * 2,
]
EXPECTED_AFTER_CHANGES = [(None, 4.0), ("a", 10.0), ("new", 30.0), ("newer", 40.0)]


class SimulatedJobKill(Exception):
    """Stands for the job being killed."""


def stop(month: str) -> None:
    raise SimulatedJobKill(month)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, tmp_path / "facts")
    values = [("a", 1.0), ("a", -2.0), ("b", None), (None, 4.0)]
    table.replace(stored(spark, [make_fact(key, value=value) for key, value in values]))
    return table


def state(table: Table) -> list[tuple]:
    """Keys and values, after checking that the audit columns are sound."""
    audit = rows(
        table.read(), "record_id", "created_at", "updated_at", "commit_dt", "user_id"
    )
    assert len({row[0] for row in audit}) == len(audit) and all(
        None not in row for row in audit
    )
    return rows(table.read(), "location_key", "value")


def test_update_and_delete_count_their_rows_and_can_be_repeated(table):
    negative = col("value") < 0
    swap = {"value": col("latitude"), "latitude": col("value")}
    assert [maintenance.update_where(table, negative, swap) for _ in range(2)] == [1, 0]
    assert rows(table.read().filter("record_id = 2"), "latitude", "value") == [
        (-2.0, 1.0)
    ]
    assert [maintenance.delete_where(table, col("value") < 2) for _ in range(2)] == [
        2,
        0,
    ]
    assert state(table) == [(None, 4.0), ("b", None)] and table.version().number == 3


def test_merge_counts_its_rows_and_can_be_repeated(spark, table):
    merged = [(None, 4.0), ("a", 10.0), ("b", 21.0), ("new", 30.0), ("newer", 40.0)]
    assert corrections.merge_upserts(
        table, feed(spark, CHANGES)
    ) == corrections.MergeCounts(2, 2, 1)
    assert state(table) == merged
    ids = rows(table.read(), "location_key", "record_id", "created_at")
    assert corrections.merge_upserts(
        table, feed(spark, CHANGES)
    ) == corrections.MergeCounts(4, 0, 1)
    assert (
        state(table) == merged
        and rows(table.read(), "location_key", "record_id", "created_at") == ids
    )


def test_the_feed_resumes_with_the_first_unfinished_month(spark, table):
    with pytest.raises(SimulatedJobKill):
        corrections.apply_change_feed(table, feed(spark, CHANGES), after_load=stop)
    assert state(table) == [(None, 4.0), ("a", 10.0), ("new", 30.0)]
    assert corrections.apply_change_feed(table, feed(spark, CHANGES)) == [
        "2021-04",
        "2021-05",
    ]
    assert state(table) == EXPECTED_AFTER_CHANGES
    assert corrections.apply_change_feed(table, feed(spark, CHANGES)) == []


def test_late_changes_undo_nothing_even_if_given_alone(spark, table):
    for part in (CHANGES[:2], CHANGES[2:3], CHANGES[3:]):
        corrections.apply_change_feed(table, feed(spark, part))
    assert state(table) == EXPECTED_AFTER_CHANGES


def test_the_feed_is_applied_again_after_a_new_load(spark, table):
    original = table.read()
    corrections.apply_change_feed(table, feed(spark, CHANGES))
    etl.load(Run(spark, "admin", "API"), original, table.path)
    assert len(corrections.apply_change_feed(table, feed(spark, CHANGES))) == 3
    assert state(table) == EXPECTED_AFTER_CHANGES


def test_corrections_and_loads_leave_the_columns_as_they_were(spark, table):
    original = table.read()
    corrections.merge_upserts(table, feed(spark, CHANGES[:1]))
    assert table.read().columns == original.columns
    assert rows(
        corrections.read_with_merge_metadata(table), "location_key", "action"
    ) == [(None, "kept"), ("a", "updated"), ("b", "kept")]
    corrections.apply_change_feed(table, feed(spark, CHANGES))
    assert table.read().columns == original.columns
    assert rows(corrections.read_with_merge_metadata(table), "change_id") == [
        (None,),
        (1,),
        (3,),
        (6,),
    ]
    assert (
        etl.load(Run(spark, "admin", "API"), original, table.path).columns
        == original.columns
    )


def test_a_backup_outlives_changes_and_restores_the_feeds_progress(
    spark, table, tmp_path
):
    copy = Table(spark, tmp_path / "backup")
    original = rows(table.read())
    backup.create_backup(table, copy)
    corrections.apply_change_feed(table, feed(spark, CHANGES))
    backup.verify_backup(copy)
    backup.restore(copy, table)
    assert rows(table.read()) == original
    assert len(corrections.apply_change_feed(table, feed(spark, CHANGES))) == 3
    assert state(table) == EXPECTED_AFTER_CHANGES


def test_a_damaged_backup_is_never_restored(spark, table, tmp_path):
    copy = Table(spark, tmp_path / "backup")
    version = backup.create_backup(table, copy)
    table.read().limit(1).write.mode("append").parquet(
        f"{copy.path}/{version.folders[0]}"
    )
    for use in (
        lambda: backup.verify_backup(copy),
        lambda: backup.restore(copy, table),
    ):
        with pytest.raises(BackupError):
            use()
    assert table.version().number == 1


def test_only_backups_that_exist_are_restored(spark, table, tmp_path):
    with pytest.raises(BackupError, match="not a backup"):
        backup.restore(table, Table(spark, tmp_path / "other"))
    with pytest.raises(SourceError, match="no version 2"):
        table.version(2)


def test_fingerprints_see_content_but_not_order(spark):
    def of(*found):
        return backup.fingerprint(create_inline_df(spark, found, "a string, b string"))

    assert of(("x", None), ("y", "z")) == of(("y", "z"), ("x", None))
    assert (
        len(
            {
                of(("x", None)),
                of((None, "x")),
                of(("x", "")),
                of(("x", None), ("x", None)),
                of(),
            }
        )
        == 5
    )


def test_every_fact_lands_in_the_clean_table_or_the_quarantine(spark, table, tmp_path):
    clean = Table(spark, tmp_path / "clean")
    quarantine = Table(spark, tmp_path / "quarantine")
    counts = maintenance.split_clean(table.read(), clean, quarantine)
    assert {verdict: n for verdict, n in counts.items() if n} == {
        "clean": 1,
        "negative": 1,
        "no_value": 1,
        "no_key": 1,
    }
    assert rows(clean.read()) == rows(table.read().filter("record_id = 1"))
    assert rows(quarantine.read(), "record_id", "verdict") == [
        (2, "negative"),
        (3, "no_value"),
        (4, "no_key"),
    ]


def test_unreadable_lines_and_files_are_set_aside_with_reasons(spark, tmp_path):
    # Made-up drops, broken on purpose.
    header = "location_key,date,latitude,longitude,a"
    files = {
        "good": [header, "K,d", "", 'k,"d', "k,d,1,2,3,4"],
        "narrow": ["location_key,date", "k,d"],
        "twice": [header + ",a"],
        "torn": ['"' + header],
    }
    lines = [
        (name, n, line, LOAD_TIME)
        for name, found in files.items()
        for n, line in enumerate(found, start=1)
    ]
    lines += [("headless", 2, "k,d", LOAD_TIME), *lines]
    facts = Table(spark, tmp_path / "facts")
    rejects = Table(spark, tmp_path / "rejects")
    load_drops(
        create_inline_df(spark, lines, TABLE_SCHEMAS["feed_lines"]), facts, rejects
    )
    assert rows(facts.read()) == [("k", "d", None, None, "a", None)]
    assert rows(rejects.read(), "file_name", "line_no", "reason") == [
        ("good", 4, "broken_quoting"),
        ("good", 5, "too_many_fields"),
        ("headless", 2, "no_header"),
        ("narrow", 1, "identifier_absent"),
        ("narrow", 2, "identifier_absent"),
        ("torn", 1, "broken_header"),
        ("twice", 1, "column_repeated"),
    ]
