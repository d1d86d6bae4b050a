"""Tests for the incremental load and the corrections stream under mid-run failures and out-of-order input."""

from __future__ import annotations

from datetime import timedelta

import pytest

from epiloom.jobs import incremental
from epiloom.schema import TABLE_SCHEMAS, MALE_CASES
from epiloom.sources.inline import create_inline_df
from epiloom.sources.table import Table
from epiloom.streaming.corrected import CorrectedReport
from tests.building import LOAD_TIME, make_change, make_fact, feed, stored
from tests.comparing import rows


def drop(file_name: str, arrival_day: int, *lines: str) -> list[tuple]:
    header = f"location_key,date,latitude,longitude,{MALE_CASES}"
    return [
        (file_name, n, line, LOAD_TIME + timedelta(days=arrival_day))
        for n, line in enumerate((header, *lines), start=1)
    ]


def test_incremental_load_is_idempotent_and_keeps_latest_arrival(spark, tmp_path):
    table = Table(spark, tmp_path / "facts")
    table.replace(
        stored(
            spark,
            [
                make_fact("a", "2021-3-1"),
                make_fact("a"),
                make_fact("b", "2021-3-1"),
                make_fact(None),
            ],
        )
    )
    march_file = drop(
        "march",
        1,
        " A ,2021-03-01,1,2,5",
        "a,2021-3-01,1,2,6",
        "b,2021-03-01,1,2,NA",
        "c,never,1,2,7",
    )
    april_file = drop("april", 40, "c,2021-03-01,1,2,8", ",2021-03-01,1,2,9")

    def load(lines, user_id="user_123", **options):
        runs = incremental.load_new_files(
            table,
            create_inline_df(spark, lines, TABLE_SCHEMAS["feed_lines"]),
            user_id,
            **options,
        )
        return [(run.month, run.n_files, run.inserted, run.replaced) for run in runs]

    def simulate_failure(run):
        raise InterruptedError

    with pytest.raises(PermissionError):
        load(march_file, "guest")
    assert table.version().number == 1
    with pytest.raises(InterruptedError):
        load(march_file + march_file + april_file, after_run=simulate_failure)
    assert [
        (run.month, run.inserted, run.replaced)
        for run in incremental.get_completed_runs(table)
    ] == [("2021-03", 0, 1)]

    late_file = drop("late", 0, "a,2021-03-01,1,2,99")
    assert load(march_file + april_file + late_file) == [
        ("2021-03", 1, 0, 0),
        ("2021-04", 1, 1, 0),
    ]
    assert load(march_file + april_file + late_file) == []
    assert rows(table.read(), "location_key", "date", "value", "source") == [
        (None, "2021-03-01", 1.0, "API"),
        ("a", "2021-03-01", 6.0, "march"),
        ("b", "2021-3-1", 1.0, "API"),
        ("c", "2021-03-01", 8.0, "april"),
    ]
    assert (
        len(table.read().columns) == 12
        and len(set(rows(table.read(), "record_id"))) == 4
    )
    assert rows(
        incremental.read_rejected_lines(table), "file_name", "line_no", "reason"
    ) == [
        ("april", 3, "no_location_key"),
        ("march", 5, "no_valid_date"),
    ]


def test_report_and_fact_table_stay_consistent_after_failure(
    spark, tmp_path, monkeypatch
):
    fact_table = Table(spark, tmp_path / "facts")
    report_table = Table(spark, tmp_path / "report")
    fact_table.replace(
        stored(
            spark,
            [
                make_fact("a"),
                make_fact("a"),
                make_fact("b", value=10.0),
                make_fact("c", value=100.0),
            ],
        )
    )
    cities_df = create_inline_df(
        spark, [(1.0, 2.0, "Xa")], "lat double, lng double, country string"
    )
    job = CorrectedReport(fact_table, report_table, cities_df)

    def read_state():
        facts_df, aggregates_df = job.read()
        assert (
            rows(aggregates_df) == rows(report_table.read())
            and len(facts_df.columns) == 12
        )
        return rows(facts_df, "location_key", "value"), rows(
            aggregates_df, "n_facts", "total", "mean"
        )

    def simulate_failure(*args):
        raise InterruptedError

    job.write_batch(
        feed(
            spark,
            [
                make_change(1, "upsert", "a", 4.0, 5, 5),
                make_change(2, "delete", "b", None, 5, 5),
            ],
        ),
        0,
    )
    state_after_first_batch = [("a", 4.0), ("c", 100.0)], [(2, 104.0, 52.0)]
    assert read_state() == state_after_first_batch

    second_batch_df = feed(
        spark,
        [
            make_change(3, "upsert", "b", 7.0, 1, 6),
            make_change(4, "upsert", "c", 2.0, 6, 6),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fact_table, "publish", simulate_failure)
        job.write_batch(second_batch_df, 1)
    assert read_state() == state_after_first_batch
    for _ in range(2):
        job.write_batch(second_batch_df, 1)
    assert read_state() == ([("a", 4.0), ("c", 2.0)], [(2, 6.0, 3.0)])
