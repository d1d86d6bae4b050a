"""Tests that named queries return the same results for tables written by the library's jobs as for plain files."""

from __future__ import annotations

import shutil

import pytest

from epiloom.errors import SourceError
from epiloom.jobs import etl
from epiloom.jobs.run_log import Run
from epiloom.plans import discover_queries
from epiloom.sources.dataset import read_named, stream_table, table_path
from epiloom.sources.table import Table
from epiloom.streaming import views
from tests.comparing import assert_same_rows


@pytest.fixture
def lake(spark, awkward_dir, tmp_path) -> str:
    """Return a data directory containing the gazetteer and a staged but unpublished fact table."""
    shutil.copytree(
        table_path(awkward_dir, "gazetteer"), table_path(str(tmp_path), "gazetteer")
    )
    Table(spark, table_path(str(tmp_path), "stored_facts")).stage(
        read_named(spark, awkward_dir, "stored_facts")
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "name", ["report_cases_by_sex", "delete_where", "stream_country_totals"]
)
def test_query_results_match_for_loaded_table_and_plain_files(
    spark, awkward_dir, lake, name
):
    query = discover_queries()[name]
    with pytest.raises(SourceError, match="No table"):
        query(spark, lake)
    for _ in range(2):
        etl.load(
            Run(spark, "admin", "API"),
            read_named(spark, awkward_dir, "stored_facts"),
            table_path(lake, "stored_facts"),
        )
    actual, expected = (
        query(spark, data_dir).drop("record_id").toArrow()
        for data_dir in (lake, awkward_dir)
    )
    assert expected.num_rows
    assert_same_rows(actual, expected)


def test_stream_reads_appends_and_fails_after_overwrite(
    spark, awkward_dir, lake, settings
):
    settings({"spark.sql.shuffle.partitions": 2})
    facts_df = read_named(spark, awkward_dir, "stored_facts")
    table = Table(spark, table_path(lake, "stored_facts"))

    def refresh_totals():
        stream_df = stream_table(spark, lake, "stored_facts", follower=f"{lake}/live")
        return views.country_totals(
            stream_df, read_named(spark, lake, "gazetteer"), f"{lake}/live"
        ).catch_up()

    for bucket in (0, 1):
        table.append(facts_df.filter(f"pmod(record_id, 2) = {bucket}"))
        totals_df = refresh_totals()
    assert_same_rows(
        totals_df.toArrow(),
        discover_queries()["stream_country_totals"](spark, awkward_dir).toArrow(),
    )
    table.replace(facts_df)
    with pytest.raises(SourceError, match="rewritten"):
        refresh_totals()
    with pytest.raises(SourceError, match="follower"):
        stream_table(spark, lake, "stored_facts")
