"""Tests for unpivoting wide snapshots into long-format facts."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epiloom.errors import SourceError
from epiloom.operators import reshape, validation
from epiloom.sources.dataset import read_named
from epiloom.sources.inline import create_inline_df
from tests.comparing import get_physical_plan, rows

ID_COLUMNS_SCHEMA = (
    "location_key string, date string, latitude string, longitude string"
)
NUM_VALUE_COLUMNS = 130
REPORTS = st.tuples(
    st.sampled_from(["A", " a", None]),
    st.dictionaries(
        st.sampled_from([0, 1, 61, 62, 63, 64, 125, 126, 129]),
        st.sampled_from(["1", "1.0", "2", "x"]),
    ),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(REPORTS, min_size=1, max_size=8), st.integers(1, 4))
def test_packed_deduplication_matches_naive_deduplication(
    spark, reports, num_partitions
):
    schema = ", ".join(
        [ID_COLUMNS_SCHEMA, *(f"i{n} string" for n in range(NUM_VALUE_COLUMNS))]
    )
    wide_df = create_inline_df(
        spark,
        [
            (key, "d", "1", None, *map(cells.get, range(NUM_VALUE_COLUMNS)))
            for key, cells in reports
        ],
        schema,
    )
    parsed_values = {"1": 1.0, "1.0": 1.0, "2": 2.0}
    expected = {
        (key and "a", "d", 1.0, None, f"i{n}", parsed_values.get(cells.get(n)))
        for key, cells in reports
        for n in range(NUM_VALUE_COLUMNS)
    }
    actual = rows(reshape.to_long(wide_df.repartition(num_partitions)))
    assert len(actual) == len(expected) and set(actual) == expected
    assert reshape.unpivot(wide_df).count() == len(reports) * NUM_VALUE_COLUMNS


def test_numeric_columns_are_reshaped_like_string_columns(spark):
    schema = "location_key string, date string, latitude double, longitude int, a double, b bigint"
    wide_df = create_inline_df(
        spark, [("K", None, 1e-7, 2, float("nan"), 10**12)], schema
    )
    assert rows(reshape.to_long(wide_df)) == [
        ("k", None, 1e-7, 2.0, "a", None),
        ("k", None, 1e-7, 2.0, "b", 1e12),
    ]


def test_snapshot_without_indicator_columns_yields_no_rows(spark):
    assert (
        reshape.to_long(
            create_inline_df(spark, [("a", "d", "1", "2")], ID_COLUMNS_SCHEMA)
        ).count()
        == 0
    )


def test_missing_id_columns_warn_in_validation_and_fail_reshape(spark):
    wide_df = create_inline_df(
        spark, [("a", "1"), ("b", "NA")], "location_key string, x string"
    )
    checks_df = validation.check_columns(wide_df)
    assert rows(checks_df) == [
        ("date", True, False, 2, None, "absent"),
        ("location_key", True, True, 2, 0, "complete"),
        ("x", False, True, 2, 1, "has_missing"),
    ]
    assert validation.get_overall_status(checks_df) == "with_warnings"
    assert len(validation.check_snapshot(wide_df).warnings) == 2
    assert rows(validation.find_incomplete_rows(wide_df)) == [("b", "NA", 1, "x")]
    with pytest.raises(SourceError, match="date, latitude, longitude"):
        reshape.to_long(wide_df)


def test_complete_snapshot_passes_validation(spark):
    wide_df = create_inline_df(spark, [("a", "d", " ", "junk")], ID_COLUMNS_SCHEMA)
    assert validation.get_overall_status(validation.check_columns(wide_df)) == "clean"
    assert validation.check_snapshot(wide_df).warnings == []


def test_selecting_indicators_prunes_scanned_columns(spark, small_dir):
    plan = get_physical_plan(
        reshape.to_long(
            read_named(spark, small_dir, "snapshot_wide"), ["population_male"]
        )
    )
    assert "population_male" in plan and "population_female" not in plan
