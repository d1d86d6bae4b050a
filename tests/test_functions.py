"""Test column expressions against equivalent Python results."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col

from epiloom.functions import cells, coordinates, dates, indicators, locations, numbers
from epiloom.functions.csv_lines import split_fields
from epiloom.sources.inline import create_inline_df


def apply(spark, expression, values, data_type="string") -> list:
    df = create_inline_df(spark, enumerate(values), f"n int, x {data_type}")
    return [result for _, result in sorted(df.select("n", expression).collect())]


def test_cell_number_accepts_only_decimal_scientific_or_infinity(spark):
    valid = {
        "007": 7,
        ".5": 0.5,
        "6.": 6,
        "1e3": 1000,
        "+4": 4,
        "\t17 \n": 17,
        "-INF": -math.inf,
    }
    invalid = [
        "1,204",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "٣٤",
        ".",
        "1e",
        "NaN",
        "\u00a07",
        "1 2",
        "",
        None,
    ]
    actual = apply(spark, cells.cell_number(col("x")), [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_cell_number_rejects_long_invalid_input_quickly(spark):
    assert apply(spark, cells.cell_number(col("x")), ["1" * 500_000 + "x"]) == [None]


def test_is_missing_requires_exact_token_match(spark):
    assert all(apply(spark, cells.is_missing(col("x")), [None, *cells.MISSING_TOKENS]))
    assert not any(
        apply(spark, cells.is_missing(col("x")), ["na", " NA", " ", "none", "NAN"])
    )


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.text(cells.WHITESPACE_CHARS + "aÉİΣß_\u200b"), min_size=30, max_size=60)
)
def test_normalise_key_matches_python_strip_and_lower(spark, keys):
    assert apply(spark, cells.normalise_key(col("x")), keys) == [
        key.strip().lower() for key in keys
    ]


def reference_split_line(line: str) -> list[str] | None:
    fields, start = [], 0
    while start <= len(line):
        if line[start : start + 1] != '"':
            end = (line + ",").index(",", start)
            fields.append(line[start:end])
        else:
            end = start + 1
            while line[end : end + 2] == '""' or line[end : end + 1] not in ('"', ""):
                end += 2 if line[end] == '"' else 1
            if end == len(line) or line[end + 1 : end + 2] not in (",", ""):
                return None
            fields.append(line[start + 1 : end].replace('""', '"'))
            end += 1
        start = end + 1
    return fields


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text('",a 😀', max_size=9), min_size=100, max_size=200))
def test_split_fields_matches_reference_parser(spark, lines):
    assert apply(spark, split_fields(col("x")), lines) == [
        reference_split_line(line) for line in lines
    ]


def test_split_fields_handles_very_long_lines(spark):
    lines = ['"' + 'a""' * 100_000 + '",b', '"q",' * 50_000]
    assert apply(spark, split_fields(col("x")), lines) == [
        ['a"' * 100_000, "b"],
        [*"q" * 50_000, ""],
    ]


def test_try_parse_date_accepts_only_valid_dates(spark):
    valid = {"2021-3-5": date(2021, 3, 5), "2020-02-29": date(2020, 2, 29)}
    invalid = [
        "2021-02-29",
        "2021-13-01",
        "2021-03-05 ",
        "2021-03-05T00",
        "2021-03",
        "02021-03-05",
        "",
        None,
    ]
    assert apply(spark, dates.try_parse_date(col("x")), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_date_strict_raises_only_on_malformed_input(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    assert apply(spark, dates.parse_date_strict(col("x")), ["2021-3-5", None]) == [
        date(2021, 3, 5),
        None,
    ]
    with pytest.raises(PySparkException, match="17/05/2021"):
        apply(spark, dates.parse_date_strict(col("x")), ["17/05/2021"])


def test_calendar_periods_are_in_utc(spark):
    monday = datetime(2021, 3, 1, tzinfo=UTC)
    timestamps = [
        monday,
        monday - timedelta(microseconds=1),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    periods = array(
        dates.utc_day(col("x")), dates.utc_week(col("x")), dates.utc_month(col("x"))
    )
    assert apply(spark, periods, timestamps, "timestamp") == [
        [date(2021, 3, 1)] * 3,
        [date(2021, 2, 28), date(2021, 2, 22), date(2021, 2, 1)],
        [date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)],
    ]


def test_location_hierarchy(spark):
    keys = ["xb", "xb_r27", "xb_r27_0005", "_", "a_b_c_d"]
    assert apply(spark, locations.parent_key("x"), keys) == [
        None,
        "xb",
        "xb_r27",
        "",
        "a_b_c",
    ]
    assert apply(spark, locations.country_code("x"), keys) == [
        "xb",
        "xb",
        "xb",
        "",
        "a",
    ]
    assert apply(spark, locations.is_locality("x"), keys) == [
        False,
        False,
        True,
        False,
        False,
    ]


def test_round_coordinate_uses_decimal_representation(spark):
    actual = apply(
        spark,
        coordinates.round_coordinate("x"),
        [1.005, -1.005, 2.675, 1.0049, math.nan],
        "double",
    )
    assert actual == [1.01, -1.01, 2.68, 1.0, None]


def test_nan_is_neither_positive_nor_out_of_range(spark):
    predicates = array(
        numbers.is_positive("x"), numbers.is_outside("x", -1, 1), numbers.is_finite("x")
    )
    assert apply(spark, predicates, [math.nan, math.inf, 1.0], "double") == [
        [False, False, False],
        [True, True, False],
        [True, False, True],
    ]


@pytest.mark.parametrize(
    ("decimals", "thousands", "layout"),
    [(0, False, ".0f"), (1, False, ".1f"), (0, True, ",.0f")],
)
def test_format_decimal_matches_python_format(spark, decimals, thousands, layout):
    values = [
        0.0,
        0.5,
        1.5,
        2.5,
        0.25,
        0.35,
        0.05,
        0.15,
        0.95,
        1234567.5,
        1e15 + 0.5,
        0.04,
        math.inf,
    ]
    actual = apply(
        spark,
        indicators.format_decimal(col("x"), decimals, thousands),
        values,
        "double",
    )
    assert actual == [format(value, layout) for value in values]


def test_indicator_not_in_keeps_null_indicators(spark):
    df = create_inline_df(spark, [("a",), ("b",), (None,)], "indicator string")
    assert {
        row[0] for row in df.filter(indicators.indicator_not_in(["a"])).collect()
    } == {"b", None}
