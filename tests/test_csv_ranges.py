"""Tests that CSV files parse to the same rows however they are split into byte ranges. All data is synthetic."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
from collections import Counter

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from epiloom.errors import SourceError
from epiloom.sources import csv_ranges
from epiloom.sources.csv_files import read_csv
from epiloom.sources.csv_records import RecordSplitter, to_record_batches, split_cells

LINE_ENDS = ("\n", "\r\n", "\r")
COLUMN_NAMES = ["key", 'two\r\nlines, "quoted"', "é.n"]
TEXT_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\r",
    "\n",
    "\r\n",
    " ",
    "a",
    "é語",
    "\ufeff",
    "\uffff",
    "\0",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6)
ROWS = st.lists(
    st.lists(st.tuples(TEXTS.map("".join), st.booleans()), min_size=1, max_size=3),
    max_size=6,
)


def format_csv_record(cells: list[tuple[str, bool]]) -> str:
    """Format ``(text, force_quotes)`` pairs as a CSV record, quoting fields where required or forced."""

    def format_field(text: str, force_quotes: bool) -> str:
        needs_quotes = (
            text.startswith('"')
            or set(text) & set(",\r\n")
            or (not text and len(cells) == 1)
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if force_quotes or needs_quotes
            else text
        )

    return ",".join(format_field(*cell) for cell in cells)


@st.composite
def csv_files(draw) -> tuple[bytes, list[tuple]]:
    """Generate CSV bytes with a header, plus the expected rows. May include mixed line endings, blank lines and a BOM."""
    line_endings = st.sampled_from(
        draw(st.lists(st.sampled_from(LINE_ENDS), min_size=1, max_size=2))
    )
    rows = draw(ROWS)
    text = draw(st.sampled_from(["", "\ufeff"])) + "".join(
        draw(st.lists(line_endings, max_size=12))
    )
    text += format_csv_record([(name, False) for name in COLUMN_NAMES])
    for row in rows:
        text += "".join(
            draw(st.lists(line_endings, min_size=1, max_size=3))
        ) + format_csv_record(row)
    text += "".join(draw(st.lists(line_endings, max_size=2)))
    return text.encode(), [
        (*(cell or None for cell, _ in row), None, None)[:3] for row in rows
    ]


def collect_row_counts(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(csv_files(), min_size=3, max_size=5), st.integers(7, 90))
def test_rows_are_the_same_at_any_split_size(
    spark, tmp_path_factory, files, split_bytes
):
    csv_dir = tmp_path_factory.mktemp("csv")
    for i, (content, _) in enumerate(files):
        (csv_dir / f"drop {i}%.csv").write_bytes(content)
    unsplit_df = read_csv(spark, str(csv_dir))
    split_df = read_csv(spark, str(csv_dir), split_bytes=split_bytes)
    assert unsplit_df.columns == split_df.columns == COLUMN_NAMES
    assert (
        collect_row_counts(unsplit_df)
        == collect_row_counts(split_df)
        == Counter(row for _, rows in files for row in rows)
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(['"', '"', ",", ',"', '",', "\r", "\n", "a"]), max_size=16
    ).map("".join)
)
def test_cells_and_parse_errors_match_stdlib_csv(text):
    try:
        expected = [
            row
            for row in csv.reader(io.StringIO(text + "\n", newline=""), strict=True)
            if row
        ]
    except csv.Error:
        expected = None
    splitter = RecordSplitter()
    try:
        records = map(splitter.feed, (text + "\n").encode().splitlines(keepends=True))
        actual = [row for lines in records for row in split_cells(lines).to_pylist()]
    except ValueError:
        actual = None
    assert (None if splitter.is_inside else actual) == expected


@pytest.mark.parametrize("split_bytes", [1, 5, 1000])
def test_handles_quoted_newlines_leading_blank_lines_and_bare_carriage_returns(
    spark, tmp_path, split_bytes
):
    (tmp_path / "lf.csv").write_bytes(b'a,b\n1,"x\r\ny"\n')
    (tmp_path / "blank.csv").write_bytes(b"\xef\xbb\xbf\n\na,b\n2,z\n")
    (tmp_path / "cr.csv").write_bytes(b'a,b\r3,"p\rq\n"\ra,b')
    (tmp_path / "empty.csv").write_bytes(b"")
    (tmp_path / "all_blank.csv").write_bytes(b"\r\n\n")
    actual = collect_row_counts(read_csv(spark, str(tmp_path), split_bytes=split_bytes))
    assert actual == Counter([("1", "x\r\ny"), ("2", "z"), ("3", "p\rq\n"), ("a", "b")])


@pytest.mark.parametrize("line_end", LINE_ENDS)
def test_single_file_is_split_across_partitions_even_if_config_changes(
    spark, settings, tmp_path, line_end
):
    (tmp_path / "a.csv").write_bytes(
        line_end.join(["n,x", *(f'{n},"a\r\nb\rc\n"' for n in range(2000))]).encode()
    )
    split_df = read_csv(spark, str(tmp_path), split_bytes=3000)
    settings({"spark.sql.files.maxPartitionBytes": 777})
    assert split_df.sparkSession is spark
    assert collect_row_counts(split_df) == Counter(
        (str(n), "a\r\nb\rc\n") for n in range(2000)
    )
    assert max(collect_row_counts(split_df.select(spark_partition_id())).values()) < 250


def test_record_can_span_multiple_ranges(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(csv_ranges, "_FRAGMENT_BYTES", 50)
    monkeypatch.setattr(csv_ranges, "_PIECE_BYTES", 70)
    long_value = "looks,like\nrows,too\n" * 100
    (tmp_path / "a.csv").write_text(
        f'n,x\n1,"{long_value}"\n2,short\n3,"{long_value}"\n'
    )
    (tmp_path / "b.csv").write_text("n,x\n" + '4,"a\nb"\n' * 100)
    expected = Counter(
        [("1", long_value), ("2", "short"), ("3", long_value), *[("4", "a\nb")] * 100]
    )
    assert (
        collect_row_counts(read_csv(spark, str(tmp_path), split_bytes=300))
        == collect_row_counts(read_csv(spark, str(tmp_path)))
        == expected
    )


@pytest.mark.parametrize("split_bytes", [9, 1000])
@pytest.mark.parametrize(
    ("content", "fault"),
    [
        ('a,b\n1,2\n3,"never\nclosed\n', "broken quoting"),
        ('a,b\n1,"two\nlines"more\n', "broken quoting"),
        ('a,"b\n1,2\n', "broken quoting"),
        ('a,b\n1,"two\nlines",3\n', "more fields"),
        ("a,A\n1,2\n3,4\n", "twice"),
        ("\n\n\r\n", "no header"),
    ],
)
def test_rejects_malformed_files_at_any_split_size(
    spark, tmp_path, split_bytes, content, fault
):
    (tmp_path / "a.csv").write_bytes(content.encode())
    with pytest.raises((SourceError, PySparkException), match=fault):
        read_csv(spark, str(tmp_path), split_bytes=split_bytes).count()


def test_reads_compressed_files_and_replaces_invalid_utf8(spark, tmp_path):
    content = b'a,b\r\n1,"x\r\ny"\r\n2,caf\xe9\r\n'
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(content))
    (tmp_path / "b.csv.bz2").write_bytes(bz2.compress(content))
    for split_bytes in (30, 1000):
        actual = collect_row_counts(
            read_csv(spark, str(tmp_path), split_bytes=split_bytes)
        )
        assert actual == {("1", "x\r\ny"): 2, ("2", "caf\ufffd"): 2}


def test_wide_header_with_short_rows_yields_bounded_batches(spark, tmp_path):
    columns = [f"indicator_{n}" for n in range(2000)]
    (tmp_path / "a.csv").write_text(",".join(columns))
    assert read_csv(spark, str(tmp_path)).columns == columns
    batches = list(to_record_batches(split_cells(b"1\n,2\n" * 600), columns))
    assert (
        len(batches) == 3
        and [cell for batch in batches for cell in batch[1].to_pylist()]
        == [None, "2"] * 600
    )
