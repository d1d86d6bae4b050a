"""Types and correlations of columns that are only known from their cells, worked out by hand."""

from __future__ import annotations

import pytest

from epiloom.errors import SourceError
from epiloom.jobs.etl import run_process
from epiloom.operators.correlations import pairwise_correlations
from epiloom.sources.inline import create_inline_df
from tests.comparing import rows


def extract(spark, tmp_path, text: str):
    path = tmp_path / "snapshot.csv"
    path.write_text(text)
    return run_process(
        spark, "extract", None, None, snapshot_path=str(path), infer_types=True
    ).tables["wide"]


def test_each_column_gets_the_narrowest_type_that_holds_all_its_cells(spark, tmp_path):
    text = 'whole,huge,te.xt,gap\n007,9223372036854775808,1d,1\n +9007199254740993 ,1," a\n""b"""\n'
    typed = extract(spark, tmp_path, text)
    assert typed.dtypes == [
        ("whole", "bigint"),
        ("huge", "double"),
        ("te.xt", "string"),
        ("gap", "double"),
    ]
    assert rows(typed) == [(7, 2.0**63, "1d", 1.0), (2**53 + 1, 1.0, ' a\n"b"', None)]


def test_a_row_longer_than_the_header_fails_the_extract(spark, tmp_path):
    with pytest.raises(SourceError):
        extract(spark, tmp_path, "a,b\n1,2,3\n")


def test_correlations_use_the_localities_that_have_both_values(spark):
    cells = [
        ("x_r_1", "1", "1e300", "5", "1"),
        (" X_R_1", "0", "inf", None, None),
        ("x_r_2", "2", "3e300", "5", "2"),
        ("x_r_3", "3", "2e300", "5", "NA"),
        ("x_r", "9", "9", "9", "9"),
    ]
    names = "location_key", "a", "b", "c", "d", "date", "latitude", "longitude"
    wide = create_inline_df(
        spark,
        [(*row, None, None, None) for row in cells],
        ", ".join(f"{n} string" for n in names),
    )
    assert rows(pairwise_correlations(wide)) == [
        ("a", "b", 3, pytest.approx(0.5)),
        ("a", "c", 3, None),
        ("a", "d", 2, None),
        ("b", "c", 3, None),
        ("b", "d", 2, None),
        ("c", "d", 2, None),
    ]
