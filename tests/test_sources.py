"""CSV files, versioned tables, the catalog and the shared folder."""

from __future__ import annotations

import contextlib
import random
import uuid
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from epiloom.errors import EpiloomError, LoadError, SourceError
from epiloom.sources import catalog, csv_files
from epiloom.sources.dataset import read_named
from epiloom.sources.inline import create_inline_df
from epiloom.sources.scratch import new_scratch_path, ensure_checkpoint_dir
from epiloom.sources.table import Table, overwrite_table, read_table, replace_atomically
from tests.comparing import get_physical_plan, rows


def numbers(spark, *values):
    return create_inline_df(spark, [(value,) for value in values], "n bigint")


def make_failing_df(spark):
    """Rows of which one task's share cannot be computed."""
    return spark.range(8, numPartitions=4).select(
        when(col("id") == 7, raise_error("made to fail"))
        .otherwise(col("id"))
        .alias("n")
    )


def test_csv_round_trip_keeps_every_text(spark, awkward_dir, tmp_path):
    wide = read_named(spark, awkward_dir, "snapshot_wide")
    csv_files.write_csv(wide, str(tmp_path / "csv"))
    back = csv_files.read_csv(spark, str(tmp_path / "csv"))
    assert back.columns == wide.columns
    assert sorted(map(repr, rows(back))) == sorted(
        repr(tuple(c or None for c in row)) for row in rows(wide)
    )


def test_csv_with_windows_line_ends_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('\ufeffkey,n\r\nNA,1\r\n"a""b",n/a\r\n'.encode())
    wide = csv_files.read_csv(spark, str(tmp_path))
    assert wide.columns == ["key", "n"]
    assert rows(csv_files.nullify_missing_tokens(wide)) == [(None, "1"), ('a"b', None)]
    assert rows(csv_files.nullify_missing_tokens(wide, ["n/a"])) == [
        ("NA", "1"),
        ('a"b', None),
    ]


def test_csv_files_with_different_headers_are_not_mixed_up(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n3,4\n")
    with pytest.raises((PySparkException, Py4JError)):
        csv_files.read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("multiline", [True, False])
def test_short_rows_are_filled_up_and_long_ones_fail(spark, tmp_path, multiline):
    (tmp_path / "short.csv").write_bytes(b'a,b,c\r\n1\r\n2,3,4\r\n"5,x",6\r\n7')
    short = csv_files.read_csv(spark, str(tmp_path / "short.csv"), multiline)
    assert (
        rows(short)
        == [("1", None, None), ("2", "3", "4"), ("5,x", "6", None), ("7", None, None)]
        and short.count() == 4
    )
    for number, row in enumerate(["1,2,3,4", "1,2,,", "1,,,4"]):
        (tmp_path / f"{number}.csv").write_text(f"a,b,c\n{row}\n")
        with pytest.raises(PySparkException, match="more fields"):
            csv_files.read_csv(
                spark, str(tmp_path / f"{number}.csv"), multiline
            ).select("a").collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_a_large_file_with_quoted_line_breaks_is_read_by_many_tasks(
    spark, settings, tmp_path, line_end
):
    settings({"spark.sql.files.maxPartitionBytes": 500})
    rng = random.Random(3)
    cells = [
        "",
        "plain",
        '5" disk',
        'ends"',
        '"a,b"',
        '"two\nlines"',
        '"say ""hi""\n""\n"',
        '"\n\n,"',
        '"' + "long\n" * 300 + '"',
    ]
    records = [
        ",".join([str(n), *rng.choices(cells, [9] * 8 + [1], k=rng.choice((1, 2, 2)))])
        for n in range(300)
    ]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes(
            "\n".join(["\ufeffn,x,y", *records, "", "last"])
            .replace("\n", line_end)
            .encode()
        )
    split = csv_files.read_csv(spark, str(tmp_path), split_bytes=1000)
    assert "ExistingRDD" in get_physical_plan(split) and rows(split) == rows(
        csv_files.read_csv(spark, str(tmp_path))
    )
    assert split.count() == 602

    (tmp_path / "c.csv").write_text("n,y,x\n1,2,3\n")
    with pytest.raises(SourceError, match="different headers"):
        csv_files.read_csv(spark, str(tmp_path), split_bytes=1000)


def test_a_typed_snapshot_has_numbers_and_nulls(spark):
    wide = create_inline_df(
        spark,
        [("NA", " 1e3", "n/a", "007"), ("xa", "junk", "2", "")],
        "location_key string, latitude string, `a.b` string, area_code string",
    )
    typed = csv_files.cast_snapshot(wide)
    assert [kind for _, kind in typed.dtypes] == [
        "string",
        "double",
        "double",
        "string",
        "int",
    ]
    assert rows(typed) == [(None, 1000.0, None, "007", 2), ("xa", None, 2.0, None, 3)]


def test_absent_sources_fail_clearly(spark, tmp_path):
    for read in (csv_files.read_csv, read_table):
        with pytest.raises(SourceError, match="nowhere"):
            read(spark, str(tmp_path / "nowhere"))
    (tmp_path / "cities.csv").write_text("city,lat\nA,1\n")
    with pytest.raises(SourceError, match="lng, country"):
        csv_files.read_gazetteer(spark, str(tmp_path / "cities.csv"))


def test_cities_are_typed_and_keep_the_code_na(spark, tmp_path):
    (tmp_path / "cities.csv").write_text(
        "lat,lng,country,code,population\n1.5,NaN,Nalbrekia,NA,1200.0\n"
    )
    assert rows(csv_files.read_gazetteer(spark, str(tmp_path))) == [
        (1.5, None, "Nalbrekia", "NA", 1200)
    ]


def test_lines_of_a_file_read_in_many_blocks_are_numbered_in_order(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": 700})
    texts = {
        "a.csv": [f"line {n}" if n % 7 else "" for n in range(1, 900)],
        "b.csv": ["only"],
    }
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    found = rows(
        csv_files.read_drop_lines(spark, str(tmp_path)), "file_name", "line_no", "line"
    )
    assert [(name.rsplit("/")[-1], *rest) for name, *rest in found] == [
        (name, n, line)
        for name, lines in texts.items()
        for n, line in enumerate(lines, start=1)
    ]


def test_a_table_can_be_rewritten_from_itself(spark, tmp_path):
    table = Table(spark, tmp_path)
    assert not table.exists()
    first = table.replace(numbers(spark, 1, 2))
    before = table.read()
    table.replace(before.select((col("n") * 10).alias("n")))
    assert rows(read_table(spark, str(tmp_path))) == [(10,), (20,)]
    assert rows(before) == rows(table.read(table.version(1))) == [(1,), (2,)]
    assert table.unused_folders() == [f"{tmp_path}/{first.folders[0]}"]


def test_a_failed_write_changes_nothing(spark, tmp_path):
    table = Table(spark, tmp_path / "a")
    other = Table(spark, tmp_path / "b")
    table.replace(numbers(spark, 1))
    with pytest.raises(LoadError):
        table.replace(make_failing_df(spark))
    with pytest.raises(LoadError):
        replace_atomically(
            [(table, numbers(spark, 2)), (other, make_failing_df(spark))]
        )
    assert rows(table.read()) == [(1,)] and not other.exists()


def test_tables_replaced_together_change_together(spark, tmp_path, monkeypatch):
    first = Table(spark, tmp_path / "first")
    last = Table(spark, tmp_path / "last")

    def replace(value: int, stopped: bool) -> None:
        with monkeypatch.context() as patch, contextlib.suppress(ZeroDivisionError):
            if stopped:
                patch.setattr(last, "publish", lambda *args: 1 / 0)
            replace_atomically(
                [(first, numbers(spark, value)), (last, numbers(spark, value))]
            )

    replace(1, stopped=True)
    with pytest.raises(SourceError):
        first.read()
    for value, stopped, seen in [
        (2, False, 2),
        (3, True, 2),
        (4, True, 2),
        (5, False, 5),
    ]:
        replace(value, stopped)
        assert rows(first.read()) == rows(last.read()) == [(seen,)]
    (tmp_path / "last").rename(tmp_path / "elsewhere")
    assert (
        rows(first.read())
        == rows(read_table(spark, str(tmp_path / "elsewhere")))
        == [(5,)]
    )


def test_a_write_based_on_an_outdated_version_is_refused(spark, tmp_path):
    table = Table(spark, tmp_path)
    outdated = table.replace(numbers(spark, 1))
    table.replace(numbers(spark, 2))
    with pytest.raises(LoadError, match="Another writer"):
        table.replace(numbers(spark, 3), base=outdated)
    assert rows(table.read()) == [(2,)]


def test_the_newest_of_many_versions_is_found(spark, tmp_path):
    table = Table(spark, tmp_path)
    version = table.replace(numbers(spark, 1))
    for number in range(2, 70):
        version = table.publish(version, version.folders, version.schema)
        assert Table(spark, tmp_path).version().number == number


def test_formats_that_cannot_replace_safely_leave_the_files_alone(spark, tmp_path):
    numbers(spark, 1).write.orc(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="parquet or delta"):
        overwrite_table(numbers(spark, 2), str(tmp_path / "plain"), "orc")
    # The tests' session has no Delta connector.
    with pytest.raises(LoadError, match="Delta"):
        overwrite_table(numbers(spark, 2), str(tmp_path / "plain"), "delta")
    assert rows(read_table(spark, str(tmp_path / "plain"), "orc")) == [(1,)]


def test_schemas_merge_by_name(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(create_inline_df(spark, [(1, "old")], "n bigint, `a.b` string"))
    table.replace(
        create_inline_df(spark, [(True, 2)], "new boolean, n bigint"), merge_schema=True
    )
    table.append(create_inline_df(spark, [(3, 0.5)], "n bigint, newer double"))
    assert table.read().columns == ["n", "a.b", "new", "newer"]
    assert rows(table.read()) == [(2, None, True, None), (3, None, None, 0.5)]
    with pytest.raises(LoadError, match="Column n"):
        table.replace(create_inline_df(spark, [("x",)], "n string"), merge_schema=True)


def test_adopted_files_are_never_changed(spark, tmp_path):
    numbers(spark, 1, 2).write.parquet(str(tmp_path / "plain"))
    table = Table(spark, tmp_path / "copy").adopt(str(tmp_path / "plain"))
    table.replace(table.read().filter("n > 1"))
    assert rows(table.read()) == [(2,)] and table.unused_folders() == []
    assert rows(read_table(spark, str(tmp_path / "plain"))) == [(1,), (2,)]


def test_creating_a_catalog_table_again_keeps_its_rows(spark, tmp_path):
    place = (f"t{uuid.uuid4().hex}", str(tmp_path / "it's here"))
    name = catalog.ensure_table(spark, *place)
    row = create_inline_df(
        spark,
        [(5, "x", "SP", 1, "")],
        "value int, indicator string, region string, id bigint, z string",
    )
    catalog.insert_rows(row, name)
    assert rows(spark.table(catalog.ensure_table(spark, *place))) == [(1, "SP", "x", 5)]


def test_scratch_paths_are_new_and_in_the_shared_folder(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_a_cluster_must_name_its_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(EpiloomError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
