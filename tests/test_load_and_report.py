"""End-to-end tests from CSV files to reports, using eight rows with hand-computed expected results."""

from __future__ import annotations

import itertools
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    input_file_name,
    lit,
    raise_error,
    spark_partition_id,
    unix_seconds,
)

from epiloom import cli
from epiloom.errors import LoadError, SourceError
from epiloom.jobs import etl, reporting
from epiloom.jobs.run_log import Run, read_run_log
from epiloom.operators import geo, monitoring, reports, validation
from epiloom.schema import (
    AUDIT_COLUMNS,
    FACT_COLUMNS,
    FEMALE_CASES,
    MALE_CASES,
    VACCINATED,
)
from epiloom.sources.csv_files import read_csv, read_gazetteer, read_population
from epiloom.sources.table import Table, read_table
from tests.building import make_fact, stored
from tests.comparing import rows

# Synthetic data with one edge case per row.
FILES = {
    "wide.csv": f"""\
location_key,date,latitude,longitude,place_name,area_code,{MALE_CASES},{FEMALE_CASES},{VACCINATED}
DE_1,2022-09-13,52.52,13.41,Ash,x,10,30,500
" de_1 ",2022-09-13,52.52,13.41,Birch,y,10,30,500
DE_2,2022-09-12,48.14,11.58,"Cedar ""Old"", East",x,46,,100
CO_1,2022-09-13,4.61,-74.08,Elm,x,0,70,900
IN_1,2022-09-13,19.076,72.878,Fir,x,5,6,7000
NA,2022-09-11,-22.57,17.08,Oak,007,-3,8,50
XX_1,2022-09-13,,,Pine,x,1000,1000,1000
PL_1,,52.23,21.01,Yew,x,2,oops,0
""",
    "cities.csv": """\
city,lat,lng,country
A,52.5200,13.4060,Germany
B1,48.1375,11.5760,Germany
B2,48.1410,11.5810,Germany
C,4.6126,-74.0805,Colombia
D,19.0760,72.8780,India
E,-22.5700,17.0836,Namibia
F,52.2300,21.0111,Poland
""",
    "population.csv": "country,population\nGermany,8000\nColombia,5000\nIndia,100000\nPoland,4000\n",
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    for name, text in FILES.items():
        (input_dir / name).write_text(text)
    return input_dir


@pytest.fixture
def paths(inputs, tmp_path):
    return {
        "snapshot_path": str(inputs / "wide.csv"),
        "table_path": str(tmp_path / "facts"),
        "log_path": str(tmp_path / "log"),
    }


@pytest.fixture(scope="module")
def loaded(spark, inputs):
    path = str(inputs / "facts")
    etl.run_process(
        spark,
        "etl",
        "user_123",
        "API",
        snapshot_path=str(inputs / "wide.csv"),
        table_path=path,
    )
    return path


@pytest.fixture(scope="module")
def cities(spark, inputs):
    return read_gazetteer(spark, str(inputs / "cities.csv"))


def test_finds_incomplete_rows(spark, inputs):
    incomplete_df = validation.find_incomplete_rows(
        read_csv(spark, str(inputs / "wide.csv"))
    )
    assert rows(incomplete_df, "location_key") == [
        ("DE_2",),
        ("NA",),
        ("PL_1",),
        ("XX_1",),
    ]


def test_loaded_table_is_deduplicated_and_has_audit_columns(spark, loaded):
    facts = read_table(spark, loaded)
    assert facts.columns == [*FACT_COLUMNS, *AUDIT_COLUMNS]
    assert facts.count() == facts.select("record_id").distinct().count() == 35
    (audit_values,) = rows(
        facts.select(
            "created_at", "updated_at", "commit_dt", "user_id", "source"
        ).distinct()
    )
    assert audit_values[0] == audit_values[1] == audit_values[2] and audit_values[
        3:
    ] == ("user_123", "API")


def test_summary(spark, loaded):
    tables = etl.run_process(spark, "summary", None, None, table_path=loaded).tables
    assert [tuple(row) for row in tables["indicators"].collect()] == [
        ("area_code", 7, 7, 1),
        (FEMALE_CASES, 222.8, 1114, 5),
        (MALE_CASES, pytest.approx(1060 / 7), 1060, 7),
        (VACCINATED, pytest.approx(9550 / 7), 9550, 7),
        ("place_name", None, 0, 0),
    ]
    assert sorted(row.column_name for row in tables["profile"].collect()) == sorted(
        FACT_COLUMNS + AUDIT_COLUMNS
    )


def test_enrichment_fans_out_matches_and_keeps_unmatched_facts(spark, loaded, cities):
    assert geo.enrich_facts(read_table(spark, loaded), cities).count() == 21


def test_report_contents_and_sort_order(spark, inputs, loaded, cities):
    population = read_population(spark, str(inputs / "population.csv"))
    tables = reports.build_reports(
        reports.report_totals(read_table(spark, loaded), cities), population
    )
    assert {
        name: [tuple(row) for row in table.collect()] for name, table in tables.items()
    } == {
        "by_sex": [
            (FEMALE_CASES, "female", 114, "114"),
            (MALE_CASES, "male", 109, "109"),
        ],
        "by_date": [
            (date(2022, 9, 11), 8, None),
            (date(2022, 9, 12), None, 92),
            (date(2022, 9, 13), 106, 15),
        ],
        "by_country": [
            ("Germany", 30, 34, 0, "30.0", "34.0"),
            ("Poland", 0, 2, 1, "0.0", "2.0"),
            ("Colombia", 70, 0, 2, "70.0", "0.0"),
            ("Namibia", 8, 0, 3, "8.0", "0.0"),
        ],
        "vaccination": [
            ("Colombia", 900, 5000, 0, "900", "5,000"),
            ("Germany", 700, 8000, 1, "700", "8,000"),
        ],
    }
    assert reports.unpivot_reports(tables).count() == 2 + 4 + 5 + 4


def test_corrected_city_matching_includes_india_and_avoids_double_counting(
    spark, inputs, paths, tmp_path
):
    report_tables = reporting.load_and_report(
        spark,
        "admin",
        "API",
        cities_path=str(inputs / "cities.csv"),
        output_path=str(tmp_path / "out"),
        **paths,
    )
    assert rows(report_tables["vaccination"], "country", "value", "population") == [
        ("Colombia", 900, 50882891),
        ("Germany", 700, 83783942),
    ]
    match_config = geo.CityMatchConfig(round_facts=True, one_city_per_cell=True)
    reporting.run_reports(
        spark,
        paths["table_path"],
        str(inputs / "cities.csv"),
        str(tmp_path / "out"),
        None,
        match_config,
    )
    vaccination = read_table(spark, str(tmp_path / "out" / "vaccination"))
    assert rows(vaccination, "country", "value") == [
        ("Colombia", 900),
        ("Germany", 600),
        ("India", 7000),
    ]


def test_malformed_date_fails_only_reports_that_use_it(spark, inputs, cities, tmp_path):
    ignored = [
        make_fact(date="soon", value=0.0),
        make_fact(date="soon", indicator=VACCINATED),
        make_fact(),
    ]
    assert (
        reports.cases_by_date(
            reports.report_totals(stored(spark, ignored), cities)
        ).count()
        == 1
    )
    facts = stored(spark, [make_fact(date="soon")])
    assert reports.cases_by_sex(reports.report_totals(facts, cities)).count() == 1
    with pytest.raises(PySparkException, match="soon"):
        geo.enrich_facts(facts, cities).collect()
    Table(spark, tmp_path / "facts").replace(facts)
    with pytest.raises(LoadError):
        reporting.run_reports(
            spark,
            str(tmp_path / "facts"),
            str(inputs / "cities.csv"),
            str(tmp_path / "out"),
        )
    assert not Table(spark, tmp_path / "out" / "by_sex").exists()


@pytest.mark.parametrize("user_id", ["guest", "Admin", "admin ", None])
def test_unauthorized_users_are_denied_before_extract(spark, paths, tmp_path, user_id):
    with pytest.raises(PermissionError):
        etl.run_process(spark, "load", user_id, "API", **paths)
    assert not (tmp_path / "facts").exists()
    log = read_run_log(spark, paths["log_path"])
    assert rows(log, "stage", "status", "user_id") == [("load", "denied", user_id)]
    assert rows(monitoring.count_denied_loads(log), "user_id", "n_denied") == [
        (user_id, 1)
    ]


def test_extract_and_transform_do_not_write_table(spark, paths, tmp_path):
    assert list(etl.run_process(spark, "extract", "guest", "API", **paths).tables) == [
        "wide"
    ]
    assert (
        etl.run_process(spark, "transform", "guest", "API", **paths)
        .tables["facts"]
        .count()
        == 35
    )
    assert not (tmp_path / "facts").exists()
    with pytest.raises(ValueError, match="Unknown process"):
        etl.run_process(spark, "unknown", "admin", "API", **paths)


def test_failed_load_preserves_table_and_rerun_overwrites_it(spark, paths):
    etl.run_process(spark, "etl", "admin", "API", **paths)
    table = Table(spark, paths["table_path"])
    failing_df = (
        table.read()
        .select(*FACT_COLUMNS)
        .withColumn("value", raise_error("made to fail").cast("double"))
    )
    with pytest.raises(LoadError):
        etl.load(
            Run(spark, "user_123", "API", paths["log_path"]), failing_df, table.path
        )
    assert rows(table.read().groupBy("user_id").count()) == [("admin", 35)]

    etl.run_process(spark, "etl", "user_123", "API", **paths)
    assert rows(table.read().groupBy("user_id").count()) == [("user_123", 35)]
    log = read_run_log(spark, paths["log_path"])
    assert rows(
        log.filter("user_id = 'user_123'"), "stage", "status", "n_rows", "n_cols"
    ) == [
        ("extract", "ok", 8, 9),
        ("load", "failed", None, None),
        ("load", "ok", 35, 12),
        ("transform", "ok", 35, 6),
    ]
    (failed_run,) = monitoring.unfinished_runs(log).collect()
    assert (
        failed_run.last_status == "failed"
        and failed_run.recovered_at > failed_run.stopped_at
    )


def test_load_supports_schema_evolution_and_explicit_timestamp(spark, tmp_path):
    run = Run(spark, "admin", "API")
    load_time = datetime(2021, 9, 1, tzinfo=UTC)
    facts = stored(spark, [make_fact(value=float("nan"))]).select(*FACT_COLUMNS)
    etl.load(run, facts.withColumn("variable", lit("old")), str(tmp_path))
    loaded_df = etl.load(
        run, facts.withColumn("unit", lit("people")), str(tmp_path), at=load_time
    )
    actual_df = loaded_df.select("variable", "unit", "value", unix_seconds("commit_dt"))
    assert rows(actual_df) == [(None, "people", None, load_time.timestamp())]


def test_extract_fails_on_row_with_too_many_fields(spark, tmp_path):
    (tmp_path / "wide.csv").write_text("location_key,date\na,b,c\n")
    with pytest.raises(SourceError, match="malformed"):
        etl.extract(Run(spark, "admin", "API"), str(tmp_path))


def test_large_csv_is_split_across_tasks_when_multiline_is_disabled(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 1000})
    lines = [
        "location_key,date,latitude,longitude,a",
        *(f'k{n},d,1,2,"{n}"' for n in range(500)),
    ]
    (tmp_path / "wide.csv").write_text("\n".join(lines))
    run = Run(spark, "admin", "API")
    wide_df = etl.extract(run, str(tmp_path), multiline=False)
    assert wide_df.select(spark_partition_id()).distinct().count() > 5
    assert rows(etl.transform(run, wide_df), "value") == [(n,) for n in range(500)]


def test_non_null_facts_are_clustered_by_indicator_within_files(spark, tmp_path):
    lines = [
        "location_key,date,latitude,longitude,a,b,c",
        *(f"k{n},d,1,2,{n}.1,,{n}.2" for n in range(50)),
    ]
    (tmp_path / "wide.csv").write_text("\n".join(lines))
    paths = {
        "snapshot_path": str(tmp_path / "wide.csv"),
        "table_path": str(tmp_path / "facts"),
    }
    facts = etl.run_process(spark, "etl", "admin", "API", **paths).tables["stored"]
    rows_by_file = itertools.groupby(
        facts.select(input_file_name(), "indicator").collect(), key=lambda row: row[0]
    )
    for _, file_rows in rows_by_file:
        indicator_runs = [
            name for name, _ in itertools.groupby(row.indicator for row in file_rows)
        ]
        assert len(indicator_runs) == len(set(indicator_runs))


def test_cli_end_to_end(spark, inputs, small_dir, tmp_path, capsys):
    def run_cli(command: str) -> int:
        return cli.main(command.split(), spark)

    load_command = f"load --snapshot {inputs}/wide.csv --table {tmp_path}/facts --source API --user"
    assert run_cli(f"{load_command} guest") == 1
    assert "may not replace" in capsys.readouterr().err
    assert run_cli(f"--show 0 {load_command} admin") == 0
    assert run_cli(f"--show 0 {load_command} admin --single-line") == 0
    assert run_cli(f"clean --table {tmp_path}/facts --output {tmp_path}/split") == 0
    assert (
        sum(
            read_table(spark, f"{tmp_path}/split/{name}").count()
            for name in ("clean", "quarantine")
        )
        == 35
    )
    assert run_cli(f"backup --table {tmp_path}/facts --backup {tmp_path}/backup") == 0
    assert run_cli(f"restore --table {tmp_path}/again --backup {tmp_path}/backup") == 0
    assert (
        run_cli(
            f"reports --table {tmp_path}/again --cities {inputs}/cities.csv --output {tmp_path}/out"
        )
        == 0
    )
    assert "50,882,891" in capsys.readouterr().out
    assert run_cli("queries") == 0 and "preview_rows: " in capsys.readouterr().out
    assert (
        run_cli(f"query preview_rows --data {small_dir} --output {tmp_path}/preview")
        == 0
    )
    assert read_table(spark, f"{tmp_path}/preview").count() == 5
