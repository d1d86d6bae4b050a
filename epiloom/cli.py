"""Command-line interface. See ``python -m epiloom --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from epiloom.errors import EpiloomError
from epiloom.jobs import (
    backup,
    corrections,
    etl,
    incremental,
    maintenance,
    reporting,
    secrecy,
)
from epiloom.jobs.guarded_reads import process_access_requests
from epiloom.jobs.sql_access import PolicySchema
from epiloom.operators.encryption import Keyring
from epiloom.operators.geo import CityMatchConfig
from epiloom.operators.policies import POLICY_NAMES
from epiloom.plans import discover_queries
from epiloom.session import build_session
from epiloom.sources.csv_files import read_drop_lines, read_population
from epiloom.sources.csv_ranges import SPLIT_BYTES
from epiloom.sources.dataset import read_named, session_for_paths, stream_table
from epiloom.sources.table import Table, read_table
from epiloom.streaming import views
from epiloom.streaming.corrected import CorrectedReport
from epiloom.streaming.following import follow_named
from epiloom.streaming.ingest import DropIngest

_MAX_DISPLAY_COLUMNS = 12
_OPTION_HELP = {
    "snapshot": "wide CSV files",
    "table": "the stored table",
    "user": "who loads",
    "source": "where the data came from",
    "cities": "CSV files of cities",
    "folder": "where drops land",
    "changes": "Parquet files of corrections",
    "backup": "the backup table",
    "data": "a folder of <table>.parquet",
    "output": "folder for the tables that are written",
    "where": "a condition in SQL, such as 'value < 0'",
    "keys": "a local folder with a <name>.key in hexadecimal for each key",
    "key": "name of the key to encrypt with",
    "old-key": "name of the key to retire",
    "schema": "name of a schema in the catalog",
    "location": "a lasting folder for the schema",
    "members": "Parquet files of principal and group_name",
    "requests": "Parquet files of access events",
    "audit-log": "the table that records every request",
    "parquet": "existing Parquet files, which are never changed",
}
# Maps each streaming view's name to its source table in the data folder and its factory function.
_STREAMING_VIEWS = {
    "facts": ("fact_changes", views.current_facts),
    "quality": ("fact_changes", views.quality_counts),
    "alerts": ("access_log", views.denied_alerts),
    "runs": ("run_log", views.run_states),
    "totals": ("stored_facts", views.country_totals),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return 0 on success, or print the error and return 1 if the job is rejected or fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("epiloom").setLevel(logging.INFO)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        _show_tables(
            args.run(spark or build_session(args.master), args) or {}, args.show
        )
    except (EpiloomError, AnalysisException, PermissionError, ValueError) as error:
        print(f"epiloom: {error}", file=sys.stderr)
        if error.__cause__:
            print(*str(error.__cause__).splitlines()[:2], sep="\n", file=sys.stderr)
        return 1
    return 0


def _run_process_command(
    spark: SparkSession, args: argparse.Namespace
) -> Mapping[str, DataFrame]:
    paths = {
        "snapshot_path": args.snapshot,
        "table_path": args.table,
        "log_path": args.log,
    }
    read_options = {
        "multiline": not args.single_line,
        "split_bytes": args.split_bytes,
        "infer_types": args.infer_types,
    }
    result = etl.run_process(
        spark,
        args.command,
        args.user,
        args.source,
        table_format=args.format,
        **paths,
        **read_options,
    )
    return result.tables


def _run_reports_command(
    spark: SparkSession, args: argparse.Namespace
) -> Mapping[str, DataFrame]:
    population_df = read_population(spark, args.population) if args.population else None
    match_config = CityMatchConfig(args.round_facts, args.one_city_per_cell)
    return reporting.run_reports(
        spark,
        args.table,
        args.cities,
        args.output,
        population_df,
        match_config,
        args.format,
    )


def _run_ingest_command(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest = DropIngest(spark, args.output, args.user, args.source)
    ingest.follow_folder(args.folder, args.every).awaitTermination()


def _run_load_drops_command(spark: SparkSession, args: argparse.Namespace) -> None:
    incremental.load_new_files(
        Table(spark, args.table),
        read_drop_lines(spark, args.folder),
        args.user,
        args.log,
    )


def _run_follow_corrections_command(
    spark: SparkSession, args: argparse.Namespace
) -> Mapping[str, DataFrame] | None:
    cities_df = read_named(spark, args.data, "gazetteer")
    job = CorrectedReport(
        Table(spark, args.table), Table(spark, args.output), cities_df
    )
    if not args.every:
        return {
            "report": job.catch_up(
                stream_table(spark, args.data, "fact_changes", follower=args.output)
            )
        }
    follow_named(spark, args.data, "fact_changes", job.follow, args.output, args.every)


def _run_watch_command(
    spark: SparkSession, args: argparse.Namespace
) -> Mapping[str, DataFrame] | None:
    source_name, make_view = _STREAMING_VIEWS[args.name]
    lookup_dfs = (
        [read_named(spark, args.data, "gazetteer")] if args.name == "totals" else []
    )
    if not args.every:
        stream_df = stream_table(spark, args.data, source_name, follower=args.output)
        return {args.name: make_view(stream_df, *lookup_dfs, args.output).catch_up()}

    def start_query(stream_df: DataFrame, interval: str | None) -> StreamingQuery:
        return make_view(stream_df, *lookup_dfs, args.output).start(interval)

    follow_named(spark, args.data, source_name, start_query, args.output, args.every)


def _run_adopt_command(spark: SparkSession, args: argparse.Namespace) -> None:
    Table(spark, args.table).adopt(args.parquet)


def _run_update_command(spark: SparkSession, args: argparse.Namespace) -> None:
    assignments = {column: expr(value) for column, value in args.set}
    maintenance.update_where(Table(spark, args.table), expr(args.where), assignments)


def _run_delete_command(spark: SparkSession, args: argparse.Namespace) -> None:
    maintenance.delete_where(Table(spark, args.table), expr(args.where))


def _run_merge_command(spark: SparkSession, args: argparse.Namespace) -> None:
    spark = session_for_paths(spark, args.table, args.changes)
    corrections.merge_upserts(Table(spark, args.table), read_table(spark, args.changes))


def _run_correct_command(spark: SparkSession, args: argparse.Namespace) -> None:
    spark = session_for_paths(spark, args.table, args.changes)
    corrections.apply_change_feed(
        Table(spark, args.table), read_table(spark, args.changes)
    )


def _run_clean_command(spark: SparkSession, args: argparse.Namespace) -> None:
    spark = session_for_paths(spark, args.table)
    clean_table, quarantine_table = (
        Table(spark, f"{args.output}/{name}") for name in ("clean", "quarantine")
    )
    maintenance.split_clean(
        read_table(spark, args.table), clean_table, quarantine_table
    )


def _run_backup_command(spark: SparkSession, args: argparse.Namespace) -> None:
    backup.create_backup(Table(spark, args.table), Table(spark, args.backup))


def _run_restore_command(spark: SparkSession, args: argparse.Namespace) -> None:
    backup_table = Table(spark, args.backup)
    backup.restore(
        backup_table, Table(spark, args.table), backup_table.version(args.version)
    )


def _run_unused_command(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in Table(spark, args.table).unused_folders():
        print(folder)


def _run_encrypt_command(spark: SparkSession, args: argparse.Namespace) -> None:
    table = Table(spark, args.table)
    target_table = args.into and Table(spark, args.into)
    secrecy.encrypt_table(
        table,
        Keyring.from_folder(args.keys),
        args.key,
        expr(args.where),
        into=target_table,
    )


def _run_rotate_key_command(spark: SparkSession, args: argparse.Namespace) -> None:
    table = Table(spark, args.table)
    target_table = args.into and Table(spark, args.into)
    secrecy.rotate_key(
        table, Keyring.from_folder(args.keys), args.old_key, args.key, target_table
    )


def _run_retire_key_command(spark: SparkSession, args: argparse.Namespace) -> None:
    secrecy.retire_key(Table(spark, args.table), Keyring({}), args.old_key)


def _keys(spark: SparkSession, args: argparse.Namespace) -> None:
    table = Table(spark, args.table)
    for usage in (
        secrecy.get_key_usage(table).orderBy("state", "folder", "key_name").collect()
    ):
        print(
            usage.state,
            usage.key_name or "(clear)",
            usage.n_rows,
            usage.folder,
            sep="\t",
        )
    for name in secrecy.retired_keys(table.version()):
        print("retired", name, sep="\t")


def _run_install_policies_command(
    spark: SparkSession, args: argparse.Namespace
) -> None:
    schema = PolicySchema(spark, args.schema, args.location).install(
        read_table(spark, args.members)
    )
    for view_name, table in args.offer:
        print(schema.offer(view_name, table, args.policy))


def _run_answer_command(
    spark: SparkSession, args: argparse.Namespace
) -> Mapping[str, DataFrame]:
    requests_df = read_table(spark, args.requests)
    table = Table(spark, args.table)
    audit_log = Table(spark, args.audit_log)
    members_df, grants_df = (
        read_named(spark, args.data, name) for name in ("group_members", "group_grants")
    )
    return {
        "answers": process_access_requests(
            requests_df,
            table,
            members_df,
            grants_df,
            Keyring.from_folder(args.keys),
            audit_log,
        )
    }


def _run_query_command(
    spark: SparkSession, args: argparse.Namespace
) -> Mapping[str, DataFrame]:
    queries = discover_queries()
    if args.name not in queries:
        raise ValueError(
            f"Unknown query {args.name!r}; the command 'queries' lists them."
        )
    result_df = queries[args.name](spark, args.data)
    if args.output:
        table = Table(spark, args.output)
        result_df = table.read(table.replace(result_df))
    return {args.name: result_df}


def _show_tables(tables: Mapping[str, DataFrame], n_rows: int) -> None:
    if n_rows:
        for name, df in tables.items():
            print(name)
            df.drop(*df.columns[_MAX_DISPLAY_COLUMNS:]).show(n_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="epiloom", description="Load and report on health indicators."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print of each result"
    )
    parser.set_defaults(
        snapshot=None,
        table=None,
        user=None,
        source=None,
        single_line=False,
        format="parquet",
    )
    parser.set_defaults(infer_types=False, split_bytes=SPLIT_BYTES)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, handler: Callable | None, *required: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in required:
            sub.add_argument(f"--{option}", required=True, help=_OPTION_HELP[option])
        sub.set_defaults(run=handler)
        return sub

    load_options = ("snapshot", "table", "user", "source")
    for name, help_text, required in (
        ("extract", "read and validate a snapshot", ["snapshot"]),
        ("transform", "reshape a snapshot into long facts", ["snapshot"]),
        ("load", "replace the stored table with a snapshot's facts", load_options),
        ("etl", "the same as load, showing every stage's table", load_options),
        ("summary", "profile the stored table", ["table"]),
    ):
        sub = add_command(name, help_text, _run_process_command, *required)
        sub.add_argument("--log", help="folder of the run log")
        if "snapshot" in required:
            sub.add_argument(
                "--single-line",
                action="store_true",
                help="no cell spans lines, which saves a scan",
            )
            sub.add_argument(
                "--split-bytes",
                type=int,
                default=SPLIT_BYTES,
                help="the most of a file per task",
            )
        if name == "extract":
            sub.add_argument(
                "--infer-types",
                action="store_true",
                help="work out each column's type from its cells",
            )
        if "table" in required:
            sub.add_argument(
                "--format",
                default="parquet",
                help="of the table: parquet, or delta with its connector",
            )

    sub = add_command(
        "reports",
        "write the four reports",
        _run_reports_command,
        "table",
        "cities",
        "output",
    )
    sub.add_argument(
        "--population", help="CSV of country and population; default: a built-in list"
    )
    sub.add_argument(
        "--format", default="parquet", help="of the table: any that the session reads"
    )
    sub.add_argument(
        "--round-facts", action="store_true", help="round the facts' coordinates too"
    )
    sub.add_argument(
        "--one-city-per-cell", action="store_true", help="never count a fact twice"
    )

    sub = add_command(
        "ingest",
        "load CSV drops as they arrive",
        _run_ingest_command,
        "folder",
        "output",
        "user",
        "source",
    )
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    sub = add_command(
        "load-drops",
        "fold the new CSV drops into the table",
        _run_load_drops_command,
        "folder",
        "table",
        "user",
    )
    sub.add_argument("--log", help="folder of the run log")
    help_text = "apply the corrections that have arrived, and renew the country report"
    sub = add_command(
        "follow-corrections",
        help_text,
        _run_follow_corrections_command,
        "data",
        "table",
        "output",
    )
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    sub = add_command(
        "watch", "keep a live table current", _run_watch_command, "data", "output"
    )
    sub.add_argument("name", choices=_STREAMING_VIEWS)
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    add_command(
        "adopt",
        "start a table from existing Parquet files",
        _run_adopt_command,
        "table",
        "parquet",
    )
    sub = add_command(
        "update",
        "assign columns in the rows that match",
        _run_update_command,
        "table",
        "where",
    )
    sub.add_argument(
        "--set", nargs=2, action="append", required=True, metavar=("COLUMN", "SQL")
    )
    add_command(
        "delete", "remove the rows that match", _run_delete_command, "table", "where"
    )
    add_command(
        "merge",
        "merge upserts into the table by key",
        _run_merge_command,
        "table",
        "changes",
    )
    add_command(
        "correct",
        "apply a feed of upserts and deletes",
        _run_correct_command,
        "table",
        "changes",
    )
    add_command(
        "clean",
        "split the table into clean facts and a quarantine",
        _run_clean_command,
        "table",
        "output",
    )
    add_command(
        "backup", "make a verified backup", _run_backup_command, "table", "backup"
    )
    sub = add_command(
        "restore", "restore a backup", _run_restore_command, "table", "backup"
    )
    sub.add_argument("--version", type=int, help="default: the newest backup")
    add_command(
        "unused",
        "list the folders of old versions, which may be removed",
        _run_unused_command,
        "table",
    )

    for sub in (
        add_command(
            "encrypt",
            "encrypt the sensitive text where rows match",
            _run_encrypt_command,
            "table",
            "keys",
            "key",
            "where",
        ),
        add_command(
            "rotate-key",
            "move encrypted rows to another key",
            _run_rotate_key_command,
            "table",
            "keys",
            "old-key",
            "key",
        ),
    ):
        sub.add_argument(
            "--into", help="write a new table, which then holds none of the old content"
        )

    add_command(
        "retire-key",
        "bar a key that no file of the table needs any more",
        _run_retire_key_command,
        "table",
        "old-key",
    )
    add_command(
        "keys",
        "list which folders hold rows under which key, and the retired keys",
        _keys,
        "table",
    )

    help_text = (
        "put the policies and the mask into the catalog, bound to a stored membership"
    )
    sub = add_command(
        "install-policies",
        help_text,
        _run_install_policies_command,
        "schema",
        "location",
        "members",
    )
    sub.add_argument(
        "--offer",
        nargs=2,
        action="append",
        default=[],
        metavar=("VIEW", "TABLE"),
        help="mask a table",
    )
    sub.add_argument(
        "--policy", choices=POLICY_NAMES, help="let the views filter their rows too"
    )
    help_text = "answer requests for secured records by the grants, and log them"
    add_command(
        "answer",
        help_text,
        _run_answer_command,
        "requests",
        "table",
        "data",
        "keys",
        "audit-log",
    )

    add_command("queries", "list the named queries", None)
    sub = add_command("query", "run a named query", _run_query_command, "data")
    sub.add_argument("name")
    sub.add_argument("--output", help="table to write the result to")
    return parser
