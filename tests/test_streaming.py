"""Live tables end up the same however rows arrive, and wherever the stream is stopped."""

from __future__ import annotations

import os
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from epiloom.operators.feeds import FeedFiles
from epiloom.plans import live_sql
from epiloom.schema import FACT_COLUMNS
from epiloom.session import STATE_STORE_PROVIDER_KEY
from epiloom.sources.dataset import read_named, stream_table
from epiloom.sources.table import Table
from epiloom.streaming import views
from epiloom.streaming.ingest import DropIngest
from epiloom.streaming.live_table import compact
from tests.awkward_tables import to_arrow_table
from tests.building import LOAD_TIME
from tests.comparing import assert_same_rows, connect_duckdb, rows

VIEWS = {
    "fact_changes, current": (views.current_facts, live_sql.STREAM_UPSERT_FACTS),
    "fact_changes, quality": (views.quality_counts, live_sql.STREAM_QUALITY_MONITOR),
    "access_log, alerts": (views.denied_alerts, live_sql.STREAM_DENIED_ALERTS),
    "run_log, states": (views.run_states, live_sql.STREAM_RUN_STATUS),
    "stored_facts, totals": (views.country_totals, live_sql.STREAM_COUNTRY_TOTALS),
}


@pytest.fixture
def crash(monkeypatch):
    """Make the stream die once, just before or after the table at ``path`` is published."""

    def arrange(path: str, after: bool) -> None:
        publish = Table.publish

        def dying(table, *args, **kwargs):
            if table.path != path:
                return publish(table, *args, **kwargs)
            monkeypatch.setattr(Table, "publish", publish)
            if after:
                publish(table, *args, **kwargs)
            raise RuntimeError("made to crash")

        monkeypatch.setattr(Table, "publish", dying)

    return arrange


@pytest.mark.parametrize("case", VIEWS)
def test_shuffled_arrivals_with_crashes_and_compaction(
    spark, awkward_dir, tmp_path, settings, crash, case
):
    settings({"spark.sql.shuffle.partitions": 2})
    name, (make_view, sql) = case.split(",")[0], VIEWS[case]
    source = pq.read_table(f"{awkward_dir}/{name}.parquet")
    order = random.Random(6).sample(range(source.num_rows), source.num_rows)
    (tmp_path / f"{name}.parquet").mkdir()

    def catch_up():
        cities = (
            [read_named(spark, awkward_dir, "gazetteer")]
            if name == "stored_facts"
            else []
        )
        view = make_view(
            stream_table(spark, str(tmp_path), name), *cities, str(tmp_path / "live")
        )
        view.table.compact_after = 2
        return view.catch_up()

    for part, crash_after in enumerate([None, True, False, None]):
        pq.write_table(
            source.take(order[part::4]),
            tmp_path / f"{name}.parquet" / f"{part}.parquet",
        )
        if crash_after is None:
            result = catch_up()
        else:
            crash(str(tmp_path / "live"), crash_after)
            with pytest.raises(StreamingQueryException, match="made to crash"):
                catch_up()

    expected = connect_duckdb(awkward_dir).sql(sql).to_arrow_table()
    assert_same_rows(result.select(*expected.column_names).toArrow(), expected)
    assert len(Table(spark, tmp_path / "live").version().folders) == 2


def test_compaction_merges_in_tiers_and_catches_up(spark, tmp_path):
    table, folder_counts = Table(spark, tmp_path), []
    for batch in range(10):
        table.append(spark.range(batch, batch + 1, numPartitions=1))
        # The third merge is missed, as if the stream had been stopped just before it.
        if batch != 8:
            compact(table, after=3)
        folder_counts.append(len(table.version().folders))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 5, 1]
    assert rows(table.read()) == [(batch,) for batch in range(10)]


def test_promised_lateness_bounds_the_state(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": 2})
    (tmp_path / "access_log.parquet").mkdir()
    view = views.denied_alerts(
        stream_table(spark, str(tmp_path), "access_log"),
        str(tmp_path / "live"),
        threshold=1,
        lateness="2 days",
    )

    def deliver(number: int, days: list[int]) -> list[int]:
        """Refusals on the given days, with the day as their id; returns the sizes of the states."""
        times = {day: LOAD_TIME + timedelta(days=day) for day in days}
        events = [
            (day, time, time, "ana", "read", 1, None, "denied")
            for day, time in times.items()
        ]
        pq.write_table(
            to_arrow_table("access_log", events),
            tmp_path / "access_log.parquet" / f"{number}.parquet",
        )
        query = view.table.follow(view.updates)
        query.awaitTermination()
        return [state.numRowsTotal for state in query.lastProgress.stateOperators]

    deliver(1, list(range(0, 20, 2)))
    assert max(deliver(2, [17, 18, 30])) == 1
    assert rows(view.read(), "n_denied") == [(1,)] * 12


def test_drops_are_loaded_once_despite_redelivery_and_crashes(
    spark, awkward_dir, tmp_path, crash
):
    lines = pq.read_table(f"{awkward_dir}/feed_lines.parquet")
    names = sorted(set(lines["file_name"].to_pylist()))
    (tmp_path / "feed_lines.parquet").mkdir()
    ingest = DropIngest(spark, str(tmp_path / "out"), "admin", "API")

    def catch_up():
        ingest.follow_lines(
            stream_table(spark, str(tmp_path), "feed_lines", None)
        ).awaitTermination()

    deliveries = [
        (names[:2], ingest.facts),
        (names[1:8], ingest.rejects),
        (names[::-1], ingest.files),
    ]
    for number, (delivered, dying_table) in enumerate(deliveries):
        whole_files = lines.filter(
            [name in delivered for name in lines["file_name"].to_pylist()]
        )
        pq.write_table(
            whole_files, tmp_path / "feed_lines.parquet" / f"{number}.parquet"
        )
        crash(dying_table.path, after=True)
        with pytest.raises(StreamingQueryException, match="made to crash"):
            catch_up()
    catch_up()

    facts = ingest.facts.read()
    expected = (
        connect_duckdb(awkward_dir).sql(live_sql.STREAM_FEED_INGEST).to_arrow_table()
    )
    assert_same_rows(facts.select("file_name", *FACT_COLUMNS).toArrow(), expected)
    assert facts.select("record_id").distinct().count() == expected.num_rows
    assert rows(facts.select("user_id", "source").distinct()) == [("admin", "API")]
    assert ingest.files.read().count() == len(
        [name for name in names if name != "drop_11.csv"]
    )
    assert rows(ingest.waiting.read().select("file_name", "reason").distinct()) == [
        ("drop_11.csv", "no_header")
    ]


@pytest.mark.parametrize("headers_come", ["first", "last"])
def test_a_file_may_be_split_over_batches(
    spark, awkward_dir, tmp_path, settings, crash, headers_come
):
    settings({"spark.sql.shuffle.partitions": 2})
    lines = pq.read_table(f"{awkward_dir}/feed_lines.parquet")
    headers = lines.filter(pc.field("line_no") == 1)
    data = lines.filter(pc.field("line_no") > 1)
    parts = [data[::2], data[1::2], data[::3]]
    parts.insert(0 if headers_come == "first" else 2, headers)
    (tmp_path / "feed_lines.parquet").mkdir()
    for number, part in enumerate(parts):
        pq.write_table(part, tmp_path / "feed_lines.parquet" / f"{number}.parquet")
        os.utime(
            tmp_path / "feed_lines.parquet" / f"{number}.parquet", (number, number)
        )
    ingest = DropIngest(spark, str(tmp_path / "out"), "admin", "API")

    def catch_up():
        ingest.follow_lines(
            stream_table(spark, str(tmp_path), "feed_lines", batch_bytes=1)
        ).awaitTermination()

    crash(ingest.waiting.path, after=True)
    with pytest.raises(StreamingQueryException, match="made to crash"):
        catch_up()
    catch_up()
    assert ingest.files.version().notes["batch_id"] == 3
    expected = (
        connect_duckdb(awkward_dir).sql(live_sql.STREAM_FEED_INGEST).to_arrow_table()
    )
    assert_same_rows(
        ingest.facts.read().select("file_name", *FACT_COLUMNS).toArrow(), expected
    )
    at_once = (
        FeedFiles(read_named(spark, awkward_dir, "feed_lines"))
        .rejects()
        .filter("reason != 'no_header'")
    )
    assert rows(ingest.rejects.read()) == rows(at_once)


def test_state_is_kept_on_disk_unless_the_session_says_otherwise(
    spark, awkward_dir, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": 2})
    view = views.run_states(stream_table(spark, awkward_dir, "run_log"), str(tmp_path))
    query = view.table.follow(view.updates)
    query.awaitTermination()
    assert any(
        "rocksdb" in metric
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_following_a_folder_of_csv_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    ingest = DropIngest(spark, str(tmp_path / "out"), "admin", "API")
    drops = {
        "one.csv": "location_key,date,latitude,longitude,a\nXA,d,1,2,3\nxa,d,1,2,3.0\n\nxb,d,1,2,3,4\n",
        "two.csv": "b,longitude,latitude,date,location_key\r\n5,2,1,d,XA\r\n",
    }
    for name, text in drops.items():
        (landing / name).write_bytes(text.encode())
        ingest.follow_folder(str(landing)).awaitTermination()
    assert rows(ingest.facts.read(), *FACT_COLUMNS) == [
        ("xa", "d", 1, 2, "a", 3),
        ("xa", "d", 1, 2, "b", 5),
    ]
    ((file_name, *fault),) = rows(
        ingest.rejects.read(), "file_name", "line_no", "reason"
    )
    assert Path(file_name).name == "one.csv" and fault == [5, "too_many_fields"]


def test_only_permitted_users_may_ingest(spark, tmp_path):
    with pytest.raises(PermissionError):
        DropIngest(spark, str(tmp_path), "guest", "API")
