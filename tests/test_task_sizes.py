"""Grouping facts in tasks that stay small however large the table is."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import broadcast, col, repeat, sha2

from epiloom.plans import quality, steps
from epiloom.session import with_small_tasks
from tests.building import make_fact, stored


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """One file of 24 MB with 40,000 facts, each twice."""
    folder = tmp_path_factory.mktemp("facts")
    key = repeat(sha2((col("id") % 40_000).cast("string"), 256), 4)
    facts = spark.range(80_000, numPartitions=1).crossJoin(
        broadcast(stored(spark, [make_fact()]))
    )
    facts = facts.withColumns({"record_id": col("id"), "location_key": key}).drop("id")
    facts.write.option("parquet.block.size", 1 << 20).parquet(
        f"{folder}/stored_facts.parquet", compression="none"
    )
    return str(folder)


@pytest.fixture
def one_split(settings) -> None:
    """As with a table so large that Spark cuts it no finer to use all cores."""
    settings({"spark.sql.files.minPartitionNum": 1})


def test_more_input_makes_more_partitions_and_leaves_the_session_alone(spark):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    assert [
        with_small_tasks(spark, size).conf.get(setting) for size in (0, 80 << 30)
    ] == ["8", "10240"]
    assert spark.conf.get(setting, None) is None


def test_cleaning_groups_the_facts_in_small_splits(
    spark, data_dir, one_split, monkeypatch
):
    splits, split_clean = [], quality.split_clean

    def noting(facts, *tables):
        splits.append(facts.rdd.getNumPartitions())
        return split_clean(facts, *tables)

    monkeypatch.setattr(quality, "split_clean", noting)
    verdicts = quality.clean_facts(spark, data_dir).groupBy("verdict").count()
    assert (
        dict(verdicts.collect()) == {"clean": 40_000, "superseded": 40_000}
        and splits[0] >= 3
    )


def test_repeats_are_dropped_in_small_splits(spark, data_dir, one_split):
    spark.sparkContext.setJobGroup(group := "distinct facts", group)
    try:
        assert steps.distinct_rows(spark, data_dir).count() == 40_000
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    first_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(group)))
    assert tracker.getStageInfo(min(first_job.stageIds)).numTasks >= 3
