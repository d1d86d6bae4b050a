"""Test that multi-step jobs tolerate executor loss by keeping only recomputable state on executors."""

from __future__ import annotations

import pytest

from epiloom.sources.table import Table
from tests.comparing import assert_equals_sql
from tests.test_named_queries import QUERIES, get_query_sql


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks to simulate losing every executor."""
    sc = spark.sparkContext
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in sc._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.fixture
def losses(spark, monkeypatch) -> list[str]:
    """Simulate executor loss after every checkpoint and write, and return a list that records those calls."""
    calls = []

    def inject_loss_after(cls: type, method_name: str) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(*args, **kwargs):
            result = original_method(*args, **kwargs)
            simulate_executor_loss(spark)
            calls.append(method_name)
            return result

        monkeypatch.setattr(cls, method_name, wrapper)

    inject_loss_after(type(spark.range(0)), "checkpoint")
    inject_loss_after(Table, "stage")
    return calls


@pytest.mark.parametrize(
    "name",
    [
        "transform_wide_to_long",
        "clean_facts",
        "flag_anomalies",
        "apply_change_feed",
        "nested_group_membership",
        "geo_hotspot_clusters",
        "stream_feed_ingest",
    ],
)
def test_query_recovers_from_executor_loss_between_steps(
    spark, awkward_dir, losses, name
):
    assert_equals_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, get_query_sql(name)
    )
    assert losses
