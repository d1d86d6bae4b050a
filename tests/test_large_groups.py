"""Test the code paths for groups too large for one task by forcing them on small inputs."""

from __future__ import annotations

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, repeat, spark_partition_id

from epiloom.operators import changes, cleaning, monitoring
from epiloom.operators.membership import (
    resolve_entitlements,
    resolve_nested_memberships,
)
from epiloom.operators.ordering import with_running_count_and_next
from epiloom.operators.profile import describe_numeric
from epiloom.operators.quantiles import exact_quantiles
from epiloom.operators.scaling import (
    broadcast_if_small,
    join_lookup,
    repartition_small_scan,
)
from epiloom.plans import maintenance_sql, monitoring_sql
from epiloom.sources.dataset import read_named
from epiloom.sources.inline import create_inline_df
from tests.building import make_fact, stored
from tests.comparing import assert_equals_sql, get_physical_plan, rows

QUANTILES = {"least": 0.0, "q25": 0.25, "q50": 0.5, "q95": 0.95, "most": 1.0}


@pytest.mark.parametrize("task_rows", [3, 1_000_000])
def test_quantiles_match_numpy(spark, task_rows):
    rng = random.Random(1)
    groups = {
        "narrow": [1.6e9 + rng.random() * 1e-3 for _ in range(3000)],
        "adjacent": [1 + n * 2.0**-52 for n in range(200)],
        "wide": [
            rng.choice([-1, 1]) * 10.0 ** rng.uniform(-320, 300) for _ in range(1000)
        ],
        "hot": [5.0] * 2000 + [0.0, -0.0, *(rng.gauss(5, 0.01) for _ in range(1000))],
        "single": [3.0],
        None: [1.0, 2.0],
    }
    data = [
        (key, value)
        for key, values in groups.items()
        for value in [*values, None, math.nan]
    ]
    df = create_inline_df(
        spark, [*data, ("empty", None)], "k string, v double"
    ).repartition(5)
    actual = {
        key: quantiles
        for key, *quantiles in exact_quantiles(
            df, ["k"], "v", QUANTILES, task_rows=task_rows
        ).collect()
    }
    assert actual == {
        key: pytest.approx(
            np.quantile(values, list(QUANTILES.values())), rel=1e-15, abs=0
        )
        for key, values in groups.items()
    }


def test_quantiles_handle_weights_and_infinities(spark):
    df = create_inline_df(
        spark, [(-math.inf, 1), (1.0, 2), (1.01, 4), (math.inf, 2)], "v double, n int"
    )
    quantiles_df = exact_quantiles(df, [], "v", QUANTILES, weight="n")
    assert rows(quantiles_df) == [(-math.inf, 1.0, 1.01, math.inf, math.inf)]


@pytest.mark.parametrize("hot_rows", [40, 1_000_000])
def test_running_count_and_next_value_across_chunks(spark, hot_rows):
    rng = random.Random(2)
    group_sizes = {"hot": 600, None: 200, "cold": 7}
    # Non-null items are sparse, so the next one is often several chunks ahead.
    items = {
        key: [n if rng.random() < 0.02 else None for n in range(size)]
        for key, size in group_sizes.items()
    }
    data = [
        (key, n, item)
        for key, group_items in items.items()
        for n, item in enumerate(group_items)
    ]
    df = create_inline_df(
        spark, rng.sample(data, len(data)), "k string, n int, item int"
    )
    result_df = with_running_count_and_next(
        df, ["k"], ["n"], col("n") % 3 == 0, col("item"), hot_rows
    )
    assert result_df.count() == len(data)
    assert set(rows(result_df)) == {
        (
            key,
            n,
            item,
            n // 3 + 1,
            next((later for later in items[key][n + 1 :] if later is not None), None),
        )
        for key, n, item in data
    }


def test_version_history_with_skewed_keys(spark, awkward_dir):
    history = changes.build_version_history(
        read_named(spark, awkward_dir, "fact_changes"), hot_rows=3
    )
    assert_equals_sql(history, awkward_dir, maintenance_sql.FACT_HISTORY)


def test_unfinished_runs_with_skewed_source(spark, awkward_dir):
    unfinished_df = monitoring.unfinished_runs(
        read_named(spark, awkward_dir, "run_log"), hot_rows=8
    )
    assert_equals_sql(unfinished_df, awkward_dir, monitoring_sql.UNFINISHED_RUNS)


def test_sigma_clipping_stays_accurate_after_removing_extreme_outliers(spark):
    inliers = [1e9 + n % 7 / 8 for n in range(300)]
    facts = stored(
        spark, [make_fact(value=value) for value in [*inliers, 1e150, 1e80, -1e20]]
    )
    (stats,) = cleaning.sigma_clipped_stats(facts).collect()
    assert (stats.rounds, stats.n_kept, stats.n_removed) == (3, 300, 3)
    assert stats.std == pytest.approx(statistics.stdev(inliers), rel=1e-12)


def test_broadcasts_only_when_measured_size_is_below_threshold(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.epiloom.broadcastBytes": 10_000,
        }
    )

    def get_join_plan(text_length: int) -> str:
        lookup = spark.range(10).withColumn("text", repeat(lit("x"), text_length))
        return get_physical_plan(
            spark.range(100).join(broadcast_if_small(lookup), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(
        10
    ) and "Broadcast" not in get_join_plan(10_000)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, no_broadcasts, how):
    # A quarter of the rows each: a hot key in the lookup, a hot key not in it, low-frequency keys and nulls.
    join_key = expr(
        "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN -2 WHEN 2 THEN id % 100 END"
    )
    large_df = spark.range(2000, numPartitions=16).withColumn("key", join_key)
    lookup = create_inline_df(
        spark,
        [(-1, "a"), (-1, "b"), (2, "c"), (None, "d"), (7, "e")],
        "key bigint, name string",
    )
    assert rows(join_lookup(large_df, lookup, ["key"], how)) == rows(
        large_df.join(lookup, "key", how)
    )


def test_join_distributes_hot_key_across_tasks(spark, no_broadcasts, settings):
    settings({"spark.sql.adaptive.enabled": False})
    large_df = spark.range(3000, numPartitions=64).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    joined = join_lookup(large_df, spark.range(3000).toDF("key"), ["key"])
    hot_rows_per_task = (
        joined.select("key", spark_partition_id().alias("task"))
        .groupBy("task", "key")
        .count()
    )
    assert (
        joined.count() == 3000
        and hot_rows_per_task.agg(F.max("count")).first()[0] < 500
    )


def test_large_group_joins_to_grants_and_parents_are_salted(spark, no_broadcasts):
    users = spark.range(300, numPartitions=16).selectExpr(
        "'user_' || id AS principal",
        "IF(id % 3 = 0, 'staff', 'team_' || id) AS group_name",
    )
    parents = create_inline_df(
        spark, [("staff", "analysts"), ("analysts", "auditors")], users.schema.toDDL()
    )
    grants = [
        ("staff", "region", "SP"),
        ("staff", "region", "SP"),
        ("staff", "key", "k"),
        ("team_1", "region", "RJ"),
    ]
    grants = create_inline_df(
        spark, grants, "group_name string, grant_type string, target string"
    )
    staff = [f"user_{n}" for n in range(0, 300, 3)]

    entitlements = resolve_entitlements(users, grants, "region", "region")
    memberships = resolve_nested_memberships(users.union(parents))
    assert "salt" in get_physical_plan(entitlements) and "salt" in get_physical_plan(
        memberships
    )
    assert rows(entitlements) == sorted(
        [("user_1", "RJ"), *((user, "SP") for user in staff)]
    )
    auditors = rows(memberships.filter("group_name = 'auditors'"), "principal", "depth")
    assert auditors == sorted(
        [("analysts", 1), ("staff", 2), *((user, 3) for user in staff)]
    )


def test_scan_with_enough_partitions_is_not_shuffled(spark):
    assert "Exchange" not in get_physical_plan(
        repartition_small_scan(spark.range(100, numPartitions=64))
    )


def test_single_row_group_is_repartitioned_even_if_file_is_split(
    spark, settings, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    spark.range(10_000, numPartitions=1).write.parquet(str(tmp_path / "one"))
    settings(
        {
            "spark.sql.files.openCostInBytes": 0,
            "spark.sql.files.minPartitionNum": max(cores - 1, 1),
        }
    )
    partition_ids = repartition_small_scan(
        spark.read.parquet(str(tmp_path / "one"))
    ).select(spark_partition_id())
    assert partition_ids.distinct().count() == cores


def test_describe_numeric_handles_constant_null_and_varying_columns(spark):
    df = create_inline_df(
        spark,
        [(7.0, None, n) for n in (1.0, 2.0, 4.0)],
        "same double, none double, varying double",
    )
    expected = {
        "none": (0, None, None, None),
        "same": (3, 7.0, 7.0, 7.0),
        "varying": (3, 1.5, 2.0, 3.0),
    }
    for columns in (["same", "none", "varying"], ["none", "same"]):
        actual = rows(
            describe_numeric(df, columns), "column_name", "n", "q25", "q50", "q75"
        )
        assert actual == [(name, *expected[name]) for name in sorted(columns)]
