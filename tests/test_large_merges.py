"""Test merging batches of corrections that are too large to broadcast."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, concat, lit

from epiloom.jobs.corrections import MergeCounts, merge_upserts, next_record_id
from epiloom.operators.bloom import BLOOM_SETTING, might_contain, split_by_key_match
from epiloom.operators.scaling import BROADCAST_SETTING, join_lookup
from epiloom.sources.inline import create_inline_df
from epiloom.sources.table import Table
from tests.building import make_change, make_fact, feed, stored
from tests.comparing import get_physical_plan, rows


@pytest.mark.parametrize(
    ("most_bytes", "most_passed"), [(1 << 20, 0.01), (10_000, 0.2)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, settings, most_bytes, most_passed
):
    settings({BLOOM_SETTING: most_bytes})
    keys = spark.range(200_000).select("id", concat(lit("xa_"), "id").alias("key"))
    is_member = col("id") % 10 == 0
    may_be_member = might_contain(keys.filter(is_member), ["key"], 20_000)
    positive_counts = dict(
        keys.filter(may_be_member).groupBy(is_member).count().collect()
    )
    assert (
        positive_counts[True] == 20_000
        and positive_counts[False] < most_passed * 180_000
    )


@pytest.mark.parametrize(
    ("most_bytes", "wanted"),
    [(8, range(0, 900, 3)), (1 << 20, [5, 5, 7, None]), (8, [])],
)
def test_split_is_exact_regardless_of_bloom_filter_saturation(
    spark, settings, no_broadcasts, most_bytes, wanted
):
    settings({BLOOM_SETTING: most_bytes})
    data = [(n, key) for n, key in enumerate([*range(600), *[5, 6] * 200, None, None])]
    lookup = create_inline_df(spark, [(key,) for key in wanted], "key bigint")
    matched_df, unmatched_df = split_by_key_match(
        create_inline_df(spark, data, "n bigint, key bigint"), lookup, ["key"]
    )
    assert rows(matched_df) == [
        row for row in data if row[1] is not None and row[1] in wanted
    ]
    assert rows(unmatched_df) == [
        row for row in data if row[1] is None or row[1] not in wanted
    ]


def test_unmatched_rows_are_written_without_shuffle(
    spark, no_broadcasts, tmp_path, executed_plans
):
    table = Table(spark, tmp_path / "facts")
    table.replace(stored(spark, [make_fact(f"xa_{n}") for n in range(3000)]))
    merge_upserts(table, feed(spark, [make_change(1, "upsert", "new", 2.0, 1, 1)]))
    changes = feed(
        spark,
        [make_change(n, "upsert", f"xa_{n}", 9.0, 1, 1) for n in range(2950, 3010)],
    )
    executed_plans.clear()
    assert merge_upserts(table, changes) == MergeCounts(
        updated=50, inserted=10, rejected=0
    )

    # The table is scanned twice: once for candidate matches and once to write the remaining rows.
    candidate_plan, write_plan = [
        plan.partition("\n\n")[0] for plan in executed_plans if "Scan parquet" in plan
    ]
    assert (
        "Exchange" not in candidate_plan
        and "Exchange" not in write_plan.partition("Scan parquet")[0]
    )
    assert len(re.findall("Scan parquet", write_plan)) == 1
    assert (
        table.read().select("record_id").distinct().count()
        == table.read().count()
        == 3011
    )
    _, unmatched_df = split_by_key_match(table.read(), changes, ["location_key"])
    assert (
        "Exchange" not in get_physical_plan(unmatched_df)
        and unmatched_df.count() == 2951
    )


def test_cached_next_record_id_is_invalidated_by_another_write(spark, tmp_path):
    table = Table(spark, tmp_path / "facts")
    table.replace(stored(spark, [make_fact("a"), make_fact("b")]))
    merge_upserts(table, feed(spark, [make_change(1, "upsert", "b", 2.0, 1, 1)]))
    assert next_record_id(table, table.version()) == 3
    table.append(
        stored(spark, [make_fact("c")]).withColumn("record_id", lit(70).cast("bigint"))
    )
    assert next_record_id(table, table.version()) == 71


def test_oversized_lookup_is_not_broadcast_despite_small_file_size(
    spark, settings, tmp_path
):
    settings({BROADCAST_SETTING: 10_000})
    spark.range(1000).write.parquet(path := str(tmp_path / "keys"))
    joined = join_lookup(
        spark.range(500, 5000), spark.read.parquet(path), ["id"], "left_semi"
    )
    assert len(joined.collect()) == 500 and "Broadcast" not in get_physical_plan(joined)
