"""Wide rows are costly to move and to take apart, so neither is done more often than needed."""

from __future__ import annotations

import re

from epiloom.jobs import etl
from epiloom.jobs.run_log import Run
from tests.comparing import rows


def test_a_file_that_is_read_by_all_cores_is_typed_without_a_shuffle(
    spark, tmp_path, executed_plans
):
    text = "location_key,n\n" + "".join(f"k{n},{n}\n" for n in range(1000))
    (tmp_path / "wide.csv").write_text(text)
    split_bytes = len(text) // spark.sparkContext.defaultParallelism + 1
    typed = etl.extract_with_inferred_schema(
        Run(spark, "admin", "API"), str(tmp_path / "wide.csv"), False, split_bytes
    )
    assert not any("RoundRobinPartitioning" in plan for plan in executed_plans)
    assert sorted(map(tuple, typed.collect())) == sorted(
        (f"k{n}", n) for n in range(1000)
    )


def test_packing_builds_no_array_of_cells_only_to_filter_by_it(
    spark, tmp_path, executed_plans
):
    (tmp_path / "wide.csv").write_text(
        "location_key,date,latitude,longitude,a,b\nk,d,1,2,3,\nl,d,1,2,,\n"
    )
    _, facts = etl.extract_and_transform(
        Run(spark, "admin", "API"), str(tmp_path / "wide.csv")
    )
    (packing,) = (plan for plan in executed_plans if "MapInArrow" in plan)
    assert re.findall(r"(?m)^\(\d+\) (MapInArrow|Filter|Generate)", packing) == [
        "MapInArrow",
        "Generate",
        "Filter",
    ]
    assert rows(facts, "location_key", "indicator", "value") == [
        ("k", "a", 3.0),
        ("k", "b", None),
        ("l", "a", None),
        ("l", "b", None),
    ]
