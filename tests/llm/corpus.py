"""Corpus builders and DataFrame helpers for the tests. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Nulls, empty and blank texts, duplicate rows, a duplicate id, and characters of every UTF-8 length.
_LONG_TEXT = "Ünï\x00cödé 𝄞 \ufeff 語 " * 8
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, _LONG_TEXT),
    (903, _LONG_TEXT),
    (903, "other"),
    (None, _LONG_TEXT),
    (None, None),
    (904, _LONG_TEXT),
]


def random_text(random: Random, n_words: int) -> str:
    return " ".join(
        "".join(random.choices("abcdefghijklmnop", k=random.randint(2, 8)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: object
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and ``source``, plus any extra constant columns."""
    rows = [(*row, "web")[:3] for row in rows]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array([row[2] for row in rows], pa.string()),
        **{name: pa.repeat(value, len(rows)) for name, value in extra_columns.items()},
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def normalize_rows(rows: DataFrame | Iterable[tuple]) -> list[str]:
    """Return the rows as sorted strings for order-insensitive comparison."""
    return sorted(
        repr(tuple(row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
