"""Test the DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from epiloom.llm import frames
from tests.llm.corpus import normalize_rows, documents

ROWS = [(doc_id, f"text {doc_id}") for doc_id in range(200)]


def test_small_file_is_repartitioned_to_default_parallelism(spark, tmp_path):
    path = str(tmp_path / "100% of it+more")
    documents(spark, ROWS).coalesce(1).write.parquet(path)
    parquet_df = spark.read.parquet(path)
    repartitioned_df = frames.repartition_if_small(parquet_df)
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )
    assert normalize_rows(repartitioned_df) == normalize_rows(parquet_df)


def test_large_files_and_in_memory_dataframes_are_not_repartitioned(
    spark, tmp_path, monkeypatch
):
    in_memory_df = documents(spark, ROWS)
    assert frames.repartition_if_small(in_memory_df) is in_memory_df
    in_memory_df.coalesce(1).write.parquet(str(tmp_path / "documents"))
    parquet_df = spark.read.parquet(str(tmp_path / "documents"))
    monkeypatch.setattr(frames, "_SMALL_TABLE_BYTES", 100)
    assert frames.repartition_if_small(parquet_df) is parquet_df
