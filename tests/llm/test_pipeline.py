"""Test the pipeline on a corpus with one case per stage, and compare the named queries with their SQL versions."""

from __future__ import annotations

from random import Random

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from epiloom.llm import queries, queries_sql
from epiloom.llm.packing import assemble_sequences
from epiloom.llm.tokens import Tokenization
from tests.llm.corpus import EDGE_CASE_ROWS, normalize_rows, documents, random_text


def write_input_tables(spark, data_dir, rows, question):
    documents(spark, rows, n_chars=0, kept="mine", digest=1, items=2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_takes_effect(spark, tmp_path):
    rng = Random(0)
    clean_texts = [random_text(rng, 200) for _ in range(5)]
    question = random_text(rng, 30)
    # The email address is fake.
    rows = [
        *enumerate(clean_texts),
        (5, "short"),
        (6, clean_texts[0] + " more"),
        (7, f"{random_text(rng, 90)} {question}"),
    ]
    rows += [
        (8, f"{random_text(rng, 90)} kim@example.org"),
        (1, clean_texts[1]),
        *EDGE_CASE_ROWS,
    ]
    write_input_tables(spark, tmp_path, rows, question)
    docs_df, ids_by_stage = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_dtypes, docs_df = docs_df.dtypes, spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 6, 7, 8],
        [0, 1, 2, 3, 4, 7, 8],
        [0, 1, 2, 3, 4, 8],
        [0, 1, 2, 3, 4, 8],
    ]
    final_rows = sorted(docs_df.collect())
    assert [row.text for row in final_rows[:5]] == clean_texts and final_rows[
        5
    ].text.endswith(" <EMAIL>")
    assert all(
        (row.n_chars, row.kept, row.digest, row["items"])
        == (len(row.text), "mine", 1, 2)
        for row in final_rows
    )
    assert (
        sorted(
            row.doc_id
            for row in corpus_pipeline.STAGES[-1][1](
                spark, docs_df, str(tmp_path)
            ).collect()
        )
        == ids_by_stage[-1]
    )


def test_output_contains_token_ids_of_cleaned_texts(spark, tmp_path):
    rng = Random(1)
    shared_text = "\n".join(random_text(rng, 40) for _ in range(8))
    long_text = random_text(rng, 30_000)
    secret_prefix = random_text(rng, 80)
    texts = [f"{shared_text}\n{random_text(rng, 2)}" for _ in range(5)]
    # The secret token is fake.
    texts += [long_text, f'{secret_prefix} token = "3f9a1c0be47d25a86b3f9a1c0be47d25"']
    write_input_tables(spark, tmp_path, enumerate(texts), "a question")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    tokens_by_doc = {}
    for chunk in packed_df.orderBy("piece").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )

    tokenizer = Tokenizer.from_str(Tokenization().definition())
    retained_id = min(tokens_by_doc)
    expected_texts = {
        retained_id: texts[retained_id],
        5: long_text,
        6: f'{secret_prefix} token = "<SECRET>"',
    }
    assert retained_id < 5
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in expected_texts.items()
    }
    assert sum(
        len(row.ids) for row in assemble_sequences(packed_df).collect()
    ) == 4 * sum(map(len, tokens_by_doc.values()))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "empty table"])
def test_output_is_empty_when_no_documents_are_retained(spark, tmp_path, rows):
    write_input_tables(spark, tmp_path, rows, "a question")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("name", ["repeated_strings", "benchmark_overlap"])
def test_queries_match_reference_sql(spark, small_dir, name):
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
    assert normalize_rows(getattr(queries, name)(spark, small_dir)) == normalize_rows(
        conn.sql(getattr(queries_sql, name.upper())).fetchall()
    )
