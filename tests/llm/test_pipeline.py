"""Test the corpus pipeline per stage and end to end. The spam text is synthetic test data."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from starmill.llm import queries, specs
from starmill.operators.staging import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_prose,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    article = generate_prose("article", 40)
    passage = generate_prose("passage", 8)
    rows = [
        (doc_id, f"{generate_prose(doc_id, 9)}\nAll rights reserved.", f"site{doc_id}")
        for doc_id in range(10)
    ]
    rows += [
        (20, article, "a"),
        (21, f"{article} The end.", "a"),
        (22, "BUY!! NOW!! " * 40, "a"),
        (23, None, "a"),
    ]
    rows += [
        (30, f"{generate_prose(30, 9)} {passage}", "a"),
        (31, f"{passage} {generate_prose(31, 9)}", "a"),
    ]
    docs_df = input_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, small_dir))
        assert docs_df.dtypes == input_df.dtypes
    expected = {doc_id: generate_prose(doc_id, 9) for doc_id in (*range(10), 31)} | {
        0: rows[0][1],
        20: article,
        30: rows[-2][1],
    }
    assert collect_by_id(docs_df, "text", "n_chars") == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }
    assert set(
        collect_by_id(
            corpus_pipeline.pack_sequences(spark, docs_df, small_dir), "piece"
        )
    ) == set(expected)


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("line_dedup", 12),
        ("ngram_jaccard_join", 11),
        ("substring_dedup", 12),
        ("best_fit_packing", 12),
    ],
)
def test_edge_case_rows_and_conflicting_columns_pass_through(
    spark, small_dir, name, n_rows
):
    conflicting_columns = dict.fromkeys(
        ["row", "n_lines_removed", "removed_spans", "kept", "document", "a.b"],
        "as given",
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_prose(20, 9)),
        (20, generate_prose(20, 9)),
        (None, generate_prose(21, 9)),
    ]
    docs_df = create_documents_df(spark, rows, **conflicting_columns)
    result = STAGES[name](spark, docs_df, small_dir).collect()
    assert len(result) == n_rows
    assert name == "best_fit_packing" or set(result) == set(docs_df.collect())


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, small_dir, name):
    assert (
        STAGES[name](spark, create_documents_df(spark, []), small_dir).collect() == []
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.shingle_groups, specs.SHINGLE_GROUPS_SQL, id="shingle_groups"
        ),
        pytest.param(
            queries.boilerplate_free_texts,
            specs.BOILERPLATE_FREE_TEXTS_SQL,
            id="boilerplate_free_texts",
        ),
    ],
)
def test_query_matches_reference_sql(spark, small_dir, configure, query, statement):
    configure({"spark.sql.codegen.wholeStage": "true"})
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        assert sorted(query(spark, small_dir).collect()) == sorted(
            connection.sql(statement).fetchall()
        )
