"""Test ordinal regression and the quality classifier. The spam texts are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from starmill.llm import queries
from starmill.llm.ordinal import SparseRows, fit_cumulative_link
from starmill.llm.quality import fit_quality, score_quality, select_by_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_words,
    generate_prose,
)


def generate_graded_text(seed: int, grade: int) -> str:
    """Generate text whose proportion of high-quality marker words increases with the grade (1 to 4)."""
    rng = random.Random(seed)
    marker_words = [
        "theorem" if rng.random() < (grade - 0.8) / 3.4 else "casino"
        for _ in range(150)
    ]
    return " ".join(
        word for pair in zip(generate_words(seed, 150), marker_words) for word in pair
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 3.0])
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows = SparseRows(
        np.arange(len(features) + 1) * 3,
        np.tile(np.arange(3), len(features)),
        features.ravel(),
    )
    fitted_params = fit_cumulative_link(
        [rows], ranks, n_columns=3, ridge=0.0, max_steps=100
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.12
    )


def test_distinguishes_four_grades_on_held_out_texts(spark):
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, generate_graded_text(doc_id, doc_id % 4 + 1))
            for doc_id in range(600)
        ],
    )
    model = fit_quality(
        docs_df,
        spark.range(400).selectExpr("id AS doc_id", "id % 4 + 1 AS stars"),
        "stars",
    )
    assert (
        model.grades.tolist() == [1, 2, 3, 4] and (np.diff(model.thresholds) > 0).all()
    )
    scores = collect_by_id(
        score_quality(docs_df.filter("doc_id >= 400"), model, min_grade=3),
        "expected_grade",
        "selected",
    )
    assert (
        np.mean(
            [
                abs(predicted_grade - (doc_id % 4 + 1))
                for doc_id, (predicted_grade, _) in scores.items()
            ]
        )
        < 0.25
    )
    assert (
        np.mean(
            [selected == (doc_id % 4 >= 2) for doc_id, (_, selected) in scores.items()]
        )
        > 0.95
    )


def test_rejects_low_quality_and_keeps_clean_held_out_documents(spark, large_dir):
    docs_df, labels_df = (
        queries.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality(docs_df, labels_df.filter("doc_id % 5 > 0"))
    scored_df = score_quality(
        docs_df.join(labels_df.filter("doc_id % 5 = 0"), "doc_id"), model
    )
    selection_rates = dict(
        scored_df.groupBy("quality").agg(avg(col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] >= 0.99 and selection_rates[0] <= 0.03


def test_handles_edge_case_rows(spark):
    train_df = create_documents_df(
        spark,
        [(n, generate_prose(n, 5) if n % 2 else "BUY!! NOW!! " * 20) for n in range(40)]
        + [(40, None)],
    )
    labels_df = spark.range(41).selectExpr(
        "id AS doc_id", "IF(id = 3, NULL, id % 2) AS quality"
    )
    model = fit_quality(train_df.union(train_df), labels_df.union(labels_df))
    long_row = (None, generate_prose("long", 30_000))
    docs_df = create_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), long_row, long_row], selected="clashes"
    )
    scores = collect_by_id(
        score_quality(docs_df, model), "expected_grade", "tail_probability", "selected"
    )
    assert [scores[doc_id] for doc_id in range(3)] == [(0.0, 0.0, False)] * 3
    assert all(0 <= probability <= 1 for _, probability, _ in scores.values())
    assert (
        select_by_quality(docs_df.filter("doc_id IS NULL"), model)
        .select("selected")
        .collect()
        == [("clashes",)] * 2
    )
    assert score_quality(docs_df.limit(0), model).count() == 0


def test_selects_every_text_with_words_when_labels_are_empty(spark):
    docs_df = create_documents_df(spark, [(1, "Some words."), (2, None)])
    model = fit_quality(
        docs_df, spark.range(0).selectExpr("id AS doc_id", "1 AS quality")
    )
    assert collect_by_id(
        score_quality(docs_df, model), "expected_grade", "selected"
    ) == {1: (None, True), 2: (None, False)}
