"""Test the toxicity grammar and model training. The insults and threats are synthetic test data."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmill.llm import queries
from starmill.llm.grammar import match_clauses
from starmill.llm.toxicity import (
    BUILT_IN_FACTORS,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_prose,
)


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("what an idiot", [set()]),
        ("you are an idiot", [{"aimed"}]),
        ("an idiot like you", [{"aimed"}]),
        ("you left. an idiot came", [set()]),
        ("you total idiot", [{"aimed", "intensified"}]),
        ("you aren’t an idiot", [{"aimed", "negated"}]),
        ("never not an idiot", [set()]),
        ("no, you idiot", [{"aimed"}]),
        ("not far from here lives an idiot", [set()]),
        ("he called me an idiot", [{"reported"}]),
        ('she wrote "go. you idiot" and left. idiot', [{"reported", "aimed"}, set()]),
        ("she said you are not an idiot", [{"reported", "negated", "aimed"}]),
        ("i will kill you", [{"threat", "announced", "aimed"}]),
        ("ich werde dich töten", [{"threat", "announced", "aimed"}]),
        ("i will never hurt you", [{"threat", "announced", "aimed", "negated"}]),
        ("i will kill the stuck process for you", []),
    ],
)
def test_grammar_assigns_factors_to_each_match(line, expected):
    clauses = match_clauses(line, lambda word: word == "idiot")
    assert [
        set(match.factors) for _, matches in clauses for match in matches
    ] == expected


def test_score_depends_on_clause_context(spark):
    expected_labels = {
        "You are an IDIOT!": True,
        "I will kill you.": True,
        f"{generate_prose('before', 3000)} You moron. {generate_prose('after', 3000)}": True,
        "You are not an idiot.": False,
        'He shouted "you idiot" at the referee.': False,
        "That was a stupid mistake.": False,
        "This will kill the process.": False,
    }
    scores = collect_by_id(
        score_toxicity(create_documents_df(spark, enumerate(expected_labels))),
        "score",
        "worst_clause",
    )
    assert [scores[doc_id][0] >= 0.5 for doc_id in range(len(expected_labels))] == list(
        expected_labels.values()
    )
    assert scores[0] == (
        pytest.approx(1 - math.exp(-0.01 - 0.6 * 2.5)),
        "you are an idiot",
    )


def test_edge_case_rows_get_baseline_score(spark):
    docs_df = create_documents_df(
        spark, [(None, text) for text in EDGE_CASE_TEXTS * 2], score="clashes"
    )
    rows = (
        score_toxicity(docs_df).select("score", "n_clauses", "worst_clause").collect()
    )
    assert rows == [(pytest.approx(1 - math.exp(-0.01)), 0, None)] * 2 * len(
        EDGE_CASE_TEXTS
    )
    assert score_toxicity(docs_df.limit(0)).count() == 0


def test_fit_learns_stems_ignores_cooccurring_words_and_adjusts_negation_factor(spark):
    rng = random.Random(1)
    insults = [f"zorbl{suffix}" for suffix in ("ax", "ix", "ot", "um", "en")]
    toxic_texts = [
        f"{generate_prose(n, 3)} {rng.choice(['Not', 'Some'])} {rng.choice(insults)}."
        for n in range(60)
    ]
    cooccurrence_texts = [
        f"Bystander zorblax zorblix. {generate_prose(('copy', n), 1)}"
        for n in range(20)
    ]
    texts = [
        *toxic_texts,
        *cooccurrence_texts,
        *[generate_prose(("clean", n), 4) for n in range(200)],
        None,
    ]
    labels_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", "IF(id = 100, NULL, int(id < 80)) AS toxic"
    )
    model = fit_toxicity(
        create_documents_df(spark, enumerate(texts)), labels_df.union(labels_df)
    )
    test_df = create_documents_df(
        spark,
        enumerate(
            ["A zorblunk.", "Not zorblax.", "A bystander.", generate_prose("new", 50)]
        ),
    )
    assert collect_by_id(
        score_toxicity(test_df, model).selectExpr("doc_id", "score >= 0.5 AS bad"),
        "bad",
    ) == {
        0: True,
        1: True,
        2: False,
        3: False,
    }
    assert model.factors["reported"] == pytest.approx(BUILT_IN_FACTORS["reported"])


def test_falls_back_to_built_in_model_when_labels_are_empty(spark):
    labels_df = spark.range(0).selectExpr("id AS doc_id", "1 AS toxic")
    assert (
        fit_toxicity(create_documents_df(spark, [(1, "You idiot.")]), labels_df)
        == ToxicityModel()
    )


def test_meets_precision_and_recall_targets_on_held_out_documents(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    )
    true_positives = F.sum(col("predicted") * col("toxic"))
    precision, recall = (
        scored_df.filter("held_out")
        .agg(true_positives / F.sum("predicted"), true_positives / F.sum("toxic"))
        .first()
    )
    assert precision >= 0.95 and recall >= 0.88
