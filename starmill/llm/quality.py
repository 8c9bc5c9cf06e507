"""Quality classifier: ordinal cumulative-link regression of graded ratings on hashed text features.

All grades share one weight vector and are separated by ordered thresholds, so a single score gives a text's
probability for every grade. Texts are ranked by expected grade and selected by their probability of reaching a
minimum grade. Binary classification is the simplest case. Features are the square roots of the relative frequencies
of words, word shapes, and new and repeated bigrams; text length is not a feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmill.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    to_list_array,
    mix64,
    get_offsets,
    offsets_to_parent_indices,
    to_struct_array,
    hash_words,
)
from starmill.llm.ordinal import SparseRows, tail_probabilities, fit_cumulative_link
from starmill.llm.rows import apply_in_batches, sample_labelled_documents, text_or_empty

_NEW_PAIR, _REPEATED_PAIR = 0, 1
_FEATURES_PER_WORD = 3
_EXAMPLES_PER_BLOCK = 256


def _byte_class(byte: int) -> int:
    """Map uppercase letters, other letters and digits to one class each, and any other byte to itself."""
    char = chr(byte) if byte < 0x80 else "a"
    return ord(
        "A"
        if char.isupper()
        else "a" if char.isalpha() else "0" if char.isdigit() else char
    )


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.int64)


@dataclass(frozen=True)
class QualityModel:
    """The ``grades`` in ascending order, the ``thresholds`` between them, and one weight per hash bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str = "quality",
    max_examples: int = 10_000,
    n_buckets: int = 1 << 16,
    l2_penalty: float = 0.05,
    max_iterations: int = 100,
) -> QualityModel:
    """Fit a model to the numeric grades in ``ratings``, which are joined to documents on ``doc_id``.

    Spark hashes the full text of at most ``max_examples`` rated documents, and the vectors are collected to the
    driver: eight bytes per distinct word, and at most ``n_buckets`` entries each. Null ratings are ignored, each
    distinct rating of a document is used, and documents are deduplicated by id. With fewer than two distinct
    grades, the model is constant.
    """

    def vectorize(texts: pa.Array) -> pa.Array:
        features = hash_features(texts, n_buckets)
        return to_list_array(
            features.bounds,
            to_struct_array(
                column=features.columns.astype(np.int32), value=features.values
            ),
        )

    vector = apply_in_batches(
        docs.sparkSession,
        vectorize,
        col("text"),
        "array<struct<column:int, value:float>>",
    )
    sample = sample_labelled_documents(docs, ratings, grade_col, max_examples)
    deduplicated = sample.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    examples = deduplicated.select("label", vector.alias("vector")).toArrow()
    grades, ranks = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(n_buckets))
    blocks = [
        _to_sparse_rows(batch["vector"])
        for batch in examples.to_batches(_EXAMPLES_PER_BLOCK)
        if len(batch)
    ]
    weights, thresholds = fit_cumulative_link(
        blocks, ranks, n_buckets, l2_penalty, max_iterations
    )
    return QualityModel(grades, thresholds, weights)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each full text, adding ``expected_grade``, ``tail_probability`` and ``selected``.

    The tail probability is P(grade >= ``min_grade``), and a text is selected if it is at least ``min_probability``.
    Null texts and texts without words get the lowest grade and probability 0, and are never selected. A model fitted
    on no ratings returns a null grade and selects all texts that have words. Rows are scored independently,
    including duplicates, without a shuffle.
    """
    prediction = _prediction_column(docs, model, min_grade, min_probability)
    return docs.withColumns(
        {
            name: prediction[name]
            for name in ("expected_grade", "tail_probability", "selected")
        }
    )


def select_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that :func:`score_quality` selects, without adding the score columns."""
    return docs.where(
        _prediction_column(docs, model, min_grade, min_probability)["selected"]
    )


def _to_sparse_rows(vectors: pa.ListArray) -> SparseRows:
    """Return a sparse view of the collected vectors without copying their entries."""
    offsets = get_offsets(vectors)
    return SparseRows(
        offsets - offsets[0],
        *(field.to_numpy() for field in vectors.flatten().flatten()),
    )


def _prediction_column(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float
) -> Column:
    grades = model.grades if len(model.grades) else np.array([np.nan])

    def predict(texts: pa.Array) -> pa.Array:
        features = hash_features(texts, len(model.weights))
        has_words = np.diff(features.bounds) > 0
        tail_probs = tail_probabilities(features.times(model.weights), model.thresholds)
        expected_grade = np.where(has_words, -np.diff(tail_probs) @ grades, grades[0])
        tail_probability = tail_probs[:, np.searchsorted(grades, min_grade)] * has_words
        return to_struct_array(
            expected_grade=pa.array(expected_grade, from_pandas=True),
            tail_probability=tail_probability,
            selected=has_words & (tail_probability >= min_probability),
        )

    return_type = (
        "struct<expected_grade:double, tail_probability:double, selected:boolean>"
    )
    return apply_in_batches(docs.sparkSession, predict, text_or_empty(), return_type)


def hash_features(texts: pa.Array, n_buckets: int) -> SparseRows:
    """Return an L2-normalised hashed feature vector for each text, or an empty row if it has no words."""
    words = hash_words(texts)
    text_indices = offsets_to_parent_indices(words.bounds)
    n_words = np.diff(words.bounds)
    buckets = [
        (hashes % np.uint64(n_buckets)).view(np.int64)
        for hashes in (words.hashes, mix64(_word_shape_features(words)))
    ]
    flat_indices = np.sort(
        np.concatenate(
            [
                text_indices * n_buckets + bucket
                for bucket in (
                    *buckets,
                    _bigram_repetition_features(words, text_indices),
                )
            ]
        )
    )
    run_starts = np.flatnonzero(np.diff(flat_indices, prepend=-1))
    row, column = np.divmod(flat_indices[run_starts], n_buckets)
    frequencies = np.diff(run_starts, append=len(flat_indices)) / (
        _FEATURES_PER_WORD * n_words[row]
    )
    return SparseRows(
        np.searchsorted(row, np.arange(len(texts) + 1)),
        column,
        np.sqrt(frequencies).astype(np.float32),
    )


def _word_shape_features(words: Words) -> np.ndarray:
    """Pack the classes of each word's first, middle and last byte into one integer."""
    midpoints = (words.starts + words.ends) // 2
    first, middle, last = (
        _BYTE_CLASSES[words.data[positions]]
        for positions in (words.starts, midpoints, words.ends - 1)
    )
    return first << 16 | middle << 8 | last


def _bigram_repetition_features(words: Words, text_indices: np.ndarray) -> np.ndarray:
    """Flag each bigram as new or repeated within its text. Flags are grouped by text but not in word order."""
    previous_hashes = np.roll(words.hashes, 1) * (
        np.diff(text_indices, prepend=-1) == 0
    )
    bigram_keys = np.sort(
        text_indices << 40
        | ((previous_hashes * GOLDEN_GAMMA + words.hashes) >> np.uint64(24)).view(
            np.int64
        )
    )
    return np.where(np.diff(bigram_keys, prepend=-1) == 0, _REPEATED_PAIR, _NEW_PAIR)
