"""Helpers for applying batch functions to a column and joining per-document results back to the input rows."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from starmill.llm.arrays import get_offsets

SLICE_SIZE = 1 << 20


def document_key() -> Column:
    """Return a non-null document join key, shared only by rows with the same id and text."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``decisions`` to ``docs`` and add the columns that ``derive_columns`` builds from each decision.

    ``decisions`` has two columns, a unique :func:`document_key` and the decision. Unmatched documents get a null
    decision. The texts are shuffled at most once and never sorted.
    """
    key_col = temp_column_name()
    decision_col = temp_column_name()
    joined = docs.withColumn(key_col, document_key()).join(
        decisions.toDF(key_col, decision_col).hint("shuffle_hash"), key_col, "left"
    )
    return joined.withColumns(derive_columns(col(decision_col))).drop(
        key_col, decision_col
    )


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory to the workers' ``PYTHONPATH`` in local mode.

    On a cluster, the package must be installed on the executors or shipped with ``--py-files``.
    """
    context = spark.sparkContext
    source_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path
        for path in context.environment.get("PYTHONPATH", "").split(os.pathsep)
        if path
    ]
    if context.master.startswith("local") and source_root not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join([*paths, source_root])


def apply_in_batches(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply a function as an Arrow UDF to a string, binary or array column, about ``slice_size`` elements at a time.

    Values are never split, so working memory scales with ``slice_size`` or the longest value, not the batch size.
    """
    add_package_to_worker_path(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            slice_starts = np.flatnonzero(
                np.diff(get_offsets(batch)[:-1] // slice_size, prepend=-1)
            )
            for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
                yield function(batch[start:end])

    return arrow_udf(apply, return_type)(column)


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` labels and return each ``label`` with its document's full ``text``.

    Labels are sampled deterministically by a hash of ``doc_id``, after dropping nulls and duplicates. The sample is
    bounded, so it can be broadcast to avoid shuffling the texts.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    sample_key = pmod(xxhash64("doc_id"), lit(valid_labels.count() + 1))
    # Pre-filter so that the top-k task stays small regardless of the number of labels.
    sampled_labels = (
        valid_labels.filter(sample_key < 2 * max_examples)
        .orderBy(sample_key, "doc_id", "label")
        .limit(max_examples)
    )
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
