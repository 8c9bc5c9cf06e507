"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "It's  two  spaces,\r\n\n and　more   \x85 here \x1f x  ",
    "ΟΔΥΣΣΕΥΣ İstanbul STRAẞE é ﬁ ½ ٣٤ 12345",
    "日本語のテキスト。😀👩‍👩‍👧 \x00 end",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "we'll've 'S 's''t",
]


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_words(seed: object, count: int) -> list[str]:
    """Generate a reproducible sequence of random words that is distinct for each seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abdefgiklmnoprstu", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def generate_prose(seed: object, n_sentences: int, words_per_sentence: int = 8) -> str:
    words = generate_words(seed, n_sentences * words_per_sentence)
    sentences = [
        " ".join(words[start : start + words_per_sentence])
        for start in range(0, len(words), words_per_sentence)
    ]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def apply_random_edits(
    words: Sequence[str], n_edits: int, rng: random.Random
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng.random(), rng.randint(0, 1)
        )
    return words


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], **extra: str
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` tuples, adding ``extra`` as constant string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64()} | dict.fromkeys(["text", "source", *extra], pa.string())
    )
    records = [dict(zip(schema.names, row)) | extra for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def collect_by_id(rows: DataFrame, *columns: str) -> dict:
    """Collect a dict mapping ``doc_id`` to a column's value, or to a tuple of values for multiple columns."""
    return {
        row[0]: row[1] if len(columns) == 1 else row[1:]
        for row in rows.select("doc_id", *columns).collect()
    }


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
