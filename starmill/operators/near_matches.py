"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from starmill.operators.staging import repartition_for_parallelism

# Each wildcard pattern covers one chunk of this length. The rest of a longer string is hashed once per chunk.
_CHUNK_LENGTH = 64


def find_one_edit_edges(df: DataFrame, text_col: str, node_col: str) -> DataFrame:
    """Return edges connecting all nodes whose strings differ by one insertion, deletion or substitution.

    Strings must be distinct, non-empty and free of ``?``. Each is expanded into one wildcard pattern per position
    where ``?`` can replace a character or be inserted. Strings that share a pattern are one edit apart. A
    pattern matches at most one string per character of the alphabet plus one, so window partitions stay small.
    """
    remainder_expr = f"concat(left(text, start), '?', substr(text, start + 1 + {_CHUNK_LENGTH} - inserted))"
    chunks = (
        repartition_for_parallelism(
            df.selectExpr(f"{node_col} AS other", f"{text_col} AS text"), "other"
        )
        .selectExpr("*", "explode(array(0, 1)) AS inserted")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(text) + inserted - 1, {_CHUNK_LENGTH})) AS start",
        )
        .selectExpr(
            "other",
            "inserted",
            f"substr(text, start + 1, {_CHUNK_LENGTH} - inserted) AS piece",
            f"sha2(nullif({remainder_expr}, '?'), 256) AS rest",
        )
    )
    patterns = chunks.selectExpr(
        "*", "explode(sequence(0, length(piece) + inserted - 1)) AS place"
    ).selectExpr(
        "other",
        "rest",
        "concat(left(piece, place), '?', substr(piece, place + 2 - inserted)) AS pattern",
    )
    # The hash only speeds up the sort, since many patterns share a prefix.
    pattern_window = Window.partitionBy(xxhash64("pattern"), "pattern", "rest")
    return (
        patterns.select(F.min("other").over(pattern_window).alias("one"), "other")
        .filter("one <> other")
        .distinct()
    )
