"""Corpus queries with production settings, each taking a Spark session and a folder of tables.

The folder contains the ``documents``, ``labels`` and ``embeddings`` Parquet tables. Vocabularies are read from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from starmill.llm import (
    byte_pairs,
    embeddings,
    jaccard,
    lines,
    packing,
    quality,
    substrings,
    token_counts,
    toxicity,
)

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 2048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of the 20% holdout set."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(
        docs, read_table(spark, folder, "labels").filter(~_is_holdout())
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_clauses",
        "worst_clause",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages across the corpus, returning each document's remaining text and removed spans."""
    deduplicated = substrings.remove_repeated_spans(
        read_table(spark, folder, "documents")
    )
    return deduplicated.select("doc_id", "text", "n_bytes_removed", "removed_spans")


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the layout."""
    return sequence_layout(read_table(spark, folder, "documents"), tokenizer_dir)


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece with its position in a packed sequence and a checksum of its token ids."""
    vocabulary_path = _resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = packing.tokenize_and_split(
        docs, vocabulary_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def byte_pair_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    ranks_path = _resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    return byte_pairs.decode(
        byte_pairs.encode(read_table(spark, folder, "documents"), ranks_path),
        ranks_path,
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, its tail probability, and whether it passes the quality filter."""
    scored = quality.score_quality(
        read_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    return scored.select(
        "doc_id", "expected_grade", "tail_probability", col("selected").alias("kept")
    )


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Fit the quality classifier on the rated documents in ``folder``."""
    return quality.fit_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components, linked by Jaccard similarity >= 0.85 on four-word shingles."""
    groups = jaccard.find_similar_groups(
        read_table(spark, folder, "documents"),
        jaccard.Similarity(words=4, threshold=0.85),
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group vectors into connected components, linked by cosine similarity >= 0.9, and keep the first of each."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings")
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    vocabulary_path = _resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    return token_counts.count_tokens(
        read_table(spark, folder, "documents"), vocabulary_path
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def boilerplate_free_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines shared by ten or more sources, and count the lines removed from each document."""
    return lines.remove_boilerplate(read_table(spark, folder, "documents")).select(
        "doc_id", "text", "n_lines_removed"
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _resolve_vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
