"""Five-stage pipeline that turns raw documents into a packed layout of training sequences.

Each stage takes a Spark session, the previous stage's output and the table directory. All but the last preserve
their input columns, updating ``n_chars`` wherever they shorten a text. Intermediate results are written as Parquet
to the shared directory, so losing an executor recomputes at most one stage's tasks.
Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from starmill.llm import jaccard, lines, quality, queries, substrings
from starmill.llm.rows import temp_column_name
from starmill.operators.staging import scratch_tables, stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier trained on the labels in ``sf_dir``. Null and blank texts are also dropped."""
    return quality.select_by_quality(docs, queries.quality_model(spark, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents left blank as a result.

    Each line is kept in the first document that contains it; otherwise a widely syndicated article would be lost.
    """
    cleaned_df = lines.remove_boilerplate(_pack_rows(docs, "source"), keep_first=True)
    return _unpack_rows(cleaned_df, "n_lines_removed")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop repeated rows and near-duplicates (0.8 Jaccard on five-word shingles), keeping each group's lowest id."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.Similarity(words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans after their first occurrence, and drop documents left blank as a result."""
    return _unpack_rows(
        substrings.remove_repeated_spans(_pack_rows(docs)), "n_bytes_removed"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row a position in a 1024-token sequence. Null text is treated as empty."""
    return queries.sequence_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the sequence layout of the cleaned corpus."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_steps, (_, final_step) = STAGES
    with scratch_tables(spark) as write_scratch:
        for _, step in cleaning_steps:
            docs = write_scratch(step(spark, docs, sf_dir))
        return stage(final_step(spark, docs, sf_dir))


def _pack_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's input columns, nesting the original ``row`` (text blanked) to avoid name collisions."""
    packed_df = docs.select("doc_id", "text", *extra_cols, struct("*").alias("row"))
    return packed_df.withColumn("row", col("row").withField("text", lit("")))


def _unpack_rows(cleaned_df: DataFrame, removed_count_col: str) -> DataFrame:
    """Restore the rows with their cleaned text, dropping any left blank. Originally null or blank texts are kept."""
    text_col = temp_column_name()
    changed_col = temp_column_name()
    df = cleaned_df.select(
        "row.*",
        col("text").alias(text_col),
        (col(removed_count_col) > 0).alias(changed_col),
    )
    df = df.filter(~col(changed_col) | col(text_col).rlike(r"\S")).withColumn(
        "text", col(text_col)
    )
    if "n_chars" in df.columns:
        length = F.length("text").cast(df.schema["n_chars"].dataType)
        df = df.withColumn(
            "n_chars", when(col(changed_col), length).otherwise(col("n_chars"))
        )
    return df.drop(text_col, changed_col)
