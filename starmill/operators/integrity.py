"""Schema validation and referential integrity checks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, grouping, lit, when

from starmill.operators.frames import union_all


class SchemaError(ValueError):
    """Raised when an input does not have the columns that a job requires."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, raising ``SchemaError`` if the result contains duplicates."""
    names = [name.strip().lower() for name in df.columns]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise SchemaError(f"columns occur more than once: {', '.join(duplicates)}")
    return df.toDF(*names)


def require_columns(
    df: DataFrame, required_cols: Iterable[str], label: str
) -> DataFrame:
    """Return ``df``, raising ``SchemaError`` if a required column is missing. Extra columns are allowed."""
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise SchemaError(f"{label} lacks the columns {', '.join(missing)}")
    return df


def count_orphans(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Count the facts with a null or orphaned foreign key for each dimension.

    Each dimension is a single-column DataFrame whose column is named after the foreign key in ``facts``.
    The facts are scanned once for all dimensions and pre-aggregated by key before the shuffle.
    """
    keys = [dim_df.columns[0] for dim_df in dimensions.values()]
    # Each grouping set populates one dimension's key and leaves the others null.
    dim_index = coalesce(
        *[when(grouping(key) == 0, index) for index, key in enumerate(keys)]
    )
    grouped_facts = facts.groupingSets([[key] for key in keys], *keys)
    key_counts = grouped_facts.agg(
        dim_index.alias("position"), count("*").alias("uses")
    )
    dim_keys = [
        dim_df.selectExpr("*", f"{index} AS position", "true AS known")
        for index, dim_df in enumerate(dimensions.values())
    ]
    # Ensure each dimension gets an output row, even when both it and the fact table are empty.
    placeholders = facts.sparkSession.range(len(keys), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    is_null = " AND ".join(f"{key} IS NULL" for key in keys)
    counts = (
        union_all([key_counts, *dim_keys, placeholders], fill_missing=True)
        .groupBy("position", *keys)
        .agg(
            expr("coalesce(sum(uses), 0) AS uses"),
            expr(f"count(known) = 0 AND NOT ({is_null}) AS is_orphan"),
        )
        .groupBy("position")
        .agg(
            expr("sum(uses) AS facts"),
            expr(f"sum(if({is_null}, uses, 0)) AS null_keys"),
            expr("sum(if(is_orphan, uses, 0)) AS orphan_facts"),
            expr("count_if(is_orphan) AS orphan_keys"),
        )
    )
    return counts.select(
        lit(list(dimensions))[col("position")].alias("dimension"), "*"
    ).drop("position")
