"""Row numbering, top-N and deduplication without shuffling a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from starmill.operators.staging import materialize, materialize_with_metrics


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add consecutive row numbers from ``start`` in the given order.

    Rows are sorted globally and numbered within each partition. Only each partition's size and first id are
    collected to the driver, to compute its offset. The sorted rows are materialized with ``keep``; the
    default also preserves partition and row order.
    """
    # These ids are already consecutive within a partition, and start at 0 in the first one.
    helper_cols = {"_id": monotonically_increasing_id(), "_slice": spark_partition_id()}
    sorted_df, (max_partition_id,) = materialize_with_metrics(
        df.orderBy(*order_by).withColumns(helper_cols), "max(_slice)", keep=keep
    )
    offsets = [start] * ((max_partition_id or 0) + 1)
    if max_partition_id:
        for partition_id, first_id, row_count in sorted(
            sorted_df.groupBy("_slice").agg(F.min("_id"), count("*")).collect()
        ):
            offsets[partition_id] = start - first_id
            start += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_slice]")
    return sorted_df.withColumn(output_col, col("_id") + offset).drop(*helper_cols)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each partition emits at most ``n`` rows per
    group (for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key. Each partition shuffles only one row per key."""
    return _pick_per_key(df, key, order_by, "min")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Nulls sort lowest."""
    return _pick_per_key(df, key, order_by, "max")


def _pick_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    fields = [
        *order_by,
        *[name for name in df.columns if name not in key and name not in order_by],
    ]
    return (
        df.groupBy(*key)
        .agg(expr(f"{agg_func}(struct({', '.join(fields)})) AS _row"))
        .selectExpr(*key, "_row.*")
    )
