"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from starmill.operators.running import (
    MAX_WINDOW_GROUP_SIZE,
    AccumulateFn,
    apply_by_group_size,
    running_sum,
)


def compute_exact_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    max_window_rows: int = MAX_WINDOW_GROUP_SIZE,
) -> DataFrame:
    """Return each group's ``median`` and ``size``, averaging the two middle values when the size is even.

    Group and value columns must not be null. Spark's built-in ``median`` holds all distinct values of a
    group in one task. This function instead finds the middle values from their cumulative counts, which
    are computed across tasks for groups with more than ``max_window_rows`` distinct values.
    """
    # Each group's subtotal row has a null value, so it sorts first and the running sum propagates the
    # group size to every row.
    counts = df.groupingSets(
        [[*group_cols, value_col], list(group_cols)], *group_cols, value_col
    ).agg(count("*").alias("copies"))
    is_subtotal = col(value_col).isNull()
    measures = {
        "size": running_sum(when(is_subtotal, col("copies"))),
        "through": running_sum(when(~is_subtotal, col("copies"))),
    }

    def compute_medians(value_counts: DataFrame, accumulate: AccumulateFn) -> DataFrame:
        cumulative_counts = accumulate(value_counts, group_cols, [value_col], measures)
        middle_values = cumulative_counts.filter(
            "2 * through >= size AND 2 * (through - copies) <= size"
        )
        return middle_values.groupBy(*group_cols).agg(
            avg(value_col).alias("median"), F.max("size").alias("size")
        )

    return apply_by_group_size(counts, group_cols, compute_medians, max_window_rows)
