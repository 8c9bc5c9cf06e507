"""Running aggregates over groups of any size.

A regular window sorts each group in a single task. :func:`with_running` instead splits the rows into
range partitions ("slices"), aggregates within each one, and carries forward one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    spark_partition_id,
)

from starmill.operators.joins import splittable_join
from starmill.operators.staging import materialize_with_metrics, stage

MAX_WINDOW_GROUP_SIZE = 50_000

# A function with the signature of with_running.
AccumulateFn = Callable[..., DataFrame]


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a cumulative sum of ``value``."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a cumulative maximum of ``value``."""
    return RunningAggregate(value, F.max, greatest)


def with_running(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, RunningAggregate],
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates within each group, regardless of group size.

    ``order`` must be unique within a group, and the group columns must not be null. If
    ``include_current`` is false, only preceding rows are aggregated and each group's first row gets null.
    """
    range_partitioned = rows.repartitionByRange(*group, *order).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned_df, (max_partition_id,) = materialize_with_metrics(
        range_partitioned, "max(_slice)"
    )
    partition_cols = ["_slice", *group]
    totals = _accumulate_with_window(
        partitioned_df, partition_cols, order, measures, include_current
    )
    if max_partition_id:
        # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
        totals = totals.join(
            broadcast(_compute_slice_offsets(partitioned_df, group, measures)),
            partition_cols,
            "left",
        ).withColumns(
            {
                name: measure.combine(col(f"_{name}"), col(name))
                for name, measure in measures.items()
            }
        )
    return totals.select(*rows.columns, *measures)


def apply_by_group_size(
    rows: DataFrame,
    group: Sequence[str],
    transform: Callable[[DataFrame, AccumulateFn], DataFrame],
    max_window_rows: int = MAX_WINDOW_GROUP_SIZE,
) -> DataFrame:
    """Apply a per-group transformation using the cheapest running-aggregate strategy for each group's size.

    ``transform`` receives a DataFrame of complete groups and a function with the signature of :func:`with_running`.
    Groups of up to ``max_window_rows`` rows use regular windows, which all share a single shuffle.
    Only larger groups incur the cost of range partitioning.
    """
    rows, (row_count,) = materialize_with_metrics(rows, "count(1)")
    if row_count <= max_window_rows:
        return transform(rows, _accumulate_with_window)
    large_groups = stage(
        rows.groupBy(*group).count().filter(col("count") > max_window_rows)
    )
    if large_groups.isEmpty():
        return transform(rows, _accumulate_with_window)
    small_group_results = transform(
        splittable_join(rows, large_groups, group, "left_anti"), _accumulate_with_window
    )
    return small_group_results.unionByName(
        transform(splittable_join(rows, large_groups, group, "left_semi"), with_running)
    )


def _accumulate_with_window(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, RunningAggregate],
    include_current: bool = True,
) -> DataFrame:
    frame_end = Window.currentRow if include_current else -1
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return rows.withColumns(
        {
            name: measure.aggregate(measure.value).over(window)
            for name, measure in measures.items()
        }
    )


def _compute_slice_offsets(
    partitioned_df: DataFrame,
    group: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return the aggregates over all preceding partitions for each group that continues into a partition."""
    slice_window = Window.partitionBy(*group).orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        partitioned_df.groupBy("_slice", *group)
        .agg(
            *[
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            ]
        )
        .select(
            "_slice",
            *group,
            lag("_slice").over(slice_window).alias("_continues"),
            *[
                measure.aggregate(name).over(preceding_window).alias(f"_{name}")
                for name, measure in measures.items()
            ],
        )
        .filter("_continues IS NOT NULL")
    )
