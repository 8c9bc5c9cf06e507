"""Leave-one-out z-scores within groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from starmill.operators.joins import splittable_join
from starmill.operators.staging import stage

# Weight, in rows, of the prior that shrinks each group's variance towards the pooled within-group variance.
_PRIOR_ROWS = 5
_MIN_VARIANCE = 1e-4


def with_z_scores(
    df: DataFrame, group_col: str, expressions: Mapping[str, str]
) -> DataFrame:
    """Add the absolute within-group z-score of each named SQL expression.

    Each row is excluded from its group's statistics so that an outlier cannot mask itself. The variance of
    a small group is shrunk towards the pooled variance, and a single-row group is scored against all
    rows. The score is null where the value is not a finite number.
    """
    values_df = df.withColumns(
        {
            name: _finite_or_null(F.expr(expr).cast("double"))
            for name, expr in expressions.items()
        }
    )
    group_stats = stage(
        values_df.groupBy(group_col).agg(
            *[stat for name in expressions for stat in _build_group_stats(name)]
        )
    )
    global_stats = group_stats.agg(
        *[_build_global_stats(name).alias(name) for name in expressions]
    ).first()
    joined = splittable_join(values_df, group_stats, [group_col], "left")
    return joined.select(
        *df.columns,
        *[
            _compute_z_score(name, global_stats[name]).alias(name)
            for name in expressions
        ],
    )


def _finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < float("inf"), value)


def _build_group_stats(name: str) -> list[Column]:
    """Build the count, mean and scatter (sum of squared deviations) aggregates for a column."""
    return [
        F.count(name).alias(f"{name}_count"),
        avg(name).alias(f"{name}_mean"),
        (var_pop(name) * F.count(name)).alias(f"{name}_scatter"),
    ]


def _get_stat_columns(name: str) -> list[Column]:
    return [col(f"{name}_{stat}") for stat in ("count", "mean", "scatter")]


def _build_global_stats(name: str) -> Column:
    """Build a struct of the global ``mean`` and ``variance``, and the pooled variance ``within`` groups."""
    count, mean, sum_squares = _get_stat_columns(name)
    global_mean = try_divide(F.sum(count * mean), F.sum(count))
    variance = (
        try_divide(F.sum(sum_squares + count * mean * mean), F.sum(count))
        - global_mean * global_mean
    )
    pooled_variance = try_divide(F.sum(sum_squares), F.sum(count) - F.count(mean))
    return struct(
        coalesce(global_mean, lit(0.0)).alias("mean"),
        greatest(variance, lit(_MIN_VARIANCE)).alias("variance"),
        greatest(coalesce(pooled_variance, variance), lit(_MIN_VARIANCE)).alias(
            "within"
        ),
    )


def _compute_z_score(name: str, global_stats: Row) -> Column:
    count, mean, sum_squares = _get_stat_columns(name)
    deviation = col(name) - mean
    # This row's contribution to the group's sum of squares; subtracting it gives the leave-one-out value.
    row_contribution = deviation * deviation * count / (count - 1)
    peer_sum_squares = (
        F.abs(sum_squares - row_contribution) + _PRIOR_ROWS * global_stats["within"]
    )
    group_z_score = sqrt(
        row_contribution * (count + (_PRIOR_ROWS - 2)) / peer_sum_squares
    )
    global_z_score = (
        F.abs(col(name) - global_stats["mean"]) * global_stats["variance"] ** -0.5
    )
    return when(count > 1, group_z_score).otherwise(global_z_score)
