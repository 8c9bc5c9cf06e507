"""Subtree rollups over a parent-child hierarchy that may contain cycles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmill.operators.staging import materialize_with_metrics


def roll_up(
    nodes: DataFrame, key: str, parent_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum each measure over every node and all its descendants.

    ``parent_col`` must be null or reference an existing key, and ``nodes`` is scanned several times. Pointer
    jumping doubles the distance covered in each iteration, so a hierarchy of depth d takes about log2(d)
    iterations over one row per node. The transitive closure is never materialized.
    """
    state = nodes.selectExpr(
        f"{key} AS node", f"{parent_col} AS ahead", f"{key} AS lowest", *measures
    )
    previous_target_count = None
    while True:
        state, (target_count, changed_count) = materialize_with_metrics(
            _pointer_jump(state, measures), "count(is_target)", "count_if(lowest_fell)"
        )
        # Once the set of pointer targets stops shrinking, it contains only nodes on cycles.
        if target_count == 0 or (
            target_count == previous_target_count and not changed_count
        ):
            break
        previous_target_count = target_count

    # Totals on a cycle are overcounted, so recompute them. All nodes on a cycle have the same descendants:
    # the cycle itself and every subtree attached to it. Each cycle is identified by its smallest node.
    cycle_nodes = state.filter("is_target").select("node", "lowest")
    cycle_totals = (
        nodes.selectExpr(f"{key} AS node", *measures)
        .join(state.select("node", "ahead"), "node")
        .join(cycle_nodes.withColumnRenamed("node", "ahead"), "ahead")
        .groupBy("lowest")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    acyclic_totals = state.filter("is_target IS NULL").select("node", *measures)
    return acyclic_totals.unionByName(
        cycle_nodes.join(cycle_totals, "lowest").drop("lowest")
    ).withColumnRenamed("node", key)


def _pointer_jump(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each node's totals to its target, advance its pointer to the target's target, and mark that node."""
    ancestors = state.selectExpr(
        "node AS ahead", "ahead AS further", "lowest AS lowest_ahead"
    )
    messages = state.join(ancestors, "ahead", "left").selectExpr(
        "* EXCEPT (node)",
        "stack(3, node, 'self', ahead, 'totals', further, 'mark') AS (node, message)",
    )
    return (
        messages.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            expr("max(further) FILTER (WHERE message = 'self') AS ahead"),
            expr(
                "max(least(lowest, lowest_ahead)) FILTER (WHERE message = 'self') AS lowest"
            ),
            expr(
                "max(lowest_ahead < lowest) FILTER (WHERE message = 'self') AS lowest_fell"
            ),
            expr("max(true) FILTER (WHERE message = 'mark') AS is_target"),
            *[
                expr(f"sum({name}) FILTER (WHERE message <> 'mark') AS {name}")
                for name in measures
            ],
        )
    )
