"""Temporal joins: as-of join and first-in-first-out (FIFO) allocation.

Both union their inputs into one ordered sequence instead of joining them pairwise, so the work stays
linear even when a key has many rows on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, lit, struct, when

from starmill.functions.amounts import EXACT_AMOUNT
from starmill.operators.joins import splittable_join
from starmill.operators.running import (
    MAX_WINDOW_GROUP_SIZE,
    AccumulateFn,
    apply_by_group_size,
    running_max,
    running_sum,
)
from starmill.operators.staging import stage


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    date_col: str,
    tiebreak_col: str,
    output_col: str,
) -> DataFrame:
    """Add a struct ``output_col`` with the date and tiebreaker of the key's latest event as of each row's date.

    Ties within a day go to the highest ``tiebreak_col``. Rows with a null key or date, or with no event
    on or before their date, get null.
    """
    join_keys = [*key, date_col]
    df = stage(df)
    lookup_keys = df.select(*join_keys).dropna()
    # Aggregate to one row per key and day, so the number of days bounds the window partition size.
    daily = (
        _filter_by_keys(
            lookup_keys,
            events.dropna(subset=join_keys).select(*join_keys, tiebreak_col),
            key,
        )
        .unionByName(
            lookup_keys.withColumn("asked", lit(True)), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(F.max(tiebreak_col).alias(tiebreak_col), F.max("asked").alias("asked"))
    )
    event = when(col(tiebreak_col).isNotNull(), struct(date_col, tiebreak_col))
    window = (
        Window.partitionBy(*key)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_events = daily.withColumn(
        output_col, last(event, ignorenulls=True).over(window)
    ).filter("asked")
    return df.join(latest_events.select(*join_keys, output_col), join_keys, "left")


def allocate_fifo(
    supply: DataFrame,
    demand: DataFrame,
    key: Sequence[str],
    max_window_rows: int = MAX_WINDOW_GROUP_SIZE,
) -> DataFrame:
    """Allocate supply to demand in FIFO order per key, using only supply dated on or before the demand.

    Both inputs have the key, ``date``, ``entry`` and positive ``units``, and are processed in date and
    entry order. Units are summed per entry and rounded to four decimals; all later arithmetic is
    exact. The result has the key, ``demand_entry``, ``supply_entry`` and ``units``. Unmet demand has a
    null ``supply_entry`` and is not backordered. Keys with more than ``max_window_rows``
    entries are distributed across tasks.
    """
    demand = stage(demand)
    events = (
        _filter_by_keys(demand, supply, key)
        .withColumn("is_demand", lit(False))
        .unionByName(demand.withColumn("is_demand", lit(True)))
        .groupBy(*key, "date", "is_demand", "entry")
        .agg(F.sum("units").cast(EXACT_AMOUNT).alias("units"))
        .filter("units > 0")
    )
    return apply_by_group_size(events, key, partial(_allocate, key), max_window_rows)


def _filter_by_keys(keys_df: DataFrame, df: DataFrame, key: Sequence[str]) -> DataFrame:
    return splittable_join(df, keys_df.select(*key).distinct(), key, "left_semi")


def _allocate(
    key: Sequence[str], events: DataFrame, accumulate: AccumulateFn
) -> DataFrame:
    """Map each supply and fulfilled demand to an interval of cumulative supply, then allocate by overlap."""
    cumulative_units = {
        "supplied": running_sum(expr("if(is_demand, 0, units)")),
        "demanded": running_sum(expr("if(is_demand, units, 0)")),
    }
    order_by = ["date", "is_demand", "entry"]
    # Unmet demand is not backordered, so its total is the running maximum of cumulative demand minus supply.
    shortfall = {"lapsed": running_max(expr("demanded - supplied"))}
    totals = accumulate(
        accumulate(events, key, order_by, cumulative_units),
        key,
        order_by,
        shortfall,
        include_current=False,
    )
    intervals = totals.selectExpr(
        *key,
        "entry",
        "is_demand",
        "units",
        "if(is_demand, demanded - greatest(lapsed, 0), supplied) - units AS start",
        "if(is_demand, least(demanded - greatest(lapsed, 0), supplied), supplied) AS stop",
    )

    # An overlap begins at the later of two starts, where the other interval is the most recent one on its side.
    latest_intervals = {
        "supply": running_max(expr("if(is_demand, NULL, struct(stop, entry))")),
        "demand": running_max(expr("if(is_demand, struct(stop, entry), NULL)")),
    }
    overlaps = accumulate(
        intervals.filter("stop > start"), key, ["start", "is_demand"], latest_intervals
    )
    allocations = overlaps.filter(
        "supply.stop > start AND demand.stop > start"
    ).selectExpr(
        *key,
        "demand.entry AS demand_entry",
        "supply.entry AS supply_entry",
        "least(supply.stop, demand.stop) - start AS units",
    )
    unmet = intervals.filter("is_demand").selectExpr(
        *key, "entry AS demand_entry", "units - (stop - start) AS units"
    )
    return allocations.unionByName(unmet.filter("units > 0"), allowMissingColumns=True)
