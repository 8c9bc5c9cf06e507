"""Market basket analysis. A basket is the set of items on one invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, greatest

from starmill.operators.baskets import find_frequent_pairs
from starmill.operators.components import connected_components
from starmill.operators.joins import splittable_join
from starmill.operators.staging import materialize

MIN_SUPPORT = 3


def bought_together(
    invoice_lines: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return item pairs that co-occur in at least ``min_support`` baskets, with confidence and lift."""
    basket_items = _get_basket_items(invoice_lines)
    pairs = find_frequent_pairs(basket_items, min_support).withColumn(
        "baskets", basket_items.agg(count_distinct("basket")).scalar()
    )
    return pairs.selectExpr(
        "* EXCEPT (baskets)",
        "together / baskets_a AS confidence",
        "together / baskets_a * baskets / baskets_b AS lift",
    )


def find_item_families(
    invoice_lines: DataFrame, min_support: int = MIN_SUPPORT, max_basket_ratio: int = 10
) -> DataFrame:
    """Group items into connected components of frequent pairs with confidence >= ``1 / max_basket_ratio`` both ways."""
    basket_items = _get_basket_items(invoice_lines)
    edges = find_frequent_pairs(basket_items, min_support).filter(
        col("together") * max_basket_ratio >= greatest("baskets_a", "baskets_b")
    )
    items = (
        basket_items.selectExpr("item AS node")
        .distinct()
        .join(connected_components(edges.select("item_a", "item_b")), "node", "left")
        .selectExpr("node AS item_code", "coalesce(root, node) AS family")
    )
    family_sizes = items.groupBy("family").agg(count("*").alias("family_size"))
    return splittable_join(items, family_sizes, ["family"]).select(
        "item_code", "family", "family_size"
    )


def _get_basket_items(invoice_lines: DataFrame) -> DataFrame:
    return materialize(
        invoice_lines.selectExpr("doc_entry AS basket", "item_code AS item")
        .dropna()
        .distinct()
    )
