"""Product recommendations from association rules over items frequently bought together.

*Purchases* are rows of ``doc_entry``, ``card_code`` and ``item_code``. Customers are never scored
against the whole catalogue; candidates are limited to rule consequents and the most popular items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    size,
)

from starmill.operators.baskets import find_frequent_pairs
from starmill.operators.frames import union_all
from starmill.operators.joins import splittable_join
from starmill.operators.ordering import add_row_numbers, top_n_per_group
from starmill.operators.staging import materialize, stage

TOP_K = 10
# Support is the number of invoices with both items; confidence is their share of the antecedent's invoices.
MIN_RULE_SUPPORT = 3
MIN_RULE_CONFIDENCE = 0.1
# The broadcast pool of most popular items holds this many candidates per requested recommendation.
CANDIDATE_POOL_FACTOR = 10

_CUSTOMER_ITEM_KEY = ["card_code", "item_code"]


def get_purchases(
    customers: DataFrame,
    articles: DataFrame,
    invoices: DataFrame,
    invoice_lines: DataFrame,
) -> DataFrame:
    """Return positive-quantity invoice lines for known customers and articles, joined to their headers."""
    lines = invoice_lines.filter("quantity > 0").join(
        articles, "item_code", "left_semi"
    )
    return splittable_join(
        lines, invoices.join(customers, "card_code", "left_semi"), ["doc_entry"]
    )


def count_item_purchases(purchases: DataFrame) -> DataFrame:
    """Count purchases per customer and item as ``times``."""
    return materialize(
        purchases.groupBy(*_CUSTOMER_ITEM_KEY).agg(count("*").alias("times"))
    )


def mine_association_rules(purchases: DataFrame) -> DataFrame:
    """Mine rules from ``item_code`` to ``suggestion`` that meet the minimum support and confidence."""
    basket_items = materialize(
        purchases.selectExpr("doc_entry AS basket", "item_code AS item").distinct()
    )
    both_directions = "stack(2, item_a, item_b, together / baskets_a, item_b, item_a, together / baskets_b)"
    rules = find_frequent_pairs(basket_items, MIN_RULE_SUPPORT).selectExpr(
        f"{both_directions} AS (item_code, suggestion, confidence)"
    )
    return rules.filter(col("confidence") >= MIN_RULE_CONFIDENCE)


def recommend_popular_items(
    purchase_counts: DataFrame, places: int = TOP_K
) -> DataFrame:
    """Recommend the most popular items, by number of buyers, that each customer has not purchased."""
    buyer_counts = purchase_counts.groupBy("item_code").agg(count("*").alias("buyers"))
    item_ranks = add_row_numbers(
        buyer_counts, [desc("buyers"), "item_code"], "chart_rank"
    ).drop("buyers")
    pool_size = CANDIDATE_POOL_FACTOR * places
    candidate_pool = broadcast(item_ranks.filter(col("chart_rank") <= pool_size))
    customers = stage(
        purchase_counts.join(candidate_pool, "item_code", "left")
        .groupBy("card_code")
        .agg(count("*").alias("items"), collect_list("chart_rank").alias("taken"))
    )
    # The pool has enough unpurchased items for most customers, which avoids joining them to the full ranking.
    has_enough_candidates = size("taken") + places <= pool_size
    unpurchased_ranks = (
        f"slice(array_except(sequence(1L, size(taken) + {places}), taken), 1, {places})"
    )
    pool_recommendations = (
        customers.filter(has_enough_candidates)
        .selectExpr(
            "card_code", f"posexplode({unpurchased_ranks}) AS (position, chart_rank)"
        )
        .join(candidate_pool, "chart_rank")
        .selectExpr(*_CUSTOMER_ITEM_KEY, "position + 1 AS place")
    )
    remaining_customers = stage(customers.filter(~has_enough_candidates).drop("taken"))
    return pool_recommendations.unionByName(
        _recommend_from_full_ranking(
            purchase_counts, remaining_customers, item_ranks, places
        )
    )


def _recommend_from_full_ranking(
    purchase_counts: DataFrame, customers: DataFrame, item_ranks: DataFrame, places: int
) -> DataFrame:
    """Return the top-ranked unpurchased items for ``customers``, however many ``items`` they have purchased."""
    # For a customer with n purchased items, the results lie within the first n + places ranks,
    # in runs that start at the top of the ranking or directly after a purchased item.
    ranked_purchases = splittable_join(purchase_counts, customers, ["card_code"]).join(
        item_ranks, "item_code"
    )
    purchased_ranks = ranked_purchases.filter(
        col("chart_rank") <= col("items") + places
    ).select("card_code", "chart_rank")
    unpurchased_ranks = (
        purchased_ranks.unionByName(
            customers.selectExpr("card_code", "0L AS chart_rank")
        )
        .selectExpr(
            "card_code",
            f"posexplode(sequence(chart_rank, chart_rank + {places})) AS (behind, chart_rank)",
        )
        .groupBy("card_code", "chart_rank")
        .agg(F.min("behind").alias("behind"))
        .filter("behind > 0")
    )
    top_ranks = top_n_per_group(
        unpurchased_ranks, ["card_code"], ["chart_rank"], places
    )
    return top_ranks.join(item_ranks, "chart_rank").select(*_CUSTOMER_ITEM_KEY, "place")


def recommend(
    purchase_counts: DataFrame,
    rules: DataFrame,
    fallback: DataFrame,
    places: int = TOP_K,
) -> DataFrame:
    """Return each customer's top unpurchased items by rule score, padding short lists from ``fallback``.

    Items that appear only in the fallback get negative scores.
    """
    rule_candidates = purchase_counts.join(rules, "item_code").selectExpr(
        "card_code", "suggestion AS item_code", "times * confidence AS vote"
    )
    candidates = rule_candidates.unionByName(
        fallback, allowMissingColumns=True
    ).unionByName(purchase_counts, allowMissingColumns=True)
    scores = (
        candidates.groupBy(*_CUSTOMER_ITEM_KEY)
        .agg(
            expr("coalesce(sum(vote), -min(place)) AS score"),
            expr("count(times) > 0 AS is_owned"),
        )
        .filter("NOT is_owned")
    )
    top_items = top_n_per_group(
        scores, ["card_code"], [desc("score"), "item_code"], places
    )
    return top_items.select("card_code", "place", "item_code", "score")


def count_hits(
    test_purchases: DataFrame, **recommendations: DataFrame
) -> dict[str, int]:
    """Count, for each named set of recommendations, the items that the customer later purchased."""
    combined = union_all(
        df.select(lit(name).alias("list"), *_CUSTOMER_ITEM_KEY)
        for name, df in recommendations.items()
    )
    hits = (
        combined.join(
            test_purchases.select(*_CUSTOMER_ITEM_KEY).distinct(), _CUSTOMER_ITEM_KEY
        )
        .groupBy("list")
        .count()
    )
    return dict.fromkeys(recommendations, 0) | dict(hits.collect())
