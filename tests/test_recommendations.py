"""Test that the recommender shuffles only rows that can affect its result."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.models import recommendations
from starmill.operators import baskets
from tests.comparison import assert_rows_equal
from tests.samples import create_df


def record_calls(monkeypatch, module, name: str) -> list[tuple]:
    calls, original = [], getattr(module, name)

    def spy(*args) -> DataFrame:
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(module, name, spy)
    return calls


def test_infrequent_pairs_are_pruned_early_unless_wide_basket_can_add_support(
    spark, monkeypatch
):
    adjacent_pairs = [[item, (item + 1) % 50] for item in range(50)]
    all_baskets = [*adjacent_pairs, [7, 8], [100, 101], [3, 100], range(100, 110)]
    basket_items_df = create_df(
        spark,
        "basket bigint, item int",
        [(n, item) for n, items in enumerate(all_baskets) for item in items],
    )
    lookup_calls = record_calls(monkeypatch, baskets, "_add_baskets_set_aside")
    assert_rows_equal(
        baskets.find_frequent_pairs(basket_items_df, 2, block_size=4),
        [(7, 8, 2, 3, 3), (100, 101, 2, 3, 2)],
    )
    assert lookup_calls[0][0].count() == 2


def test_only_customers_who_bought_most_best_sellers_join_full_ranking(
    spark, monkeypatch
):
    items = [f"P{number:02d}" for number in range(30)]
    items_by_customer = {
        f"C{count}": items[:count] for count in (1, 18, 19, 29, 30)
    } | {"gaps": items[1:6:2]}
    ranked_items = sorted(
        items,
        key=lambda item: (
            -sum(item in purchased for purchased in items_by_customer.values()),
            item,
        ),
    )
    expected = [
        (customer, item, rank)
        for customer, purchased in items_by_customer.items()
        for rank, item in enumerate(
            [item for item in ranked_items if item not in purchased][:2], 1
        )
    ]
    purchases = [
        (customer, item)
        for customer, purchased in items_by_customer.items()
        for item in purchased
    ]
    purchases_df = create_df(spark, "card_code string, item_code string", purchases)
    join_calls = record_calls(monkeypatch, recommendations, "splittable_join")
    assert_rows_equal(
        recommendations.recommend_popular_items(purchases_df, places=2), expected
    )
    assert_rows_equal(
        join_calls[0][1].select("card_code"), [("C19",), ("C29",), ("C30",)]
    )
