"""Exact co-occurrence counts for item pairs, for baskets of any size.

Pair generation is quadratic in basket size. Four optimizations limit the cost without affecting
the counts:

* Items in fewer than ``support`` baskets cannot be part of a frequent pair and are pruned.
* A pair that shares ``support`` baskets also shares one that is not among either item's
  ``support - 1`` widest (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006). Each item's
  widest baskets are therefore set aside during candidate generation and only used for verification.
  A single invoice that lists the whole catalogue has a cost linear in its line count.
* The remaining items of a wide basket are split into blocks. Each pair of blocks becomes a row, so
  the work can be distributed across tasks.
* Pairs are shuffled as two integer ids. Items that appear in a wide basket get negative ids, so the
  task that counts a pair can tell whether a set-aside basket could increase its count. If not, a
  pair below ``support`` is dropped immediately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starmill.operators.frames import union_all
from starmill.operators.joins import splittable_join
from starmill.operators.ordering import top_n_per_group
from starmill.operators.staging import materialize, repartition_for_parallelism, stage

BLOCK_SIZE = 512


def find_frequent_pairs(
    basket_items: DataFrame, support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``support`` baskets.

    ``basket_items`` must have distinct (``basket``, ``item``) rows and is scanned several times. The result
    includes the pair count, ``together``, and each item's basket count, ``baskets_a`` and ``baskets_b``.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("width"))
    wide_baskets = stage(basket_sizes.filter(col("width") > block_size))
    items_with_width = splittable_join(basket_items, wide_baskets, ["basket"], "left")
    item_index = stage(_index_frequent_items(items_with_width, support))
    frequent = items_with_width.join(item_index, "item").selectExpr(
        "basket", "number AS item", "width"
    )

    if wide_baskets.isEmpty():
        pair_counts = _count(
            _pairs_within_blocks(_group_into_blocks(frequent, ["basket"]))
        )
    else:
        narrow_blocks = _group_into_blocks(frequent.filter("width IS NULL"), ["basket"])
        pair_counts = _count_pairs_with_wide_baskets(
            narrow_blocks,
            stage(frequent.filter("width IS NOT NULL")),
            support,
            block_size,
        )
    item_lookup = item_index.select("number", struct("item", "baskets"))
    return (
        pair_counts.filter(col("together") >= support)
        .join(item_lookup.toDF("item_a", "one"), "item_a")
        .join(item_lookup.toDF("item_b", "other"), "item_b")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b", "together")
        .selectExpr("a.item", "b.item", "together", "a.baskets", "b.baskets")
        .toDF("item_a", "item_b", "together", "baskets_a", "baskets_b")
    )


def _index_frequent_items(items_with_width: DataFrame, support: int) -> DataFrame:
    """Assign an id, ``number``, to each item that meets ``support``. Items in a wide basket get negative ids."""
    item_counts = items_with_width.groupBy("item").agg(
        count("*").alias("baskets"), expr("count(width) > 0 AS in_wide")
    )
    indexed = item_counts.filter(col("baskets") >= support).withColumn(
        "number", monotonically_increasing_id()
    )
    return indexed.selectExpr(
        "item", "baskets", "if(in_wide, -1 - number, number) AS number"
    )


def _count_pairs_with_wide_baskets(
    narrow_blocks: DataFrame, wide_items: DataFrame, support: int, block_size: int
) -> DataFrame:
    set_aside = stage(
        top_n_per_group(
            wide_items, ["item"], [desc("width"), desc("basket")], support - 1
        )
    )
    remaining = wide_items.join(set_aside, ["basket", "item"], "left_anti")
    block_counts = remaining.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    block_assignments = splittable_join(remaining, block_counts, ["basket"]).withColumn(
        "block", pmod(xxhash64("item"), "blocks")
    )
    wide_blocks = _group_into_blocks(block_assignments, ["basket", "block", "blocks"])
    pairs = union_all(
        [
            _pairs_within_blocks(narrow_blocks),
            _pairs_within_blocks(wide_blocks),
            _pairs_across_blocks(wide_blocks),
        ]
    )
    candidates = _count(pairs).filter(
        f"together >= {support} OR (item_a < 0 AND item_b < 0)"
    )
    return _add_baskets_set_aside(candidates, set_aside, wide_items, support)


def _add_baskets_set_aside(
    pair_counts: DataFrame, set_aside: DataFrame, wide_items: DataFrame, support: int
) -> DataFrame:
    """Add co-occurrences from either item's set-aside baskets to the pairs that can still reach ``support``."""
    set_aside_by_item = set_aside.groupBy("item").agg(collect_list("basket"))
    for side in ("a", "b"):
        pair_counts = splittable_join(
            pair_counts,
            set_aside_by_item.toDF(f"item_{side}", f"aside_{side}"),
            [f"item_{side}"],
            "left",
        )
    baskets_to_check = array_union(
        coalesce("aside_a", array()), coalesce("aside_b", array())
    )
    pairs = pair_counts.select(
        "item_a", "item_b", "together", baskets_to_check.alias("aside")
    )
    candidates = materialize(pairs.filter(col("together") + size("aside") >= support))
    confirmed = (
        candidates.selectExpr("item_a", "item_b", "explode(aside) AS basket")
        .join(
            wide_items.selectExpr("basket", "item AS item_a"),
            ["basket", "item_a"],
            "left_semi",
        )
        .join(
            wide_items.selectExpr("basket", "item AS item_b"),
            ["basket", "item_b"],
            "left_semi",
        )
        .selectExpr("item_a", "item_b", "1L AS together")
    )
    partial_counts = candidates.drop("aside").unionByName(confirmed)
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("together").alias("together")
    )


def _group_into_blocks(basket_items: DataFrame, block_cols: list[str]) -> DataFrame:
    return basket_items.groupBy(*block_cols).agg(
        sort_array(collect_list("item")).alias("items")
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.selectExpr("items", "posexplode(items) AS (position, item_a)")
    return exploded.selectExpr(
        "item_a", "explode(slice(items, position + 2, size(items))) AS item_b"
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    block_pairs = blocks.filter("block + 1 < blocks").selectExpr(
        "basket",
        "items AS earlier_items",
        "explode(sequence(block + 1, blocks - 1)) AS block",
    )
    return (
        repartition_for_parallelism(
            block_pairs.join(blocks, ["basket", "block"]),
            "basket",
            "block",
            col("earlier_items")[0],
        )
        .selectExpr("explode(earlier_items) AS one", "items")
        .selectExpr("one", "explode(items) AS other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("together"))
