"""Test the generic operators against brute-force results, with a skewed key that spans many partitions."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from starmill.operators.baskets import find_frequent_pairs
from starmill.operators.components import connected_components
from starmill.operators.deviations import with_z_scores
from starmill.operators.hierarchy import roll_up
from starmill.operators.integrity import (
    SchemaError,
    count_orphans,
    normalize_headers,
    require_columns,
)
from starmill.operators.medians import compute_exact_medians
from starmill.operators.members import upsert_members, get_new_members, replace_members
from starmill.operators.near_matches import find_one_edit_edges
from starmill.operators.ordering import first_per_key, last_per_key, add_row_numbers
from starmill.operators.running import (
    MAX_WINDOW_GROUP_SIZE,
    running_max,
    running_sum,
    with_running,
)
from starmill.operators.staging import run_concurrently, scratch_tables, split, stage
from starmill.operators.timelines import allocate_fifo, as_of_join
from tests.comparison import assert_rows_equal, collect_rows
from tests.samples import create_df

pytestmark = pytest.mark.usefixtures("scattered")

START_DATE = date(2024, 1, 1)
# Thresholds at which no group, only the hot key's group, and every group is treated as large.
GROUP_SIZE_LIMITS = [MAX_WINDOW_GROUP_SIZE, 60, 0]


def random_skewed_key(rng: random.Random) -> str:
    return "hot" if rng.random() < 0.6 else rng.choice("abcxyz")


def reference_connected_components(edges) -> dict:
    """Map each node to the smallest node in its component, omitting the smallest node itself."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    codes = [f"{number:x}" for number in range(500)] + ["", "Ñ", "～", "\U0001f600"]
    random.Random(partitions).shuffle(codes)
    df = create_df(spark, "code string", [(code,) for code in codes]).repartition(
        partitions
    )
    assert collect_rows(add_row_numbers(df, ["code"], "id", start=7)) == [
        (code, n) for n, code in enumerate(sorted(codes), 7)
    ]


def test_add_row_numbers_handles_empty_input(spark):
    assert add_row_numbers(
        create_df(spark, "code string", []), ["code"], "id"
    ).isEmpty()


@pytest.mark.parametrize("group", [["key"], []])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates(spark, group, include_current):
    rng = random.Random(1)
    rows = [
        (random_skewed_key(rng), position, rng.randint(-50, 50))
        for position in range(400)
    ]
    groups, expected = defaultdict(list), []
    for row in rows:
        groups[row[0] if group else None].append(row)
    for group_rows in groups.values():
        values = [value for _, _, value in group_rows]
        totals = list(zip(accumulate(values), accumulate(values, max)))
        expected += [
            row + total
            for row, total in zip(
                group_rows, totals if include_current else [(None, None), *totals]
            )
        ]

    measures = {"total": running_sum("value"), "peak": running_max("value")}
    df = create_df(spark, "key string, position int, value int", rows)
    assert_rows_equal(
        with_running(df, group, ["position"], measures, include_current), expected
    )


def test_first_and_last_row_per_key(spark):
    df = create_df(
        spark,
        "key string, version int, value string",
        [("a", None, "x"), ("a", 2, None), ("a", 1, "z")],
    )
    assert_rows_equal(first_per_key(df, ["key"], ["version"]), [("a", None, "x")])
    assert_rows_equal(last_per_key(df, ["key"], ["version"]), [("a", 2, None)])


def test_existing_members_keep_ids_and_new_ids_start_after_max(spark):
    existing_df = create_df(
        spark,
        "code string, name string, id bigint",
        [("b", "old", 4), ("d", "gone", 9)],
    )
    incoming_df = create_df(
        spark, "code string, name string", [("c", "new"), ("b", None), ("a", "new")]
    )
    new_rows = [("a", "new", 10), ("c", "new", 11)]
    assert_rows_equal(
        get_new_members(existing_df, incoming_df, ["code"], "id"), new_rows
    )
    assert_rows_equal(
        replace_members(existing_df, incoming_df, ["code"], "id"),
        [*new_rows, ("b", None, 4)],
    )
    assert_rows_equal(
        upsert_members(existing_df, incoming_df, ["code"], "id"),
        [*new_rows, ("b", None, 4), ("d", "gone", 9)],
    )


@pytest.mark.parametrize("largest_plain", GROUP_SIZE_LIMITS)
def test_exact_medians(spark, largest_plain):
    rng = random.Random(2)
    rows = [(random_skewed_key(rng), float(rng.randrange(150))) for _ in range(500)]
    rows += [
        ("one", 3.0),
        ("even", 1.0),
        ("even", 2.0),
        *[("tied", 5.0)] * 3,
        ("tied", 9.0),
    ]
    values_by_key = {
        key: [value for row_key, value in rows if row_key == key] for key, _ in rows
    }
    expected = [
        (key, statistics.median(group), len(group))
        for key, group in values_by_key.items()
    ]
    df = create_df(spark, "key string, value double", rows)
    assert_rows_equal(
        compute_exact_medians(df, ["key"], "value", largest_plain), expected
    )


def test_z_scores_use_leave_one_out_group_statistics(spark):
    rng = random.Random(8)
    rows = [(random_skewed_key(rng), rng.gauss(10, 2)) for _ in range(200)] + [
        ("hot", 500.0),
        ("alone", 3.0),
    ]
    groups = {
        key: [value for row_key, value in rows if row_key == key] for key, _ in rows
    }

    def sum_squared_deviations(values: list[float]) -> float:
        return statistics.pvariance(values) * len(values)

    def compute_z_score(key: str, value: float) -> float:
        peers = [other for other in groups[key] if other != value]
        all_values = [other for _, other in rows]
        if not peers:
            return abs(value - statistics.mean(all_values)) / statistics.pstdev(
                all_values
            )
        pooled_variance = sum(map(sum_squared_deviations, groups.values())) / (
            len(rows) - len(groups)
        )
        variance = (
            (sum_squared_deviations(peers) + 5 * pooled_variance)
            / (len(peers) - 1 + 5)
            * (1 + 1 / len(peers))
        )
        return abs(value - statistics.mean(peers)) / variance**0.5

    invalid_rows = [("hot", None), ("hot", float("inf")), (None, None)]
    scored_df = with_z_scores(
        create_df(spark, "key string, value double", rows + invalid_rows),
        "key",
        {"z": "value"},
    )
    assert_rows_equal(
        scored_df,
        [(*row, compute_z_score(*row)) for row in rows]
        + [(*invalid_row, None) for invalid_row in invalid_rows],
    )


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(150), 150)),
        *[(999, leaf) for leaf in range(200, 300)],
        (5000, 5000),
    ]
    edges += [(rng.randrange(400, 480), rng.randrange(400, 480)) for _ in range(50)] * 2
    assert_rows_equal(
        connected_components(create_df(spark, "a int, b int", edges)),
        reference_connected_components(edges).items(),
    )


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.one_of(st.none(), st.integers(0, 24)), min_size=25, max_size=25))
def test_roll_up_handles_arbitrary_parent_pointers(spark, parents):
    # Always include an 11-node cycle with a 9-node chain leading into it.
    parent_by_node = {
        **dict(enumerate(parents)),
        **{node: node + 1 for node in range(100, 119)},
        119: 109,
    }
    totals = Counter()
    for member in parent_by_node:
        node, visited = member, set()
        while node is not None and node not in visited:
            visited.add(node)
            totals[node] += member + 1
            node = parent_by_node[node]
    nodes_df = create_df(
        spark,
        "code int, boss int, amount bigint",
        [(n, parent, n + 1) for n, parent in parent_by_node.items()],
    )
    assert_rows_equal(roll_up(nodes_df, "code", "boss", ["amount"]), totals.items())


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    def is_one_edit_apart(first: str, second: str) -> bool:
        shorter, longer = sorted((first, second), key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(4)
    texts = {"".join(rng.choices("abc", k=rng.randint(5, 7))) for _ in range(150)}
    texts |= {"xy" * 600, "xy" * 599 + "x", "z" + "xy" * 600, "yx" + "xy" * 599}
    for length in (63, 64, 65, 128, 129):
        for position in {0, 62, min(63, length - 1), min(64, length - 1), length - 1}:
            for typo in ("", "!", "!!"):
                text = "".join(rng.choices("defg", k=length))
                texts |= {text, text[:position] + typo + text[position + 1 :]}
    edges = collect_rows(
        find_one_edit_edges(
            create_df(spark, "name string, id string", [(t, t) for t in texts]),
            "name",
            "id",
        )
    )
    assert all(is_one_edit_apart(*edge) for edge in edges)
    assert reference_connected_components(edges) == reference_connected_components(
        pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    )


@pytest.mark.parametrize(("support", "block_size"), [(3, 512), (3, 6), (2, 4), (1, 7)])
def test_frequent_pairs_are_exact_regardless_of_block_size(spark, support, block_size):
    rng = random.Random(5)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 30, 30, 25, 20, *rng.choices(range(1, 9), k=60)]
    ]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    item_counts = Counter(item for items in baskets for item in items)
    basket_items_df = create_df(
        spark,
        "basket bigint, item int",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= support
    ]
    assert_rows_equal(
        find_frequent_pairs(basket_items_df, support, block_size), expected
    )


def test_two_full_catalog_baskets_are_not_exploded_into_pairs(spark):
    items_df = spark.range(60_000).toDF("item")
    basket_items_df = items_df.selectExpr(
        "explode(array(-1L, -2L, item DIV 2)) AS basket", "item"
    )
    pair_summary_df = find_frequent_pairs(basket_items_df, 3).selectExpr(
        "count(1)", "every(item_b = item_a + 1 AND together = 3)"
    )
    assert_rows_equal(pair_summary_df, [(30_000, True)])


def test_as_of_join_matches_latest_event_on_or_before_date(spark):
    rng = random.Random(6)
    events = [
        (random_skewed_key(rng), START_DATE + timedelta(rng.randrange(5, 40)), entry)
        for entry in range(120)
    ]
    lookups = [
        (random_skewed_key(rng), START_DATE + timedelta(rng.randrange(45)))
        for _ in range(80)
    ]
    prior_events = [
        [
            (event_date, entry)
            for event_key, event_date, entry in events
            if event_key == key and event_date <= day
        ]
        for key, day in lookups
    ]
    expected = [
        (*lookup, *max(candidates, default=(None, None)))
        for lookup, candidates in zip(lookups, prior_events)
    ]
    null_rows = [(None, START_DATE), ("hot", None)]
    joined_df = as_of_join(
        create_df(spark, "key string, day date", lookups + null_rows),
        create_df(
            spark,
            "key string, day date, entry int",
            events + [(*row, 999) for row in null_rows],
        ),
        ["key"],
        "day",
        "entry",
        "found",
    )
    assert_rows_equal(
        joined_df.select("key", "day", "found.*"),
        expected + [(*row, None, None) for row in null_rows],
    )


@pytest.mark.parametrize("largest_plain", GROUP_SIZE_LIMITS)
def test_fifo_allocation_matches_sequential_reference(spark, largest_plain):
    rng = random.Random(7)
    supply, demand = (
        [
            (
                random_skewed_key(rng),
                START_DATE + timedelta(rng.randrange(25)),
                entry,
                rng.randint(1, 6) / 2,
            )
            for entry in range(150)
        ]
        for _ in range(2)
    )
    remaining_supply = {entry: units for _, _, entry, units in supply}
    expected = []
    for key, demand_date, entry, unmet_demand in sorted(demand):
        for supply_key, supply_date, supply_entry, _ in sorted(supply):
            if (
                supply_key == key
                and supply_date <= demand_date
                and (allocated := min(unmet_demand, remaining_supply[supply_entry]))
            ):
                expected.append((key, entry, supply_entry, allocated))
                unmet_demand, remaining_supply[supply_entry] = (
                    unmet_demand - allocated,
                    remaining_supply[supply_entry] - allocated,
                )
        if unmet_demand:
            expected.append((key, entry, None, unmet_demand))

    input_dfs = [
        create_df(spark, "key string, date date, entry int, units double", rows)
        for rows in (supply, demand)
    ]
    allocations_df = allocate_fifo(*input_dfs, ["key"], largest_plain)
    assert_rows_equal(
        allocations_df.withColumn("units", col("units").cast("double")), expected
    )


def test_orphan_counts_ignore_duplicate_dimension_keys(spark):
    facts_df = create_df(
        spark, "item string, day int", [("a", 1), ("x", 1), ("x", None), (None, 2)]
    )
    dimensions = {
        "items": create_df(spark, "item string", [("a",), ("a",), ("b",)]),
        "days": create_df(spark, "day int", []),
    }
    assert_rows_equal(
        count_orphans(facts_df, dimensions),
        [("items", 4, 1, 2, 1), ("days", 4, 1, 3, 2)],
    )
    assert_rows_equal(
        count_orphans(facts_df.limit(0), dimensions),
        [("items", 0, 0, 0, 0), ("days", 0, 0, 0, 0)],
    )


def test_normalizes_headers_and_validates_required_columns(spark):
    df = spark.range(1).selectExpr("id AS ` Fecha `", "id AS Extra")
    assert require_columns(normalize_headers(df), ["fecha"], "rows").columns == [
        "fecha",
        "extra",
    ]
    with pytest.raises(SchemaError, match="lacks the columns rate"):
        require_columns(df, ["rate"], "rows")
    with pytest.raises(SchemaError, match="more than once: fecha"):
        normalize_headers(df.toDF(" Fecha", "FECHA"))


def test_split_routes_each_row_to_exactly_one_output(spark):
    df = create_df(
        spark, "size int, name string", [(1, None), (1, None), (0, "b"), (None, "c")]
    )
    with split(df, col("size") > 0, ["name"], ["size", "name"]) as (
        matched_df,
        unmatched_df,
    ):
        assert_rows_equal(matched_df, [(None,), (None,)])
        assert_rows_equal(unmatched_df, [(0, "b"), (None, "c")])


def test_run_concurrently_propagates_job_failure(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_scratch_tables_are_deleted_on_failure_and_staged_tables_remain(spark):
    with pytest.raises(KeyError), scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        staged_df = stage(scratch_df)
        scratch_files = [
            Path(uri.removeprefix("file:")) for uri in scratch_df.inputFiles()
        ]
        assert all(path.exists() for path in scratch_files)
        raise KeyError
    assert not any(path.exists() for path in scratch_files)
    assert_rows_equal(staged_df, [(0,), (1,), (2,)])


def test_row_numbers_follow_sort_order_with_scratch_tables(spark, scattered):
    with scratch_tables(spark) as write_scratch:
        numbered_df = add_row_numbers(
            spark.range(1000), [desc("id")], "place", start=0, keep=write_scratch
        )
        assert dict(numbered_df.collect()) == {
            number: 999 - number for number in range(1000)
        }
        assert (
            add_row_numbers(
                spark.range(0), ["id"], "place", keep=write_scratch
            ).collect()
            == []
        )
