"""Tests for sketch-based estimates, compared with exact results, and for audit sampling."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starmill.audits.queries import sample_invoices_for_audit
from starmill.audits.sampling import sample_per_salesperson
from starmill.reports import estimates, queries
from starmill.sources.tables import Sources
from starmill.sql_specs import load_spec
from tests.comparison import assert_rows_equal, collect_rows, fetch_sql_rows


@pytest.fixture(params=["small_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_purchases(folder: str) -> list[tuple]:
    query = f"SELECT brand, year, number_month, card_code FROM ({load_spec('document_sales')}) WHERE quantity > 0"
    return fetch_sql_rows(query, folder)


def assert_buyer_estimates(estimates_df, purchases: list[tuple]) -> None:
    buyers = defaultdict(list)
    for brand, year, month, customer in purchases:
        for period in (f"{year}-{month:02d}", str(year), "all"):
            buyers[brand, period].append(customer)
    rows = collect_rows(estimates_df)
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(customers)) for key, customers in buyers.items()],
    )
    for brand, period, _, estimate in rows:
        assert (
            1
            <= estimate
            == pytest.approx(len(set(buyers[brand, period])), rel=0.05, abs=2)
        )


def assert_overlap_estimates(estimates_df, purchases: list[tuple]) -> None:
    buyers = defaultdict(set)
    for brand, _, _, customer in purchases:
        buyers[brand].add(customer)
    rows = collect_rows(estimates_df)
    assert_rows_equal([row[:2] for row in rows], combinations(sorted(buyers), 2))
    for brand_a, brand_b, intersection_size, union_size in rows:
        exact = len(buyers[brand_a] & buyers[brand_b]), len(
            buyers[brand_a] | buyers[brand_b]
        )
        assert (intersection_size, union_size) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[1])
        )
        assert 0 <= intersection_size <= union_size


def assert_frequent_item_estimates(estimates_df, codes: list[tuple]) -> None:
    counts = Counter(code for (code,) in codes if code is not None)
    line_count = counts.total()
    rows = collect_rows(estimates_df)
    assert {code for code, count in counts.items() if count >= 0.002 * line_count} <= {
        code for code, _, _ in rows
    }
    for code, estimate, total in rows:
        assert total == line_count
        assert abs(estimate - counts[code]) <= 0.001 * line_count <= counts[code]


def test_buyers_by_brand(spark, folder):
    assert_buyer_estimates(
        queries.approx_buyers_by_brand(spark, folder), fetch_purchases(folder)
    )


def test_brand_overlap(spark, folder):
    assert_overlap_estimates(
        queries.approx_brand_buyer_overlap(spark, folder), fetch_purchases(folder)
    )


def test_buyers_and_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    sales_df = spark.range(200_000).selectExpr(
        "string(id % 3) AS brand",
        "2024 AS year",
        "int(id % 2 + 1) AS number_month",
        "string(pmod(hash(id), 150000)) AS card_code",
        "1D AS quantity",
    )
    purchases = collect_rows(sales_df.drop("quantity"))
    assert_buyer_estimates(
        estimates.estimate_buyers_by_period(
            estimates.build_monthly_buyer_sketches(sales_df)
        ),
        purchases,
    )
    assert_overlap_estimates(estimates.buyer_overlap(sales_df), purchases)


def test_amount_quantiles(spark, folder):
    amounts = defaultdict(list)
    query = f"SELECT year, brand, doct_total_fc FROM ({load_spec('document_sales')}) WHERE doct_total_fc > 0"
    for year, brand, amount in sorted(fetch_sql_rows(query, folder)):
        amounts[year, brand].append(amount)
    rows = collect_rows(queries.approx_line_amount_quantiles(spark, folder))
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(group)) for key, group in amounts.items()],
    )
    for year, brand, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(amounts[year, brand], value)
            upper_rank = bisect_right(amounts[year, brand], value)
            assert lower_rank < upper_rank
            assert (
                upper_rank >= (probability - 0.002) * count
                and lower_rank <= (probability + 0.002) * count
            )


def test_frequent_items(spark, folder):
    codes = fetch_sql_rows("SELECT item_code FROM invoice_lines", folder)
    assert_frequent_item_estimates(queries.approx_frequent_items(spark, folder), codes)


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    lines_df = spark.range(300_000).selectExpr(
        "string(if(id % 3 = 0, -floor(sqrt(id % 30000) / 2), id)) AS item_code"
    )
    assert_frequent_item_estimates(
        estimates.estimate_frequent_items(lines_df), collect_rows(lines_df)
    )


def test_audit_sample_is_uniform_and_weighted_by_stratum(spark, folder):
    strata = defaultdict(list)
    for doc_entry, salesperson in sorted(
        fetch_sql_rows("SELECT doc_entry, slp_code FROM invoices", folder)
    ):
        strata[salesperson].append(doc_entry)
    sample = sample_invoices_for_audit(spark, folder).collect()
    assert len({row.doc_entry for row in sample}) == len(sample)
    assert Counter(row.slp_code for row in sample) == {
        code: min(len(stratum), 20) for code, stratum in strata.items()
    }
    for row in sample:
        assert (
            row.group_size
            == len(strata[row.slp_code])
            == pytest.approx(row.weight * min(row.group_size, 20))
        )
    relative_ranks = [
        (strata[row.slp_code].index(row.doc_entry) + 0.5) / row.group_size
        for row in sample
    ]
    assert sum(relative_ranks) / len(sample) == pytest.approx(
        0.5, abs=2 / len(sample) ** 0.5
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    invoices_df = Sources(spark, small_dir)["invoices"]
    sample_df = sample_per_salesperson(invoices_df, 5, seed=3)
    assert_rows_equal(
        sample_per_salesperson(invoices_df.repartition(7), 5, seed=3), sample_df
    )
    assert set(collect_rows(sample_per_salesperson(invoices_df, 5, seed=4))) != set(
        collect_rows(sample_df)
    )
