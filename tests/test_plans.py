"""Test query plans for scalability: scan pruning, skew join handling and no Cartesian products."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from starmill.audits.queries import sample_invoices_for_audit
from starmill.operators.joins import splittable_join
from starmill.operators.staging import stage
from starmill.reports.queries import net_sales_by_month_zone, product_price_history
from starmill.sources.tables import Sources
from starmill.sql_specs import load_spec
from starmill.star.dimensions import Dimensions
from starmill.star.documents import (
    read_all_headers,
    get_entry_ranges_by_kind,
    match_documents,
    filter_by_entry_ranges,
)
from starmill.star.views import document_sales, summary_sales
from tests.comparison import assert_matches_sql, assert_rows_equal


def get_query_plan(df: DataFrame, run: bool = False) -> str:
    """Return the formatted query plan. With ``run``, execute the query first to get the final AQE plan."""
    if run:
        df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def as_if_huge(configure) -> None:
    """Simulate large inputs by disabling auto-broadcast and lowering the skew threshold to a few kilobytes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.mark.usefixtures("as_if_huge")
def test_splittable_join_to_group_aggregates_uses_skew_join(spark):
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    group_max_df = df.groupBy("key").agg(F.max("value").alias("highest"))
    baseline_df, splittable_df = (
        joined_df.groupBy("key").agg(expr("count_if(value < highest)"))
        for joined_df in (
            df.join(group_max_df, "key"),
            splittable_join(df, group_max_df, ["key"]),
        )
    )
    assert "skew=true" not in get_query_plan(baseline_df, run=True)
    assert "skew=true" in get_query_plan(splittable_df, run=True)
    assert_rows_equal(splittable_df, baseline_df)


@pytest.mark.usefixtures("as_if_huge")
def test_skew_join_applies_to_item_customer_and_document_keys(spark, small_dir):
    sources = Sources(spark, small_dir)

    def with_hot_keys(table: str, **hot_keys: object) -> DataFrame:
        df = sources[table].repartition(4)
        for seed, (column, hot_key) in enumerate(hot_keys.items()):
            is_hot = F.hash(lit(seed), *df.columns) % 3 == 0
            df = df.withColumn(column, when(is_hot, hot_key).otherwise(col(column)))
        return stage(df)

    fact = document_sales(sources).first()
    skewed_sources = sources.with_tables(
        invoices=with_hot_keys("invoices", card_code=fact.card_code),
        invoice_lines=with_hot_keys(
            "invoice_lines", item_code=fact.item_code, doc_entry=fact.doc_entry
        ),
    )
    plan = get_query_plan(
        document_sales(skewed_sources).select("zone", "brand", "doc_total"), run=True
    )
    skew_join_keys = re.findall(r"skew=true\).*\nLeft keys \[\d\]: \[(\w+)", plan)
    assert {"item_code", "card_code", "doc_entry"} <= set(skew_join_keys), plan


def test_staged_table_is_broadcast_only_within_threshold(spark, configure):
    small_df = stage(spark.range(10**6).selectExpr("id % 5 AS id").distinct())
    assert "BroadcastHashJoin" in get_query_plan(
        spark.range(10**12).join(small_df, "id")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "BroadcastHashJoin" not in get_query_plan(
        spark.range(10**12).join(small_df, "id")
    )


def test_report_reads_only_required_tables_and_columns(spark, small_dir):
    plan = get_query_plan(net_sales_by_month_zone(spark, small_dir))
    assert "EqualTo(card_type,C)" in plan and "EqualTo(active,Y)" in plan
    assert not re.search(
        "article_prices|line_total|doc_total_fc|card_name|item_name", plan
    )


@pytest.mark.parametrize("view", [document_sales, summary_sales])
def test_fact_views_use_only_equi_joins_and_built_in_expressions(
    spark, small_dir, view
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|Window",
        get_query_plan(view(Sources(spark, small_dir))),
    )


def test_entry_range_filter_is_pushed_down_to_line_scan(shop):
    sources = shop()
    entry_ranges = get_entry_ranges_by_kind(
        read_all_headers(sources).filter("doc_entry >= 5")
    )
    plan = get_query_plan(
        filter_by_entry_ranges(
            match_documents(sources, Dimensions.from_sources(sources)), entry_ranges
        )
    )
    assert re.search(
        r"invoice_lines.*\nPushedFilters: .*GreaterThanOrEqual\(doc_entry,5\)", plan
    )
    assert "credit_lines" not in plan


def test_audit_sample_applies_partial_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"row_number\(\), 20, Partial",
        get_query_plan(sample_invoices_for_audit(spark, small_dir)),
    )


def test_price_history_parallelism_scales_with_input_size(spark, small_dir, most_tasks):
    def run_query() -> None:
        assert_matches_sql(
            product_price_history(spark, small_dir),
            load_spec("product_price_history"),
            small_dir,
        )

    assert most_tasks(run_query, 3000) > 24
