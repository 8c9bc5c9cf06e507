"""Approximate aggregations using mergeable sketches, whose size does not depend on the number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    xxhash64,
)

from starmill.functions.dates import month_label
from starmill.operators.ordering import add_row_numbers
from starmill.warehouse.store import Table

BUYER_SKETCHES = Table(
    "SUMMARY_BrandBuyers",
    {
        "brand": "string",
        "year": "int",
        "number_month": "int",
        "facts": "bigint",
        "sketch": "binary",
    },
)

# 2^14 buckets or retained hashes put the standard error of a distinct count below one percent.
_SKETCH_BITS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
# With this many counters, the error in an item's count is less than 0.03% of the total line count.
_MAX_TRACKED_ITEMS = 10_000
# Pre-aggregate sketches into this many groups, so that no single task merges a sketch from every input partition.
_MERGE_GROUPS = 256


def build_monthly_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Return the purchase count and a HyperLogLog sketch of buyers per brand and month."""
    return (
        sales.filter("quantity > 0")
        .groupBy("brand", "year", "number_month")
        .agg(
            count("*").alias("facts"),
            hll_sketch_agg(xxhash64("card_code"), _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each brand's distinct buyers per month, per year and overall, using only the monthly sketches."""
    periods = array(
        month_label(col("year"), col("number_month")),
        col("year").cast("string"),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("brand", "period")
        .agg(
            F.sum("facts").alias("facts"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def buyer_overlap(sales: DataFrame) -> DataFrame:
    """Estimate the size of the buyer intersection and union for each pair of brands using theta sketches."""
    sketches = (
        sales.filter("quantity > 0")
        .groupBy("brand")
        .agg(theta_sketch_agg(xxhash64("card_code"), _SKETCH_BITS).alias("sketch"))
    )
    brands = add_row_numbers(sketches, ["brand"], "number")
    # Each pair is one output row, so the row count depends on the number of brands, not on sales volume.
    right_brands = brands.filter("number > 1").selectExpr(
        "brand AS brand_b",
        "sketch AS sketch_b",
        "explode(sequence(1, number - 1)) AS number",
    )
    pairs = right_brands.join(brands, "number").selectExpr(
        "brand AS brand_a",
        "brand_b",
        "theta_sketch_estimate(theta_intersection(sketch, sketch_b)) AS shared_buyers",
        f"theta_sketch_estimate(theta_union(sketch, sketch_b, {_SKETCH_BITS})) AS either_buyers",
    )
    return pairs.withColumn("shared_buyers", least("shared_buyers", "either_buyers"))


def amount_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of positive line amounts per year and brand."""
    quantiles = percentile_approx("doct_total_fc", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        sales.filter("doct_total_fc > 0")
        .groupBy("year", "brand")
        .agg(count("*").alias("facts"), quantiles.alias("amounts"))
        .selectExpr(
            "year",
            "brand",
            "facts",
            "amounts[0] AS p50",
            "amounts[1] AS p90",
            "amounts[2] AS p99",
        )
    )


def estimate_frequent_items(
    invoice_lines: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return item codes estimated to appear on at least ``min_share`` of the lines with a non-null item code."""
    merged_sketch = (
        invoice_lines.filter("item_code IS NOT NULL")
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr("count(1) AS lines"),
            expr(f"approx_top_k_accumulate(item_code, {_MAX_TRACKED_ITEMS}) AS sketch"),
        )
        # Group by a constant so that empty input produces no rows; Spark cannot combine zero sketches.
        .groupBy(lit("all"))
        .agg(
            expr("sum(lines) AS total_lines"),
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS}) AS sketch"),
        )
    )
    return (
        merged_sketch.selectExpr(
            "total_lines",
            f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_ITEMS}))",
        )
        .filter(col("count") >= col("total_lines") * min_share)
        .selectExpr("item AS item_code", "count AS line_count", "total_lines")
    )
