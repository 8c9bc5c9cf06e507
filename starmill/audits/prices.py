"""Detect price outliers relative to each item's median, such as those caused by a misplaced decimal point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starmill.operators.joins import splittable_join
from starmill.operators.medians import compute_exact_medians
from starmill.operators.staging import stage

OUTLIER_FACTOR = 4
MIN_LINES_PER_ITEM = 5


def filter_priced_lines(invoice_lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null item code and a positive price."""
    return invoice_lines.filter("item_code IS NOT NULL AND price > 0")


def compute_median_prices(
    priced_lines: DataFrame, min_lines: int = MIN_LINES_PER_ITEM
) -> DataFrame:
    """Compute ``median_price`` and ``item_lines`` for each item with at least ``min_lines`` priced lines."""
    medians = compute_exact_medians(priced_lines, ["item_code"], "price").filter(
        col("size") >= min_lines
    )
    return stage(medians.toDF("item_code", "median_price", "item_lines"))


def classify_prices(
    df: DataFrame, medians: DataFrame, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Join each item's median and set ``direction`` to ``high`` or ``low`` where ``price`` is an outlier."""
    price = col("price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return splittable_join(df, medians, ["item_code"], "left").withColumn(
        "direction", direction
    )


def find_price_outliers(invoice_lines: DataFrame) -> DataFrame:
    """Return the lines priced above four times, or below a quarter of, their item's median."""
    priced_lines = filter_priced_lines(invoice_lines)
    outliers = classify_prices(
        priced_lines, compute_median_prices(priced_lines)
    ).filter("direction IS NOT NULL")
    return outliers.select(
        "doc_entry",
        "item_code",
        "quantity",
        "price",
        "median_price",
        "item_lines",
        "direction",
    )
