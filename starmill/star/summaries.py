"""Sales from the outlets' monthly summaries, which have no customer, salesperson or day-level detail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat, lit

from starmill.functions.amounts import checked_cast, truncate_toward_zero
from starmill.functions.dates import month_label
from starmill.operators.ordering import first_per_key
from starmill.star.rates import get_monthly_rates
from starmill.warehouse.tables import DIM_PRODUCT

# Placeholder dimension members for monthly sales, and defaults for items missing from the master data.
PLACEHOLDER_CUSTOMER = {
    "card_code": "DUMMY_JSON",
    "card_name": "Cliente JSON",
    "card_type": "C",
    "country": "XXX",
    "zone": "Desconocido",
}
PLACEHOLDER_SALESPERSON = {
    "slp_code": -1,
    "slp_name": "Vendedor JSON",
    "active": None,
    "gestor": None,
}
INFERRED_NAME_PREFIX = "Producto "
INFERRED_PRODUCT = {
    "brand": "Desconocido",
    "on_hand": 0,
    "card_code": "DUMMY",
    "whs_code": "WH01",
    "whs_name": "Warehouse JSON",
}

SALE_POSITION = ["file_id", "period_pos", "sale_pos"]


def infer_missing_products(
    valid_sales_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Build an inferred member for each sold item missing from ``products_df``.

    The price comes from the item's first sale. No surrogate key is assigned.
    """
    first_sales_df = first_per_key(
        valid_sales_df.select("item_code", *SALE_POSITION, "price"),
        ["item_code"],
        SALE_POSITION,
    )
    return first_sales_df.join(products_df, "item_code", "left_anti").select(
        "item_code",
        concat(lit(INFERRED_NAME_PREFIX), "item_code").alias("item_name"),
        checked_cast("price", DIM_PRODUCT.columns["avg_price"]).alias("avg_price"),
        *[lit(value).alias(name) for name, value in INFERRED_PRODUCT.items()],
    )


def match_monthly_rates(sales_df: DataFrame, time_df: DataFrame) -> DataFrame:
    """Left join each sale to its month's rate and rate date, setting ``reason`` on sales that cannot be loaded."""
    # Safe to broadcast: one row per month, regardless of how many quotes the time dimension holds.
    return sales_df.join(
        broadcast(get_monthly_rates(time_df)), ["year", "number_month"], "left"
    ).selectExpr(
        "*",
        "CASE WHEN status <> 'valid' THEN status WHEN date IS NULL THEN 'no_month' END AS reason",
    )


def get_loadable_sales(matched_df: DataFrame) -> DataFrame:
    """Return valid sales that have a rate. Totals are computed before the quantity is truncated to whole units."""
    loadable_df = matched_df.filter("status = 'valid' AND date IS NOT NULL").selectExpr(
        "*",
        "quantity * price * tipo_cambio AS doc_total",
        "quantity * price AS doct_total_fc",
    )
    return loadable_df.withColumn("quantity", truncate_toward_zero(col("quantity")))


def get_rejected_sales(matched_df: DataFrame) -> DataFrame:
    """Return sales that are invalid or have no rate for their month."""
    return matched_df.filter("reason IS NOT NULL").withColumn(
        "period", month_label(col("year"), col("number_month"))
    )


def get_retryable_sales(rejected_df: DataFrame) -> DataFrame:
    """Return sales quarantined only for a missing rate, reset to valid for reprocessing."""
    period_exprs = [
        "int(left(period, 4)) AS year",
        "int(right(period, 2)) AS number_month",
    ]
    return (
        rejected_df.filter("reason = 'no_month'")
        .drop("reason")
        .selectExpr("*", *period_exprs, "'valid' AS status")
    )
