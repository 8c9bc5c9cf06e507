"""Product performance reports: margins, ABC classification, stock cover, price history and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    size,
    struct,
    when,
)

from starmill.functions.amounts import (
    EXACT_AMOUNT,
    fact_totals,
    round_amount,
    rounded_total,
    safe_ratio,
    total,
)
from starmill.functions.dates import month_index
from starmill.operators.running import running_sum, with_running
from starmill.operators.sizing import small_tasks
from starmill.operators.staging import materialize, stage

# A product is in class A or B if higher-ranked products account for less than this percentage of sales.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def compute_supplier_margins(
    sales: DataFrame, products: DataFrame, partners: DataFrame
) -> DataFrame:
    """Compute yearly gross margin per supplier, using each product's average depot price as its unit cost."""
    supplier_totals = (
        sales.filter("quantity IS NOT NULL AND price IS NOT NULL")
        .groupBy("year", "item_code")
        .agg(*fact_totals(), total("quantity").alias("quantity"))
        .join(
            products.selectExpr("item_code", "avg_price", "card_code AS supplier_code"),
            "item_code",
        )
        .groupBy("year", "supplier_code")
        .agg(
            rounded_total("usd").alias("usd"),
            rounded_total("quantity * avg_price").alias("cost"),
            expr("sum(if(avg_price = 0, facts, 0)) AS uncosted_facts"),
        )
        .withColumn("margin", round_amount("usd - cost"))
        .withColumn("margin_share", safe_ratio(col("margin"), col("usd")))
    )
    supplier_names = partners.selectExpr(
        "card_code AS supplier_code", "card_name AS supplier_name"
    )
    return supplier_totals.join(supplier_names, "supplier_code", "left").select(
        "year",
        "supplier_code",
        "supplier_name",
        "usd",
        "cost",
        "margin",
        "margin_share",
        "uncosted_facts",
    )


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products with positive net sales and assign ABC classes by cumulative share of sales."""
    item_totals = (
        sales.groupBy("item_code")
        .agg(rounded_total("doct_total_fc").alias("usd"))
        .filter("usd > 0")
    )
    ranked = with_running(
        item_totals.withColumn("exact", col("usd").cast(EXACT_AMOUNT)),
        [],
        [desc("usd"), "item_code"],
        {"place": running_sum(lit(1)), "so_far": running_sum("exact")},
    )
    return ranked.withColumn("overall", ranked.agg(F.sum("exact")).scalar()).selectExpr(
        "item_code",
        "usd",
        "place",
        "CAST(so_far AS double) / CAST(overall AS double) AS cumulative_share",
        f"""CASE WHEN (so_far - exact) * 100 < overall * {CLASS_A_PERCENT} THEN 'A'
                 WHEN (so_far - exact) * 100 < overall * {CLASS_B_PERCENT} THEN 'B' ELSE 'C' END AS abc_class""",
    )


def compute_stock_cover(
    sales: DataFrame, products: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Compute each product's stock value and days of cover at the sales rate of the last ``lookback_days`` of data."""
    daily_sales = materialize(
        sales.groupBy("item_code", "date").agg(
            F.sum("quantity").alias("quantity"), expr("max(quantity) > 0 AS sold")
        )
    )
    item_activity = (
        daily_sales.withColumn(
            "recent",
            datediff(daily_sales.agg(F.max("date")).scalar(), "date") < lookback_days,
        )
        .groupBy("item_code")
        .agg(
            rounded_total("if(recent, quantity, NULL)").alias("recent_quantity"),
            expr("max(if(sold, date, NULL)) AS last_sold"),
        )
    )
    on_hand = col("on_hand")
    return products.join(item_activity, "item_code", "left").select(
        "item_code",
        "on_hand",
        expr("CAST(on_hand * avg_price AS double) AS stock_usd"),
        expr("coalesce(recent_quantity, 0) AS recent_quantity"),
        when(
            on_hand >= 0,
            safe_ratio(on_hand * float(lookback_days), col("recent_quantity")),
        ).alias("cover_days"),
        "last_sold",
    )


def build_price_history(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping validity periods from each item's most frequent monthly price."""
    priced_lines = invoice_lines.filter("item_code IS NOT NULL AND price > 0")
    headers = invoices.filter("doc_date IS NOT NULL").selectExpr(
        "doc_entry", "trunc(doc_date, 'month') AS valid_from"
    )
    modal_prices = (
        priced_lines.join(headers, "doc_entry")
        .groupBy("item_code", "valid_from", "price")
        .agg(count("*").alias("uses"))
        .groupBy("item_code", "valid_from")
        .agg(expr("max(struct(uses, price)).price AS price"))
    )
    item_window = Window.partitionBy("item_code")
    ordered_window = item_window.orderBy("valid_from")
    price_changes = modal_prices.withColumns(
        {
            "earlier_price": lag("price").over(ordered_window),
            "month_no": row_number().over(ordered_window),
            "months": count("*").over(item_window),
        }
    ).filter("price IS DISTINCT FROM earlier_price")
    next_change_month = coalesce(
        lead("month_no").over(ordered_window), col("months") + 1
    )
    periods = price_changes.select(
        "item_code",
        "valid_from",
        lead("valid_from").over(ordered_window).alias("valid_to"),
        "price",
        (next_change_month - col("month_no")).cast("int").alias("months_seen"),
    )
    with small_tasks(invoice_lines):
        return stage(periods)


def smoothed_demand(sales: DataFrame, weight: float = 0.3) -> DataFrame:
    """Estimate each item's monthly demand by exponential smoothing, with the mean absolute forecast error.

    An item's series runs from its first month to the latest month in ``sales``. ``weight`` is the
    smoothing factor (alpha) applied to each new month.
    """
    series = materialize(
        sales.groupBy("item_code", month_index("date").alias("month_no"))
        .agg(greatest(total("quantity"), lit(0.0)).alias("units"))
        .groupBy("item_code")
        .agg(
            expr("map_from_entries(collect_list(struct(month_no, units))) AS units"),
            expr("min(month_no) AS first_month"),
            expr("max(month_no) AS last_month"),
        )
    )
    dense_series = series.withColumn(
        "latest_month", series.agg(F.max("last_month")).scalar()
    ).selectExpr(
        "item_code",
        "transform(sequence(first_month, latest_month), month -> coalesce(units[month], 0)) AS units",
    )
    # Initializing the level to the first value makes the first step a no-op with zero error.
    smoothed = aggregate(
        "units",
        expr("struct(units[0] AS level, 0D AS error)"),
        lambda state, units: struct(
            (weight * units + (1 - weight) * state["level"]).alias("level"),
            (state["error"] + F.abs(units - state["level"])).alias("error"),
        ),
    )
    return dense_series.select(
        "item_code", size("units").alias("months"), smoothed.alias("state")
    ).selectExpr(
        "item_code",
        "months",
        "state.level AS demand",
        "state.error / nullif(months - 1, 0) AS mean_error",
    )
