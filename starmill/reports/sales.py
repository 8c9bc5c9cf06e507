"""Net sales by period, zone, country and brand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, month, when

from starmill.functions.amounts import (
    fact_totals,
    round_amount,
    rounded_total,
    safe_ratio,
    total,
)
from starmill.functions.dates import month_index, month_start
from starmill.operators.ordering import top_n_per_group
from starmill.operators.staging import materialize
from starmill.warehouse.store import Table

SALES_CUBE = Table(
    "SUMMARY_SalesCube",
    {
        "year": "int",
        "country": "string",
        "brand": "string",
        "facts": "bigint",
        "customers": "bigint",
        "usd": "double",
        "crc": "double",
    },
)


def by_month_and_zone(sales: DataFrame) -> DataFrame:
    """Aggregate fact counts and USD and CRC totals by month and customer zone."""
    return sales.groupBy("year", "number_month", "zone").agg(*fact_totals())


def calendar_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales by month, quarter, year and grand total, with the USD amount sourced from monthly files."""
    calendar_cols = ["year", "quarter", "number_month"]
    measures = ["facts", "quantity", "usd", "crc", "json_usd"]
    # Pre-aggregate by month so the rollup does not expand every fact row four times.
    monthly_totals = sales.groupBy(*calendar_cols).agg(
        *fact_totals(),
        total("quantity").alias("quantity"),
        total("if(from_json, doct_total_fc, NULL)").alias("json_usd"),
    )
    level = "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS level"
    rollup = monthly_totals.rollup(*calendar_cols).agg(
        F.expr(level), *[F.sum(name).alias(name) for name in measures]
    )
    return rollup.select("level", *calendar_cols, *measures)


def cube(sales: DataFrame) -> DataFrame:
    """Compute totals and exact distinct customer counts for every grouping set of year, country and brand."""
    sum_exprs = [F.sum(name).alias(name) for name in ("facts", "usd", "crc")]
    customer_cols = ["card_code", "country"]
    # Each customer belongs to one country. Computing the year and brand subtotals per customer first
    # turns the distinct count into a row count that is additive across countries.
    customer_totals = sales.groupingSets(
        [
            [*customer_cols, "year", "brand"],
            [*customer_cols, "year"],
            [*customer_cols, "brand"],
            customer_cols,
        ],
        *customer_cols,
        "year",
        "brand",
    ).agg(*fact_totals())
    country_totals = customer_totals.groupBy("year", "country", "brand").agg(
        count("*").alias("customers"), *sum_exprs
    )
    return (
        country_totals.groupingSets(
            [["year", "country", "brand"], ["year", "brand"]],
            "year",
            "country",
            "brand",
        )
        .agg(F.sum("customers").alias("customers"), *sum_exprs)
        .select(*SALES_CUBE.columns)
    )


def top_products_by_zone(
    sales: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by net USD sales per quarter and zone, breaking ties by lowest item code."""
    group_cols = ["year", "quarter", "zone"]
    totals = sales.groupBy(*group_cols, "item_code").agg(
        rounded_total("quantity").alias("quantity"),
        rounded_total("doct_total_fc").alias("usd"),
    )
    top_items = top_n_per_group(totals, group_cols, [desc("usd"), "item_code"], top_n)
    return top_items.join(products, "item_code").select(
        *group_cols, "place", "item_code", "item_name", "quantity", "usd"
    )


def brand_growth(sales: DataFrame) -> DataFrame:
    """Compute each brand's net USD sales, year-over-year growth and year-to-date total for every month."""
    monthly_totals = materialize(
        sales.groupBy("brand", month_index("date").alias("month_no")).agg(
            rounded_total("doct_total_fc").alias("usd")
        )
    )
    all_months = monthly_totals.agg(
        F.expr("sequence(min(month_no), max(month_no))")
    ).scalar()
    brands = monthly_totals.select("brand").distinct().withColumn("months", all_months)
    month_spine = brands.selectExpr("brand", "explode(months) AS month_no")
    start = month_start(col("month_no"))
    dense_totals = month_spine.join(
        monthly_totals, ["brand", "month_no"], "left"
    ).select(
        "brand",
        F.year(start).alias("year"),
        month(start).alias("number_month"),
        F.expr("coalesce(usd, 0) AS usd"),
    )
    metrics = dense_totals.withColumns(
        {
            "year_to_date": round_amount(
                "sum(usd) OVER (PARTITION BY brand, year ORDER BY number_month)"
            ),
            "prior_usd": F.expr(
                "lag(usd, 12) OVER (PARTITION BY brand ORDER BY year, number_month)"
            ),
        }
    )
    return metrics.withColumn("growth", safe_ratio(col("usd"), col("prior_usd")) - 1)


def price_volume_variance(
    sales: DataFrame, base_year: int, current_year: int
) -> DataFrame:
    """Split each brand's change in gross sales into price, volume, new-item and lost-item effects."""
    years = {"base": base_year, "current": current_year}
    gross_sales = sales.filter(col("year").isin(*years.values())).filter(
        "quantity > 0 AND price IS NOT NULL"
    )
    item_totals = gross_sales.groupBy("brand", "item_code").agg(
        *[
            F.sum(when(col("year") == year, col(measure))).alias(f"{period}_{name}")
            for period, year in years.items()
            for name, measure in (("units", "quantity"), ("usd", "doct_total_fc"))
        ]
    )
    effect_exprs = {
        "base_usd": "base_usd",
        "current_usd": "current_usd",
        "price_effect": "(current_usd / current_units - base_usd / base_units) * current_units",
        "volume_effect": "(current_units - base_units) * (base_usd / base_units)",
        "new_usd": "if(base_units IS NULL, current_usd, NULL)",
        "lost_usd": "if(current_units IS NULL, base_usd, NULL)",
    }
    return item_totals.groupBy("brand").agg(
        *[total(expr).alias(name) for name, expr in effect_exprs.items()]
    )
