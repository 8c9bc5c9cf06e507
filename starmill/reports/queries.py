"""Entry points that compute each report directly from a source directory, without loading a warehouse.

To report on a loaded warehouse, pass the result of :func:`starmill.star.views.read_stored_sales` to the
underlying report functions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.sizing import small_tasks
from starmill.reports import (
    baskets,
    currency,
    customers,
    estimates,
    products,
    returns,
    sales,
    salespeople,
)
from starmill.sources.monthly_sales import parse_monthly_files, get_valid_sales
from starmill.sources.tables import Sources
from starmill.star.dimensions import Dimensions, build_customer_members
from starmill.star.documents import (
    read_all_lines,
    get_credited_lines,
    aggregate_document_items,
    get_document_lines,
    get_invoiced_lines,
    match_documents,
    get_lines_missing_rate,
)
from starmill.star.rates import (
    build_rate_calendar,
    parse_sheet_quotes,
    build_time_members,
)
from starmill.star.views import (
    union_sales,
    document_sales,
    compute_document_subtotals,
    summary_sales,
)
from starmill.warehouse.store import store_table


def net_sales_by_month_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate net sales in USD and CRC by month and customer zone."""
    return sales.by_month_and_zone(
        compute_document_subtotals(Sources(spark, source_dir))
    )


def sales_calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up all sales by month, quarter, year and grand total, with the amount sourced from monthly files."""
    sources = Sources(spark, source_dir)
    return sales.calendar_rollup(
        union_sales(compute_document_subtotals(sources), summary_sales(sources))
    )


def sales_cube(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build and store a cube of all sales by year, country and brand, including subtotals."""
    sources = Sources(spark, source_dir)
    cube = sales.cube(union_sales(document_sales(sources), summary_sales(sources)))
    with small_tasks(read_all_lines(sources)):
        return store_table(cube, sales.SALES_CUBE, target_dir)


def top_products_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten best-selling products per customer zone and quarter."""
    sources = Sources(spark, source_dir)
    return sales.top_products_by_zone(document_sales(sources), sources["articles"])


def brand_growth_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each brand's monthly net sales, year-over-year growth and year-to-date total."""
    return sales.brand_growth(document_sales(Sources(spark, source_dir)))


def price_volume_variance(
    spark: SparkSession,
    source_dir: str,
    base_year: int = 2024,
    current_year: int = 2025,
) -> DataFrame:
    """Split each brand's gross sales change between two years into price, volume, new-item and lost-item effects."""
    return sales.price_volume_variance(
        document_sales(Sources(spark, source_dir)), base_year, current_year
    )


def rank_salespeople(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank salespeople by monthly net sales within their manager's team."""
    return salespeople.team_ranking(
        compute_document_subtotals(Sources(spark, source_dir))
    )


def manager_hierarchy_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up net sales through every level of the management hierarchy."""
    sources = Sources(spark, source_dir)
    return salespeople.roll_up_hierarchy_sales(
        compute_document_subtotals(sources), sources["salespeople"]
    )


def customer_running_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each customer's cumulative and trailing 30-day net sales."""
    return customers.running_sales(
        compute_document_subtotals(Sources(spark, source_dir))
    )


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        customers.buying_habits(compute_document_subtotals(Sources(spark, source_dir)))
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    return customers.cohort_retention(
        compute_document_subtotals(Sources(spark, source_dir))
    )


def amounts_not_yet_due(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Compute the amount invoiced but not yet due for each day and customer zone."""
    sources = Sources(spark, source_dir)
    customer_members = build_customer_members(
        sources["partners"], sources["code_lists"]
    )
    return customers.amounts_not_yet_due(
        sources["invoices"], customer_members, first_day, last_day
    )


def margin_by_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute yearly gross margin per supplier."""
    sources = Sources(spark, source_dir)
    dimensions = Dimensions.from_sources(sources)
    return products.compute_supplier_margins(
        document_sales(sources, dimensions), dimensions.products, sources["partners"]
    )


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of net sales."""
    return products.abc_classes(document_sales(Sources(spark, source_dir)))


def stock_cover_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's stock value and days of cover at the recent sales rate."""
    sources = Sources(spark, source_dir)
    dimensions = Dimensions.from_sources(sources)
    return products.compute_stock_cover(
        document_sales(sources, dimensions), dimensions.products
    )


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each item's most frequent monthly selling price as validity periods."""
    sources = Sources(spark, source_dir)
    return products.build_price_history(sources["invoices"], sources["invoice_lines"])


def smoothed_item_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each item's current monthly demand by exponential smoothing."""
    return products.smoothed_demand(document_sales(Sources(spark, source_dir)))


def return_rate_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's return rate from invoices and credit notes."""
    sources = Sources(spark, source_dir)
    return returns.compute_return_rates(
        get_document_lines(sources), sources["articles"]
    )


def match_credits_to_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each credited item to the customer's latest invoice for that item as of the credit date."""
    sources = Sources(spark, source_dir)
    credited_items = aggregate_document_items(
        sources["credit_notes"], sources["credit_lines"]
    )
    return returns.match_credits_to_latest_invoice(
        get_invoiced_lines(sources), credited_items
    )


def allocate_credits_oldest_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate returned units to invoices in FIFO order, reporting credits that exceed the invoiced quantity."""
    sources = Sources(spark, source_dir)
    return returns.allocate_credits(
        get_invoiced_lines(sources), get_credited_lines(sources)
    )


def fill_rate_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a daily exchange rate calendar, forward-filling missing rates."""
    return build_rate_calendar(_build_time_dimension(Sources(spark, source_dir)))


def value_lines_at_last_known_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert lines rejected only for a missing exchange rate to CRC at the last known rate."""
    sources = Sources(spark, source_dir)
    dimensions = Dimensions.from_sources(sources)
    return currency.convert_at_last_known_rate(
        get_lines_missing_rate(match_documents(sources, dimensions)), dimensions.time
    )


def compare_monthly_rate_choices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the CRC value of the monthly files across exchange rate selection methods."""
    sources = Sources(spark, source_dir)
    return currency.compare_monthly_rate_methods(
        get_valid_sales(parse_monthly_files(sources["monthly_files"])),
        _build_time_dimension(sources),
    )


def constant_currency_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each brand's CRC sales in constant currency, isolating the exchange rate effect."""
    sources = Sources(spark, source_dir)
    dimensions = Dimensions.from_sources(sources)
    return currency.compute_constant_currency_sales(
        document_sales(sources, dimensions), dimensions.time
    )


def invoice_exchange_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each invoice's exchange gain or loss in CRC between its posting and due dates."""
    sources = Sources(spark, source_dir)
    return currency.compute_exchange_gains(
        sources["invoices"], _build_time_dimension(sources)
    )


def items_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find item pairs that co-occur on invoices, with confidence and lift."""
    return baskets.bought_together(Sources(spark, source_dir)["invoice_lines"])


def product_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group items into families, the connected components of the frequent co-purchase graph."""
    return baskets.find_item_families(Sources(spark, source_dir)["invoice_lines"])


def approx_buyers_by_brand(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store buyer sketches per brand and month, then estimate monthly, yearly and overall distinct buyers."""
    sketches = estimates.build_monthly_buyer_sketches(
        document_sales(Sources(spark, source_dir))
    )
    return estimates.estimate_buyers_by_period(
        store_table(sketches, estimates.BUYER_SKETCHES, target_dir)
    )


def approx_brand_buyer_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of brands."""
    return estimates.buyer_overlap(document_sales(Sources(spark, source_dir)))


def approx_line_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per brand and year."""
    return estimates.amount_quantiles(document_sales(Sources(spark, source_dir)))


def approx_frequent_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the most frequent item codes on invoice lines without keeping a counter per code."""
    return estimates.estimate_frequent_items(
        Sources(spark, source_dir)["invoice_lines"]
    )


def _build_time_dimension(sources: Sources) -> DataFrame:
    return build_time_members(parse_sheet_quotes(sources["rate_sheet"]))
