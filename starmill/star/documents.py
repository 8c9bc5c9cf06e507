"""Transform invoices and credit notes into signed lines, joined to the dimensions and valued in USD and CRC.

Each document kind has its own number sequence, so ``kind`` and ``doc_entry`` form the composite key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from starmill.functions.amounts import total
from starmill.sources.tables import Sources
from starmill.star.dimensions import Dimensions
from starmill.star.rates import get_daily_rates

# doc_entry comes first because a sort-merge join compares its first key fastest.
DOCUMENT_KEY = ["doc_entry", "kind"]

_REJECT_REASON_EXPR = """
    CASE WHEN has_header IS NULL THEN 'no_header'
         WHEN has_customer IS NULL THEN 'no_customer'
         WHEN has_product IS NULL THEN 'no_product'
         WHEN has_salesperson IS NULL THEN 'no_salesperson'
         WHEN date IS NULL THEN 'no_date' END
"""


def union_invoices_and_credits(
    invoices_df: DataFrame, credits_df: DataFrame
) -> DataFrame:
    """Union invoice and credit note headers (or lines), tagging each row with its ``kind``."""
    tagged_invoices_df = invoices_df.selectExpr("'invoice' AS kind", "*")
    return tagged_invoices_df.unionByName(
        credits_df.selectExpr("'credit' AS kind", "*")
    )


def read_all_headers(sources: Sources) -> DataFrame:
    """Read all invoice and credit note headers."""
    return union_invoices_and_credits(sources["invoices"], sources["credit_notes"])


def read_all_lines(sources: Sources) -> DataFrame:
    """Read all invoice and credit note lines with their source values unchanged."""
    return union_invoices_and_credits(sources["invoice_lines"], sources["credit_lines"])


def get_entry_ranges_by_kind(df: DataFrame, *aggregates: Column) -> list[Row]:
    """Collect the ``lowest`` and ``highest`` document number, plus any extra aggregates, for each kind present."""
    bounds = F.min("doc_entry").alias("lowest"), F.max("doc_entry").alias("highest")
    return df.groupBy("kind").agg(*bounds, *aggregates).collect()


def filter_by_entry_ranges(df: DataFrame, entry_ranges: list[Row]) -> DataFrame:
    """Keep rows whose ``doc_entry`` is in the range for their kind. The scan skips files outside these ranges."""
    in_range = lit(False)
    for entry_range in entry_ranges:
        in_range |= (col("kind") == entry_range.kind) & col("doc_entry").between(
            entry_range.lowest, entry_range.highest
        )
    return df.filter(in_range)


def get_invoiced_lines(sources: Sources) -> DataFrame:
    """Inner join invoice lines to their headers."""
    return sources["invoice_lines"].join(sources["invoices"], "doc_entry")


def get_credited_lines(sources: Sources) -> DataFrame:
    """Inner join credit note lines to their headers, without negating amounts."""
    return sources["credit_lines"].join(sources["credit_notes"], "doc_entry")


def aggregate_document_items(headers: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Sum quantity per document and item, and join the headers. Inputs must be of a single document kind."""
    grouped_lines = lines_df.filter("item_code IS NOT NULL").groupBy(
        "doc_entry", "item_code"
    )
    return grouped_lines.agg(total("quantity").alias("quantity")).join(
        headers, "doc_entry"
    )


def with_signed_amounts(lines_df: DataFrame) -> DataFrame:
    """Negate the quantity and total (but not the price) of credit lines, and add the ``usd`` amount.

    The warehouse values a line as quantity times price. Source totals, which may include
    rebates, tax or freight, are not used in this calculation.
    """
    sign = expr("if(kind = 'credit', -1, 1)")
    signed_df = lines_df.withColumns(
        {name: col(name) * sign for name in ("quantity", "line_total")}
    )
    return signed_df.selectExpr("*", "quantity * price AS usd")


def get_document_lines(sources: Sources) -> DataFrame:
    """Inner join signed lines to their header's date, customer and salesperson, without validating them."""
    headers_df = read_all_headers(sources).selectExpr(
        *DOCUMENT_KEY, "doc_date", "card_code", "slp_code"
    )
    return headers_df.join(
        with_signed_amounts(read_all_lines(sources)), DOCUMENT_KEY
    ).selectExpr("kind", "* EXCEPT (kind)")


def match_headers(headers: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Left join each header to its customer, salesperson and daily exchange rate.

    Doing this before joining the lines costs one lookup per document instead of one per line.
    """
    return _with_header_dimensions(
        headers.selectExpr(*DOCUMENT_KEY, "doc_date", "card_code", "slp_code"),
        dimensions,
    )


def match_lines(
    lines_df: DataFrame, matched_headers_df: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Left join signed lines to products and headers and add totals; ``reason`` names the first failed lookup.

    Join inputs that grow with the data have no broadcast hint: Spark broadcasts one only if its runtime
    size allows, and otherwise splits partitions skewed by a hot item, customer or document key.
    """
    return _with_totals_and_reason(
        _with_product(with_signed_amounts(lines_df), dimensions).join(
            matched_headers_df, DOCUMENT_KEY, "left"
        )
    )


def match_rejects(rejected_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Like :func:`match_lines`, but for quarantined lines, which are already signed and include the header keys."""
    return _with_totals_and_reason(
        _with_product(
            _with_header_dimensions(rejected_df.drop("reason"), dimensions), dimensions
        )
    )


def match_documents(sources: Sources, dimensions: Dimensions) -> DataFrame:
    """Apply :func:`match_lines` to all source documents."""
    return match_lines(
        read_all_lines(sources),
        match_headers(read_all_headers(sources), dimensions),
        dimensions,
    )


def match_subtotals(sources: Sources, dimensions: Dimensions) -> DataFrame:
    """Like :func:`match_documents`, but aggregate lines with known products per document before the header join."""
    lines_df = with_signed_amounts(read_all_lines(sources)).join(
        dimensions.products.select("item_code"), "item_code"
    )
    subtotals_df = lines_df.groupBy(*DOCUMENT_KEY).agg(
        expr("true AS has_product"),
        expr("count(1) AS facts"),
        expr("sum(quantity) AS quantity"),
        expr("sum(usd) AS usd"),
        expr("max(quantity) > 0 AS has_purchase"),
        expr("sum(if(quantity > 0, usd, NULL)) AS purchase_usd"),
    )
    return _with_totals_and_reason(
        subtotals_df.join(
            match_headers(read_all_headers(sources), dimensions), DOCUMENT_KEY
        )
    )


def get_loadable_lines(matched_df: DataFrame) -> DataFrame:
    """Return lines that match every dimension. The explicit predicate lets Spark rewrite the joins as inner joins."""
    return matched_df.filter(
        "has_customer AND has_product AND has_salesperson AND date IS NOT NULL"
    )


def get_rejected_lines(matched_df: DataFrame) -> DataFrame:
    """Return lines that have a header but fail a dimension lookup."""
    return matched_df.filter("has_header AND reason IS NOT NULL")


def get_lines_missing_rate(matched_df: DataFrame) -> DataFrame:
    """Return lines whose only failed lookup is the daily exchange rate."""
    return matched_df.filter(
        "has_customer AND has_product AND has_salesperson AND date IS NULL"
    )


def _with_header_dimensions(headers: DataFrame, dimensions: Dimensions) -> DataFrame:
    # Safe to broadcast: one row per date, regardless of how many quotes the time dimension holds.
    rates_df = broadcast(
        get_daily_rates(dimensions.time).selectExpr("*", "date AS doc_date")
    )
    return (
        headers.selectExpr("*", "true AS has_header")
        .join(rates_df, "doc_date", "left")
        .join(
            dimensions.salespeople.selectExpr("*", "true AS has_salesperson"),
            "slp_code",
            "left",
        )
        .join(
            dimensions.customers.selectExpr("*", "true AS has_customer"),
            "card_code",
            "left",
        )
    )


def _with_product(lines_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    products_df = dimensions.products.withColumnRenamed("card_code", "supplier_code")
    return lines_df.join(
        products_df.selectExpr("*", "true AS has_product"), "item_code", "left"
    )


def _with_totals_and_reason(matched_df: DataFrame) -> DataFrame:
    return matched_df.selectExpr(
        "*",
        "usd * tipo_cambio AS doc_total",
        "usd AS doct_total_fc",
        f"{_REJECT_REASON_EXPR} AS reason",
    )
