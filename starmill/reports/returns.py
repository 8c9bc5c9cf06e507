"""Returns reports. Credit notes have no invoice reference, so they are matched by customer, item and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmill.functions.amounts import rounded_total, safe_ratio
from starmill.operators.timelines import allocate_fifo, as_of_join

_PURCHASE_KEY = ["card_code", "item_code"]


def compute_return_rates(document_lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute invoiced totals, credited totals and the unit return rate for items found in ``articles``."""
    sign_exprs = {
        "sold": "if(kind = 'invoice', 1, NULL)",
        "credited": "if(kind = 'credit', -1, NULL)",
    }
    totals = document_lines.groupBy("item_code").agg(
        *[
            rounded_total(f"{measure} * {sign}").alias(f"{prefix}_{measure}")
            for measure in ("quantity", "usd")
            for prefix, sign in sign_exprs.items()
        ]
    )
    matched_totals = totals.join(articles.select("item_code"), "item_code")
    return matched_totals.withColumn(
        "return_rate", safe_ratio(col("credited_quantity"), col("sold_quantity"))
    )


def match_credits_to_latest_invoice(
    invoice_lines: DataFrame, credited_items: DataFrame
) -> DataFrame:
    """Match each credited item to the customer's latest invoice for that item as of the credit date.

    ``invoice_lines`` has one row per line and ``credited_items`` one per credit note and item. Both must
    include their header columns.
    """
    credited = credited_items.select(
        "doc_entry", *_PURCHASE_KEY, "doc_date", "quantity"
    )
    return as_of_join(
        credited, invoice_lines, _PURCHASE_KEY, "doc_date", "doc_entry", "invoice"
    ).selectExpr(
        "doc_entry AS credit_entry",
        "item_code",
        "quantity AS credited_quantity",
        "invoice.doc_entry AS invoice_entry",
        "datediff(doc_date, invoice.doc_date) AS days_since",
    )


def allocate_credits(invoice_lines: DataFrame, credit_lines: DataFrame) -> DataFrame:
    """Allocate returned units to the customer's invoices in FIFO order; excess units get a null ``invoice_entry``.

    Both inputs are unsigned lines joined with their header columns.
    """
    allocations = allocate_fifo(
        _select_allocation_units(invoice_lines),
        _select_allocation_units(credit_lines),
        _PURCHASE_KEY,
    )
    return allocations.selectExpr(
        "demand_entry AS credit_entry",
        "item_code",
        "supply_entry AS invoice_entry",
        "card_code",
        "CAST(units AS double) AS units",
    )


def _select_allocation_units(lines: DataFrame) -> DataFrame:
    valid_lines = lines.dropna(subset=[*_PURCHASE_KEY, "doc_date"]).filter(
        "quantity > 0"
    )
    return valid_lines.selectExpr(
        *_PURCHASE_KEY, "doc_date AS date", "doc_entry AS entry", "quantity AS units"
    )
