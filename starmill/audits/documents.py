"""Integrity and timeliness checks for invoices and credit notes. Headers and lines include a ``kind`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    datediff,
    element_at,
    expr,
    greatest,
    last_day,
    lit,
    month,
    shiftright,
    year,
)

from starmill.functions.amounts import round_amount, total
from starmill.operators.running import running_max, with_running
from starmill.operators.staging import materialize, stage
from starmill.star.documents import DOCUMENT_KEY

AMOUNT_TOLERANCE = 0.01

_NUMBERS_PER_BLOCK_BITS = 12


def unmatched_documents(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return documents that have a header but no lines, or lines but no header, with their USD amounts."""
    combined = headers.selectExpr(
        *DOCUMENT_KEY, "false AS is_line", "doc_total_fc AS usd"
    ).unionByName(
        lines.selectExpr(*DOCUMENT_KEY, "true AS is_line", "line_total AS usd")
    )
    documents = combined.groupBy(*DOCUMENT_KEY).agg(
        expr("count_if(is_line) AS line_count"),
        expr("every(is_line) AS headless"),
        expr("sum(usd) AS usd"),
    )
    return documents.filter("headless OR line_count = 0").selectExpr(
        "kind",
        "doc_entry",
        "if(headless, 'no_header', 'no_lines') AS problem",
        "line_count",
        "usd",
    )


def find_number_gaps(headers: DataFrame) -> DataFrame:
    """Return gaps of any length in the document number sequence of each ``kind``."""
    # Group document numbers into fixed-width blocks, so only one row per block has to be sorted
    # across the cluster.
    blocks = headers.groupBy(
        "kind", shiftright("doc_entry", _NUMBERS_PER_BLOCK_BITS).alias("block")
    ).agg(expr("sort_array(collect_set(doc_entry)) AS entries"))
    previous_block_max = {"before_block": running_max(element_at("entries", -1))}
    adjacent_entries = (
        with_running(
            blocks, ["kind"], ["block"], previous_block_max, include_current=False
        )
        .selectExpr("*", "posexplode(entries) AS (position, before_entry)")
        .selectExpr(
            "kind",
            "coalesce(get(entries, position - 1), before_block) AS after_entry",
            "before_entry",
        )
    )
    return adjacent_entries.selectExpr(
        "*", "before_entry - after_entry - 1 AS missing"
    ).filter("missing > 0")


def find_header_total_mismatches(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return documents whose USD total is null or differs from the sum of their lines by more than a cent."""
    totals = lines.groupBy(*DOCUMENT_KEY).agg(
        total("line_total").alias("lines_total"),
        total("quantity * price").alias("recomputed"),
    )
    joined = headers.join(totals, DOCUMENT_KEY).select(
        "kind", "doc_entry", "doc_total_fc", "lines_total", "recomputed"
    )
    return joined.withColumn(
        "difference", round_amount("doc_total_fc - lines_total")
    ).filter(f"doc_total_fc IS NULL OR abs(difference) > {AMOUNT_TOLERANCE}D")


def duplicate_invoices(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Return invoices with the same customer, date and lines as a lower-numbered invoice.

    Lines are compared by their count and two 64-bit hashes, each summed as a decimal to avoid overflow.
    The sums are order-independent and aggregated map-side, so an invoice's lines are never collected.
    """
    # xxhash64 skips nulls, so add null flags to distinguish which column was missing.
    fields = (
        "item_code, quantity, price, item_code IS NULL, quantity IS NULL, price IS NULL"
    )
    digests = invoice_lines.groupBy("doc_entry").agg(
        expr("count(1) AS line_count"),
        *[
            expr(
                f"sum(CAST(xxhash64({seed}, {fields}) AS decimal(19,0))) AS digest_{seed}"
            )
            for seed in (1, 2)
        ],
    )
    signatures = materialize(
        invoices.select("doc_entry", "card_code", "doc_date")
        .dropna()
        .join(digests, "doc_entry")
    )
    key_cols = ["card_code", "doc_date", "line_count", "digest_1", "digest_2"]
    groups = signatures.groupBy(*key_cols).agg(
        expr("min(doc_entry) AS original_entry"), expr("count(1) AS copies")
    )
    return (
        signatures.join(stage(groups.filter("copies > 1")), key_cols)
        .filter("doc_entry > original_entry")
        .select(
            "doc_entry",
            "original_entry",
            "card_code",
            "doc_date",
            "line_count",
            "copies",
        )
    )


def summarize_late_entries(headers: DataFrame, closing_percent: int = 99) -> DataFrame:
    """Summarize documents entered after month end, and the resulting delay, per kind and posting month.

    ``days_to_close`` is the number of days after month end by which ``closing_percent`` percent of the
    documents had been entered. ``days_to_last`` is the number by which all of them had.
    """
    group_cols = ["kind", "year", "number_month"]
    totals_by_delay = (
        headers.filter("doc_date IS NOT NULL")
        .groupBy(
            "kind",
            year("doc_date").alias("year"),
            month("doc_date").alias("number_month"),
            greatest(datediff("entered_at", last_day("doc_date")), lit(0)).alias(
                "days_late"
            ),
        )
        .agg(count("*").alias("documents"), F.sum("doc_total_fc").alias("usd"))
    )
    window = Window.partitionBy(*group_cols)
    running_count = F.sum("documents").over(window.orderBy("days_late"))
    total_count = F.sum("documents").over(window)
    return (
        totals_by_delay.withColumn(
            "closed", running_count * 100 >= total_count * closing_percent
        )
        .groupBy(*group_cols)
        .agg(
            expr("sum(documents) AS documents"),
            expr("sum(if(days_late > 0, documents, 0)) AS late_documents"),
            total("if(days_late > 0, usd, NULL)").alias("late_usd"),
            expr("min(days_late) FILTER (WHERE closed) AS days_to_close"),
            expr("max(days_late) AS days_to_last"),
        )
    )
