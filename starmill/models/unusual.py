"""Anomaly detection: ranks invoices by deviation from their item, customer and salesperson baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from starmill.operators.deviations import with_z_scores
from starmill.operators.joins import splittable_join
from starmill.operators.ordering import add_row_numbers
from starmill.operators.sizing import small_tasks
from starmill.operators.staging import materialize

# Signal names mapped to their SQL expressions, grouped by the baseline used for their z-scores.
_ITEM_SIGNALS = {
    "z_price": "ln(if(price < 0.01, 0.01, price))",
    "z_quantity": "asinh(quantity)",
}
_CUSTOMER_SIGNALS = {
    "z_amount_for_customer": "asinh(usd)",
    "z_line_count": "ln(1 + lines)",
    "z_new_items": "new_item_share",
    "z_payment_terms": "asinh(datediff(doc_due_date, doc_date) / 30)",
    "z_choice_of_salesperson": "1 / invoices_together",
}
_SALESPERSON_SIGNALS = {
    "z_amount_for_salesperson": "asinh(usd)",
    "z_entry_delay": "asinh(datediff(entered_at, doc_date) / 7)",
    "z_entry_hour": "hour(entered_at) + minute(entered_at) / 60",
}
SIGNALS = [*_ITEM_SIGNALS, *_CUSTOMER_SIGNALS, *_SALESPERSON_SIGNALS, "z_unknown_codes"]

# Fixed z-score for codes missing from the master data.
_UNKNOWN_CODE_DEVIATION = 3.0


def rank_unusual_invoices(
    invoices: DataFrame,
    invoice_lines: DataFrame,
    customers: DataFrame,
    articles: DataFrame,
) -> DataFrame:
    """Rank invoices from most to least anomalous, returning ``place``, ``score``, ``main_signal`` and all signals.

    A signal is the distance, in standard deviations, from the item, customer or salesperson
    baseline. The score is the Euclidean norm of the signals.
    """
    with small_tasks(invoice_lines):
        features = materialize(
            _build_invoice_features(invoices, invoice_lines, customers, articles)
        )
        with_customer_signals = materialize(
            with_z_scores(features, "card_code", _CUSTOMER_SIGNALS)
        )
        return _score_and_rank(
            materialize(
                with_z_scores(with_customer_signals, "slp_code", _SALESPERSON_SIGNALS)
            )
        )


def _score_and_rank(invoice_signals: DataFrame) -> DataFrame:
    """Combine each invoice's signals into an anomaly score and rank by descending score."""
    signals = {name: coalesce(name, lit(0.0)) for name in SIGNALS}
    signal_structs = [
        struct(z_score.alias("deviation"), lit(name.removeprefix("z_")).alias("name"))
        for name, z_score in signals.items()
    ]
    scored = invoice_signals.select(
        "doc_entry",
        "card_code",
        "slp_code",
        "doc_date",
        "usd",
        sqrt(sum(z_score * z_score for z_score in signals.values())).alias("score"),
        *[z_score.alias(name) for name, z_score in signals.items()],
    )
    ranked = add_row_numbers(scored, [desc("score"), "doc_entry"], "place")
    main_signal = greatest(*signal_structs)["name"].alias("main_signal")
    return ranked.select("place", *scored.drop(*SIGNALS).columns, main_signal, *SIGNALS)


def _build_invoice_features(
    invoices: DataFrame,
    invoice_lines: DataFrame,
    customers: DataFrame,
    articles: DataFrame,
) -> DataFrame:
    """Enrich each invoice with line aggregates and the invoice count for its customer-salesperson pair."""
    pair_keys = ["card_code", "slp_code"]
    pair_counts = invoices.groupBy(*pair_keys).agg(
        count("*").alias("invoices_together")
    )
    has_unknown_code = col("is_customer").isNull() | (col("unknown_items") > 0)
    return (
        splittable_join(
            invoices.drop("doc_total", "doc_total_fc"), pair_counts, pair_keys, "left"
        )
        .join(
            customers.selectExpr("card_code", "true AS is_customer"),
            "card_code",
            "left",
        )
        .join(_aggregate_lines(invoice_lines, articles), "doc_entry", "left")
        .join(_count_new_item_lines(invoices, invoice_lines), "doc_entry", "left")
        .withColumn("new_item_share", coalesce("new_lines", lit(0)) / col("lines"))
        .withColumn("z_unknown_codes", when(has_unknown_code, _UNKNOWN_CODE_DEVIATION))
        .fillna({"lines": 0})
        .drop("is_customer", "unknown_items", "new_lines")
    )


def _aggregate_lines(invoice_lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute each invoice's line count, amount, unknown item count, and maximum price and quantity z-scores."""
    # Deduplicating the join key lets Spark eliminate this join when computing the per-item statistics.
    known_items = (
        articles.select("item_code").distinct().withColumn("is_article", lit(True))
    )
    return (
        with_z_scores(
            splittable_join(invoice_lines, known_items, ["item_code"], "left"),
            "item_code",
            _ITEM_SIGNALS,
        )
        .groupBy("doc_entry")
        .agg(
            expr("count(1) AS lines"),
            expr("sum(quantity * price) AS usd"),
            expr("count_if(is_article IS NULL) AS unknown_items"),
            *[F.max(name).alias(name) for name in _ITEM_SIGNALS],
        )
    )


def _count_new_item_lines(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Count, per invoice, the lines whose item appears on no other invoice for the same customer."""
    return (
        invoice_lines.join(invoices, "doc_entry")
        .groupBy("card_code", "item_code")
        .agg(
            F.min("doc_entry").alias("doc_entry"),
            F.max("doc_entry").alias("last_entry"),
            count("*").alias("lines"),
        )
        .filter("doc_entry = last_entry")
        .groupBy("doc_entry")
        .agg(F.sum("lines").alias("new_lines"))
    )
