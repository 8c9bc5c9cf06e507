"""Entry points that train a model on a source directory, apply it and log its evaluation metrics.

Fitted models are saved to the warehouse at ``target_dir`` or, if that is omitted, to a new directory under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.models import brands, demand, recommendations, return_risk, unusual
from starmill.models.segments import SegmentModel
from starmill.operators.sizing import small_tasks
from starmill.operators.staging import run_concurrently, materialize, stage
from starmill.reports.customers import buying_habits
from starmill.sources.tables import Sources
from starmill.star.dimensions import IS_CUSTOMER, DEFAULT_BRAND, with_brand_name
from starmill.star.documents import aggregate_document_items
from starmill.star.views import document_sales, compute_document_subtotals
from starmill.warehouse.store import open_warehouse

log = logging.getLogger(__name__)


def segment_customers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM), and save the model."""
    rfm = buying_habits(compute_document_subtotals(Sources(spark, source_dir)))
    model = SegmentModel.fit(rfm)
    with open_warehouse(spark, target_dir).update() as draft:
        model.save(draft)
    return model.assign(rfm)


def recommend_products(
    spark: SparkSession, source_dir: str, as_of: date = date(2025, 7, 1)
) -> DataFrame:
    """Recommend ten new products to each customer based on purchases before ``as_of``."""
    sources = Sources(spark, source_dir)
    customers = sources["partners"].filter(IS_CUSTOMER)
    purchases = recommendations.get_purchases(
        customers, sources["articles"], sources["invoices"], sources["invoice_lines"]
    )
    with small_tasks(sources["invoice_lines"], megabytes=16):
        purchases = materialize(
            purchases.select("doc_entry", "doc_date", "card_code", "item_code")
        )
        train = purchases.filter(col("doc_date") < as_of)
        test = purchases.filter(col("doc_date") >= as_of)

        purchase_counts = recommendations.count_item_purchases(train)
        rules, popular_items = run_concurrently(
            spark,
            lambda: stage(recommendations.mine_association_rules(train)),
            lambda: materialize(
                recommendations.recommend_popular_items(purchase_counts)
            ),
        )
        recommended_items = materialize(
            recommendations.recommend(purchase_counts, rules, popular_items)
        )
        hits = recommendations.count_hits(
            test, model_hits=recommended_items, baseline_hits=popular_items
        )
    log.info("recommendations: %s", hits)
    return recommended_items


def forecast_brand_demand(
    spark: SparkSession, source_dir: str, first_month: date = date(2025, 7, 1)
) -> DataFrame:
    """Forecast each brand's net units for six months from ``first_month``, alongside the actuals."""
    forecast = materialize(
        demand.forecast_brand_units(
            document_sales(Sources(spark, source_dir)), first_month
        )
    )
    log.info("brand forecast: %s", demand.compute_forecast_errors(forecast))
    return forecast.drop("last_known")


def estimate_price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each brand's price elasticity of demand from invoice lines."""
    sources = Sources(spark, source_dir)
    products = with_brand_name(sources["articles"], sources["code_lists"])
    return demand.fit_price_elasticity(sources["invoice_lines"], products)


def predict_return_risk(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    learn_before: date = date(2025, 1, 1),
    score_through: date = date(2025, 10, 31),
) -> DataFrame:
    """Model the probability that an invoiced item is returned within 60 days, and score later invoices.

    The scoring period starts once all training labels are final.
    """
    sources = Sources(spark, source_dir)
    invoiced = aggregate_document_items(sources["invoices"], sources["invoice_lines"])
    credited = aggregate_document_items(
        sources["credit_notes"], sources["credit_lines"]
    )
    examples = materialize(return_risk.build_return_features(invoiced, credited))
    model = return_risk.ReturnModel.fit(examples.filter(col("doc_date") < learn_before))
    test = examples.filter(
        col("doc_date").between(
            learn_before + timedelta(return_risk.RETURN_WINDOW_DAYS), score_through
        )
    )
    scored = model.score(test).select("doc_entry", "item_code", "risk", "returned")
    with open_warehouse(spark, target_dir).update() as draft:
        model.save(draft)
        draft.report(
            return_risk.RETURN_MODEL.name, **return_risk.evaluate_risk_scores(scored)
        )
    return scored


def predict_missing_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict brands for products without one, and for a 20% holdout of products with a known brand."""
    sources = Sources(spark, source_dir)
    articles = with_brand_name(sources["articles"], sources["code_lists"]).selectExpr(
        "item_code",
        "item_name",
        "brand",
        f"CASE WHEN brand = '{DEFAULT_BRAND}' THEN 'missing' WHEN right(item_code, 1) IN ('0', '5') THEN 'test' END AS role",
        f"nullif(brand, '{DEFAULT_BRAND}') AS known_brand",
    )
    brand_words = brands.learn_brand_words(articles.filter("role IS NULL"))
    predictions = materialize(
        brands.predict_brands(articles.filter("role IS NOT NULL"), brand_words).drop(
            "item_name", "brand"
        )
    )
    accuracy = (
        predictions.filter("role = 'test'")
        .selectExpr("avg(int(predicted_brand <=> known_brand))")
        .first()[0]
    )
    log.info("brand prediction: accuracy on held-out articles is %s", accuracy)
    return predictions


def detect_unusual_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all invoices by anomalies in their items, prices, size and timing, with the strongest signal for each."""
    sources = Sources(spark, source_dir)
    customers = sources["partners"].filter(IS_CUSTOMER)
    return unusual.rank_unusual_invoices(
        sources["invoices"], sources["invoice_lines"], customers, sources["articles"]
    )
