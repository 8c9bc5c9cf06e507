"""Tests for model quality on holdout data, temporal data leakage and edge-case input."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from starmill.models import queries, unusual
from starmill.models.return_risk import (
    RETURN_MODEL,
    ReturnModel,
    build_return_features,
    evaluate_risk_scores,
)
from starmill.models.segments import SegmentModel
from starmill.reports.queries import customer_rfm_scores
from starmill.sources.tables import Sources
from starmill.sql_specs import load_spec
from starmill.star.documents import aggregate_document_items
from tests.comparison import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.samples import (
    generate_edge_case_tables,
    create_df,
    make_header,
    write_sources,
)

CUTOFF_DATE = date(2025, 7, 1)
PURCHASES_SQL = """
    SELECT DISTINCT invoices.card_code, item_code, doc_date < '2025-07-01'
    FROM invoice_lines JOIN invoices USING (doc_entry) JOIN partners USING (card_code) JOIN articles USING (item_code)
    WHERE quantity > 0 AND NOT isnan(quantity) AND card_type = 'C' AND doc_date IS NOT NULL
"""
RETURN_CASES_SQL = """
    SELECT sold.doc_entry, sold.item_code, count(credited.doc_entry) > 0
    FROM (FROM invoices JOIN invoice_lines USING (doc_entry)) sold
    LEFT JOIN (FROM credit_notes JOIN credit_lines USING (doc_entry)) credited
        ON credited.card_code = sold.card_code AND credited.item_code = sold.item_code
        AND credited.doc_date BETWEEN sold.doc_date AND sold.doc_date + 60
    WHERE sold.card_code IS NOT NULL AND sold.item_code IS NOT NULL
      AND sold.doc_date BETWEEN '2025-03-02' AND '2025-10-31'
    GROUP BY ALL
"""


def write_edge_case_sources_before(
    cutoff: date, tmp_path, *tables_to_filter: str
) -> str:
    """Write the edge-case sources, dropping documents dated on or after ``cutoff`` from ``tables_to_filter``."""
    tables = generate_edge_case_tables()
    for table in tables_to_filter:
        tables[table] = [
            row for row in tables[table] if row[1] is None or row[1] < cutoff
        ]
    return write_sources(tmp_path / "earlier", tables)


def test_segments_have_low_variance_and_saved_model_reproduces_labels(
    spark, small_dir, warehouse
):
    segments_df = queries.segment_customers(spark, small_dir, warehouse.root)
    scores = sorted(fetch_sql_rows(load_spec("customer_rfm_scores"), small_dir))
    log_rfm = np.log1p(np.maximum([row[1:4] for row in scores], 0))
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    assert_rows_equal(
        segments_df.drop("segment"),
        [(row[0], *values) for row, values in zip(scores, features.tolist())],
    )

    labels = np.array([row[-1] for row in sorted(collect_rows(segments_df))])
    assert set(labels) == set(range(5))
    within_cluster_var = sum(
        features[labels == label].var(axis=0).sum() * (labels == label).mean()
        for label in range(5)
    )
    assert within_cluster_var <= 0.4 * features.var(axis=0).sum()
    assert_rows_equal(
        SegmentModel.load(warehouse.current()).assign(
            customer_rfm_scores(spark, small_dir)
        ),
        segments_df,
    )


def test_customers_with_identical_features_share_a_segment(spark, shop):
    invoices = [make_header(1, "2024-01-02"), make_header(2, "2024-01-02", "C2")]
    sources = shop(
        invoices=invoices,
        invoice_lines=[(1, "P1", 1, -5, 0), (2, "P1", 1, -7, 0)],
        credit_notes=[],
    )
    assert_rows_equal(
        queries.segment_customers(spark, sources.folder),
        [("C1", 0, 0, 0, 0), ("C2", 0, 0, 0, 0)],
    )


def check_recommendations(recommendations: list[tuple], folder: str) -> tuple[int, int]:
    """Assert each customer gets up to ten ranked new items. Return hit counts for the model and popularity baseline."""
    history, holdout = defaultdict(set), set()
    for customer, item, is_history in fetch_sql_rows(PURCHASES_SQL, folder):
        if is_history:
            history[customer].add(item)
        else:
            holdout.add((customer, item))
    buyer_counts = Counter(item for items in history.values() for item in items)
    items_by_popularity = sorted(
        buyer_counts, key=lambda item: (-buyer_counts[item], item)
    )

    recs_by_customer = defaultdict(list)
    for customer, *rec in sorted(recommendations):
        recs_by_customer[customer].append(rec)
    assert set(recs_by_customer) == {
        customer
        for customer, purchased in history.items()
        if len(purchased) < len(items_by_popularity)
    }
    baseline_hits = 0
    for customer, recs in recs_by_customer.items():
        ranks, items, scores = zip(*recs)
        baseline_items = list(
            islice(
                (item for item in items_by_popularity if item not in history[customer]),
                10,
            )
        )
        assert ranks == tuple(range(1, len(baseline_items) + 1))
        assert len(
            {item for item in items if item in buyer_counts} - history[customer]
        ) == len(items)
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )
        baseline_hits += sum((customer, item) in holdout for item in baseline_items)
    return (
        sum((customer, item) in holdout for customer, _, item, _ in recommendations),
        baseline_hits,
    )


def test_recommendations_beat_popularity_baseline(spark, large_dir, caplog):
    with caplog.at_level("INFO", "starmill"):
        hits, baseline_hits = check_recommendations(
            collect_rows(queries.recommend_products(spark, large_dir)), large_dir
        )
    assert hits > baseline_hits
    assert str({"model_hits": hits, "baseline_hits": baseline_hits}) in caplog.text


def test_recommendations_ignore_holdout_purchases(spark, awkward_dir, tmp_path):
    recommendations = collect_rows(queries.recommend_products(spark, awkward_dir))
    check_recommendations(recommendations, awkward_dir)
    assert_rows_equal(
        queries.recommend_products(
            spark, write_edge_case_sources_before(CUTOFF_DATE, tmp_path, "invoices")
        ),
        recommendations,
    )


def test_forecast_is_no_worse_than_naive_baseline(spark, large_dir):
    monthly_units_sql = f"""
        SELECT brand, date_trunc('month', date)::DATE, coalesce(sum(quantity), 0)
        FROM ({load_spec("document_sales")}) GROUP BY ALL
    """
    units = defaultdict(
        float,
        {
            (brand, month): quantity
            for brand, month, quantity in fetch_sql_rows(monthly_units_sql, large_dir)
        },
    )
    brands = {brand for brand, month in units if month < CUTOFF_DATE}
    keys = [
        (brand, CUTOFF_DATE.replace(month=month))
        for brand in brands
        for month in range(7, 13)
    ]

    forecast_df = queries.forecast_brand_demand(spark, large_dir)
    assert_rows_equal(
        forecast_df.drop("forecast"), [(*key, units[key]) for key in keys]
    )
    total_abs_error = sum(
        abs(row.forecast - row.actual) for row in forecast_df.collect()
    )
    assert total_abs_error <= sum(
        abs(units[key] - units[key[0], date(2025, 6, 1)]) for key in keys
    )


def test_forecast_ignores_holdout_sales(spark, awkward_dir, tmp_path):
    forecast = collect_rows(
        queries.forecast_brand_demand(spark, awkward_dir).drop("actual")
    )
    assert forecast and all(0 <= units < np.inf for _, _, units in forecast)
    pre_cutoff_dir = write_edge_case_sources_before(
        CUTOFF_DATE, tmp_path, "invoices", "credit_notes"
    )
    assert_rows_equal(
        queries.forecast_brand_demand(spark, pre_cutoff_dir).drop("actual"), forecast
    )


def test_return_risk_meets_auc_threshold_and_is_calibrated(spark, large_dir, warehouse):
    scored_df = queries.predict_return_risk(spark, large_dir, warehouse.root)
    assert_rows_equal(
        scored_df.drop("risk"), fetch_sql_rows(RETURN_CASES_SQL, large_dir)
    )
    scored_pdf = scored_df.toArrow().to_pandas()
    n_pos = scored_pdf.returned.sum()
    n_neg = (~scored_pdf.returned).sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.returned].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.6
    assert 1 / 1.5 <= scored_pdf.risk.mean() / scored_pdf.returned.mean() <= 1.5
    assert warehouse.current().counts[RETURN_MODEL.name][
        "area_under_roc"
    ] == pytest.approx(auc, abs=1e-3)


def test_saved_return_model_ignores_future_credit_notes(
    spark, awkward_dir, warehouse, tmp_path
):
    scored_df = queries.predict_return_risk(spark, awkward_dir, warehouse.root)
    assert_rows_equal(
        scored_df.drop("risk"), fetch_sql_rows(RETURN_CASES_SQL, awkward_dir)
    )

    pre_cutoff_sources = Sources(
        spark, write_edge_case_sources_before(CUTOFF_DATE, tmp_path, "credit_notes")
    )
    features_df = build_return_features(
        aggregate_document_items(
            pre_cutoff_sources["invoices"], pre_cutoff_sources["invoice_lines"]
        ),
        aggregate_document_items(
            pre_cutoff_sources["credit_notes"], pre_cutoff_sources["credit_lines"]
        ),
    ).where("doc_date BETWEEN '2025-03-02' AND '2025-07-01'")
    rescored_df = (
        ReturnModel.load(warehouse.current())
        .score(features_df)
        .select("doc_entry", "item_code", "risk")
    )
    assert not rescored_df.isEmpty()
    assert_rows_equal(
        rescored_df,
        scored_df.drop("returned").join(
            rescored_df, ["doc_entry", "item_code"], "left_semi"
        ),
    )


def test_brand_prediction_is_case_insensitive_and_uses_only_training_labels(
    spark, shop
):
    brands = [
        ("MARCAS", "1", "Uno"),
        ("MARCAS", "2", "Dos"),
        ("MARCAS", "3", "Held out"),
    ]
    train_rows = [
        ("T1", "Clavo fino", "1"),
        ("T2", "Clavo largo", "1"),
        ("T3", "Caño fino", "2"),
        ("T4", "Caño", "2"),
    ]
    train_rows.append(("T6", None, "1"))
    test_rows = [
        ("Q1", "CAÑO FINO", None),
        ("Q2", "caño fino", None),
        ("Q3", None, None),
    ]
    test_rows += [("Q4", "", "9"), ("Q5", "x", "3")]

    def predict(articles: list[tuple]) -> list[str | None]:
        sources = shop(
            code_lists=brands, articles=[(*article, None, None) for article in articles]
        )
        return [
            row[3]
            for row in sorted(
                collect_rows(queries.predict_missing_brands(spark, sources.folder))
            )
        ]

    assert predict(train_rows + test_rows) == ["Dos", "Dos", "Uno", "Uno", "Uno"]
    assert predict(test_rows) == [None] * len(test_rows)


def test_injected_anomalies_rank_highest_with_expected_signals(spark, shop):
    rng, invoices, lines = random.Random(1), [], []
    for doc_entry in range(300):
        day = date(2024, 1, 1) + timedelta(doc_entry)
        hour = 1 if doc_entry == 30 else rng.randint(10, 14)
        invoices.append(
            make_header(
                doc_entry,
                str(day),
                f"C{doc_entry % 2 + 1}",
                entered=f"{day}T{hour:02d}:00",
            )
        )
        for item, price in (("P1", 500), ("P2", 4)):
            price_multiplier = 10 if (doc_entry, item) == (10, "P2") else 1
            lines.append(
                (
                    doc_entry,
                    item,
                    rng.randint(2, 6),
                    price * price_multiplier * rng.uniform(0.9, 1.1),
                    0,
                )
            )
    lines += [(20, "P2", 3, 4, 0)] * 40

    ranked_df = queries.detect_unusual_invoices(
        spark, shop(invoices=invoices, invoice_lines=lines).folder
    )
    top_anomalies_df = ranked_df.where("place <= 3").select("doc_entry", "main_signal")
    assert_rows_equal(
        top_anomalies_df, [(10, "price"), (20, "line_count"), (30, "entry_hour")]
    )


def test_every_invoice_is_ranked_once(spark, awkward_dir):
    ranked = sorted(queries.detect_unusual_invoices(spark, awkward_dir).collect())
    assert_rows_equal(
        [(row.doc_entry,) for row in ranked],
        fetch_sql_rows("SELECT doc_entry FROM invoices", awkward_dir),
    )
    assert [row.place for row in ranked] == list(range(1, len(ranked) + 1))
    scores = [row.score for row in ranked]
    assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
    assert scores == pytest.approx(
        [np.linalg.norm([row[name] for name in unusual.SIGNALS]) for row in ranked]
    )


def test_elasticity_is_numerically_stable_for_one_cent_price_differences(spark, shop):
    lines = [(1, "P1", 2, 2500.00, None)] * 10_000 + [(1, "P1", 1, 2500.01, None)]
    lines += [(1, "P2", 2, 99.99, None)] * 10_000 + [(1, "P2", 1, 100.00, None)]
    elasticity_df = queries.estimate_price_elasticity(
        spark, shop(invoice_lines=lines).folder
    ).select("brand", "elasticity")
    assert dict(elasticity_df.collect()) == pytest.approx(
        {"Uno": -173_287.14, "Sin Marca": -6931.13}, abs=0.01
    )


def test_return_model_fit_and_auc_are_sensitive_to_small_differences(spark):
    rows = [
        (doc_entry, 0.01 * (doc_entry % 2), 0.0, doc_entry % 2 == 1)
        for doc_entry in range(40)
    ]
    train_df = create_df(
        spark,
        "doc_entry int, item_history double, customer_history double, returned boolean",
        rows,
    )
    assert ReturnModel.fit(train_df).weights[0] > 100
    scored_rows = [
        (1, 0.1, False),
        (2, 0.100001, True),
        (3, 0.5, False),
        (4, 0.5, True),
    ]
    metrics = evaluate_risk_scores(
        create_df(spark, "doc_entry int, risk double, returned boolean", scored_rows)
    )
    assert metrics["area_under_roc"] == 2.5 / 4


def test_anomaly_scores_are_unchanged_at_higher_parallelism(
    spark, small_dir, most_tasks
):
    def collect_scores() -> list[tuple]:
        return collect_rows(
            queries.detect_unusual_invoices(spark, small_dir).select(
                "doc_entry", "score"
            )
        )

    expected = collect_scores()
    assert most_tasks(lambda: assert_rows_equal(collect_scores(), expected), 5000) > 24
