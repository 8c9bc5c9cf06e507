"""Predicts the probability that an invoiced item is returned, from historical item and customer return rates.

An *example* is one item on one invoice. Its features use only documents from earlier months, so they
are point-in-time correct: it scores the same today as it would have on the invoice date.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, expr, lit, log

from starmill.functions.dates import month_index
from starmill.operators.frames import create_single_row_df
from starmill.operators.joins import splittable_join
from starmill.operators.ordering import add_row_numbers
from starmill.operators.staging import run_concurrently, materialize, stage
from starmill.warehouse.store import Draft, Release, Table

RETURN_MODEL = Table(
    "MODEL_ReturnRisk", {"intercept": "double", "weights": "array<double>"}
)
RETURN_WINDOW_DAYS = 60

_PURCHASE_KEY = ["card_code", "item_code"]
_FEATURES = {"item_history": "item_code", "customer_history": "card_code"}
# Smooth return rates with a prior of one credit per this many examples, so short histories are not extreme.
_PRIOR_CASES = 30


def build_return_features(
    invoiced_items: DataFrame, credited_items: DataFrame
) -> DataFrame:
    """Build each example's features and label whether it was ``returned`` within ``RETURN_WINDOW_DAYS`` days.

    Both inputs come from :func:`starmill.star.documents.aggregate_document_items`.
    """

    def select_non_null(items: DataFrame) -> DataFrame:
        return items.select(
            "doc_entry",
            *_PURCHASE_KEY,
            "doc_date",
            month_index("doc_date").alias("month_no"),
        ).dropna()

    examples, credits = run_concurrently(
        invoiced_items.sparkSession,
        lambda: materialize(select_non_null(invoiced_items)),
        lambda: stage(select_non_null(credited_items)),
    )
    labelled = _add_return_label(examples, credits)
    for name, key in _FEATURES.items():
        labelled = labelled.join(
            _compute_historical_return_rates(examples, credits, key, name),
            [key, "month_no"],
            "left",
        )
    return labelled.select("doc_entry", "item_code", "doc_date", *_FEATURES, "returned")


@dataclass(frozen=True)
class ReturnModel:
    """A logistic regression on the features from :func:`build_return_features`."""

    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, examples: DataFrame) -> ReturnModel:
        """Fit the model on examples whose labels are final."""
        # Collapse identical examples into weighted rows, giving the same fit with less work for the solver.
        grouped = materialize(examples.groupBy("returned", *_FEATURES).count())
        class_counts = dict(grouped.groupBy("returned").sum("count").collect())
        if len(class_counts) < 2:
            return cls(
                math.log(
                    (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
                ),
                [0.0] * len(_FEATURES),
            )
        train = grouped.withColumns(
            {
                "features": array_to_vector(array(*_FEATURES)),
                "label": col("returned").cast("double"),
            }
        )
        model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5).fit(
            train
        )
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the probability of a return as ``risk``."""
        log_odds = sum(
            (col(name) * weight for name, weight in zip(_FEATURES, self.weights)),
            lit(self.intercept),
        )
        return examples.withColumn("risk", 1 / (1 + exp(-log_odds)))

    def save(self, draft: Draft) -> None:
        """Save the model to the warehouse for scoring future invoices."""
        draft.replace(RETURN_MODEL, create_single_row_df(draft.spark, asdict(self)))

    @classmethod
    def load(cls, release: Release) -> ReturnModel:
        """Load the model from a warehouse release."""
        return cls(**release.read(RETURN_MODEL).first().asDict())


def evaluate_risk_scores(scored: DataFrame) -> dict[str, float | None]:
    """Return the example count, mean predicted ``risk``, observed return rate and ROC AUC."""
    ranked = add_row_numbers(
        scored.select("risk", "returned", "doc_entry"), ["risk", "doc_entry"], "rank"
    )
    risk_groups = ranked.groupBy("risk").agg(
        expr("count(1) AS size"),
        expr("double(count_if(returned)) AS hits"),
        expr("avg(rank) AS rank"),
    )
    # AUC is the probability that a positive example outranks a negative one; tied scores get their average rank.
    mann_whitney_u = "sum(hits * rank) - sum(hits) * (sum(hits) + 1) / 2"
    metrics = risk_groups.selectExpr(
        "coalesce(sum(size), 0) AS cases",
        "sum(risk * size) / sum(size) AS mean_risk",
        "sum(hits) / sum(size) AS share_returned",
        f"try_divide({mann_whitney_u}, sum(hits) * sum(size - hits)) AS area_under_roc",
    )
    return metrics.first().asDict()


def _add_return_label(examples: DataFrame, credits: DataFrame) -> DataFrame:
    """Add the ``returned`` label using an equi-join.

    Dates are grouped into buckets as long as the return window. An example's window then covers the end of
    its own bucket and the start of the next, so two credit dates per bucket determine the label.
    """
    date_bucket = f"floor(unix_date(doc_date) / {RETURN_WINDOW_DAYS + 1})"
    credit_dates = (
        credits.selectExpr(
            "*",
            f"stack(2, {date_bucket}, true, {date_bucket} - 1, false) AS (span, own)",
        )
        .groupBy(*_PURCHASE_KEY, "span")
        .agg(
            expr("max(doc_date) FILTER (WHERE own) AS last_in_span"),
            expr("min(doc_date) FILTER (WHERE NOT own) AS first_after"),
        )
    )
    is_returned = f"(last_in_span >= doc_date OR datediff(first_after, doc_date) <= {RETURN_WINDOW_DAYS}) IS TRUE"
    joined = splittable_join(
        examples.selectExpr("*", f"{date_bucket} AS span"),
        credit_dates,
        [*_PURCHASE_KEY, "span"],
        "left",
    )
    return joined.selectExpr(*examples.columns, f"{is_returned} AS returned")


def _compute_historical_return_rates(
    examples: DataFrame, credits: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Compute, per key and month, the log of the smoothed return rate over all earlier months."""
    events = examples.withColumn("credit", lit(False)).unionByName(
        credits.withColumn("credit", lit(True))
    )
    monthly_counts = events.groupBy(key, "month_no").agg(
        expr("count_if(NOT credit) AS cases"), expr("count_if(credit) AS credits")
    )
    history_window = (
        Window.partitionBy(key)
        .orderBy("month_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_examples, n_credits = (
        coalesce(F.sum(column).over(history_window), lit(0))
        for column in ("cases", "credits")
    )
    return monthly_counts.select(
        key,
        "month_no",
        log((n_credits + 1) / (n_examples + _PRIOR_CASES)).alias(output_col),
    )
