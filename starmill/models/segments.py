"""Customer segmentation: k-means on standardised log recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, lit, stddev_pop, struct, when

from starmill.operators.frames import create_single_row_df
from starmill.warehouse.store import Draft, Release, Table

SEGMENT_MODEL = Table(
    "MODEL_CustomerSegments",
    {
        "means": "array<double>",
        "spreads": "array<double>",
        "centres": "array<array<double>>",
    },
)

_LOG_FEATURES = {
    "z_recency": "log1p(recency_days)",
    "z_frequency": "log1p(buying_days)",
    "z_money": "log1p(greatest(usd, 0))",
}


@dataclass(frozen=True)
class SegmentModel:
    """Feature means and standard deviations, and the cluster centroids in ascending order of spending."""

    means: list[float]
    spreads: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, rfm: DataFrame, n_segments: int = 5, seed: int = 1) -> SegmentModel:
        """Fit the model on the output of :func:`starmill.reports.customers.buying_habits`."""
        feature_cols = [F.expr(expr) for expr in _LOG_FEATURES.values()]
        means, stddevs = rfm.agg(
            array(*[avg(col) for col in feature_cols]),
            array(
                *[
                    when(F.min(col) < F.max(col), stddev_pop(col)).otherwise(0)
                    for col in feature_cols
                ]
            ),
        ).first()
        zeros = [0.0] * len(_LOG_FEATURES)
        if not any(stddevs):
            # The input is empty, or every feature has zero variance.
            return cls(zeros, zeros, [zeros])
        features = rfm.select(
            array_to_vector(
                array(*_standardise_features(means, stddevs).values())
            ).alias("features")
        )
        centroids = (
            KMeans(k=n_segments, seed=seed, tol=0.01).fit(features).clusterCenters()
        )
        return cls(
            means,
            stddevs,
            sorted(
                (centroid.tolist() for centroid in centroids),
                key=lambda centroid: centroid[::-1],
            ),
        )

    def assign(self, rfm: DataFrame) -> DataFrame:
        """Return each customer's standardised features and the ``segment`` with the nearest centroid."""
        distances = [
            struct(_squared_distance(centroid), lit(label).alias("label"))
            for label, centroid in enumerate(self.centres)
        ]
        standardised = rfm.withColumns(_standardise_features(self.means, self.spreads))
        return standardised.select(
            "card_code",
            *_LOG_FEATURES,
            array_min(array(*distances))["label"].alias("segment"),
        )

    def save(self, draft: Draft) -> None:
        """Save the model to the warehouse for segmenting future customers."""
        draft.replace(SEGMENT_MODEL, create_single_row_df(draft.spark, asdict(self)))

    @classmethod
    def load(cls, release: Release) -> SegmentModel:
        """Load the model from a warehouse release."""
        return cls(**release.read(SEGMENT_MODEL).first().asDict())


def _squared_distance(centroid: list[float]) -> Column:
    return sum(
        (F.col(name) - value) ** 2 for name, value in zip(_LOG_FEATURES, centroid)
    )


def _standardise_features(
    means: list[float], stddevs: list[float]
) -> dict[str, Column]:
    return {
        name: (F.expr(expr) - mean) / stddev if stddev else lit(0.0)
        for (name, expr), mean, stddev in zip(_LOG_FEATURES.items(), means, stddevs)
    }
