"""Predicts a product's brand from the most informative word in its name.

The model is a decision list (Yarowsky, ACL 1994): a table mapping each word to its most likely brand.
Prediction is a join against this table, so there is no limit on vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    count,
    explode,
    lit,
    lower,
    split,
    struct,
    upper,
)

from starmill.operators.joins import splittable_join
from starmill.operators.ordering import last_per_key

# Smoothing pseudo-count added to each word's total, which lowers the confidence of rare words.
_PRIOR_NAMES = 2
# Added to every name, so that names with no known words fall back to the most frequent brand.
_FALLBACK_TOKEN = ""


def learn_brand_words(labelled_articles: DataFrame) -> DataFrame:
    """Return each ``word`` in ``item_name`` with its most frequent brand and that brand's smoothed share."""
    counts = (
        _explode_words(labelled_articles)
        .groupBy("word", "brand")
        .agg(count("*").alias("names"))
    )
    return counts.groupBy("word").agg(
        F.max(struct("names", "brand"))["brand"].alias("predicted_brand"),
        (F.max("names") / (F.sum("names") + _PRIOR_NAMES)).alias("confidence"),
    )


def predict_brands(articles: DataFrame, brand_words: DataFrame) -> DataFrame:
    """Add ``predicted_brand`` and ``confidence`` from the highest-confidence word in each article's name."""
    candidates = splittable_join(
        _explode_words(articles).select("item_code", "word"),
        brand_words,
        ["word"],
        "left",
    )
    predictions = last_per_key(
        candidates.drop("word"), ["item_code"], ["confidence", "predicted_brand"]
    )
    return articles.join(
        predictions.select("item_code", "predicted_brand", "confidence"), "item_code"
    )


def _explode_words(articles: DataFrame) -> DataFrame:
    # Uppercasing first also normalises case variants such as "ß" and "SS".
    words = split(lower(upper(coalesce("item_name", lit("")))), r"[^\p{L}\p{M}\p{N}]+")
    return articles.withColumn(
        "word", explode(array_union(words, array(lit(_FALLBACK_TOKEN))))
    )
