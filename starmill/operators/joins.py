"""A join that stays parallel when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def splittable_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and the next operator does not
    reuse the join's partitioning. A regular join does not qualify when one side was just grouped by the key,
    as when joining rows to their group totals, or when the result is grouped by the key again. Also joining on
    a hash of the key leaves the result unchanged, but gives the join a partitioning that neither can share.
    """
    hash_col = "_key_hash"
    while hash_col in (*left.columns, *right.columns):
        hash_col += "_"
    key_hash = F.hash(*join_keys).alias(hash_col)
    return (
        left.select("*", key_hash)
        .join(right.select("*", key_hash), [*join_keys, hash_col], how)
        .drop(hash_col)
    )
