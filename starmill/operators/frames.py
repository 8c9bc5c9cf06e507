"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. ``fill_missing`` fills missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def create_single_row_df(spark: SparkSession, values: Mapping[str, Any]) -> DataFrame:
    """Create a single-row DataFrame of literal values."""
    return spark.range(1, numPartitions=1).select(
        *[lit(value).alias(name) for name, value in values.items()]
    )
