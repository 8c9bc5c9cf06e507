"""Range-based bucketing of keys, so a micro-batch reads only the table partitions it affects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, collect_set, lit, pmod

NUM_BUCKETS = 1024


def assign_bucket(key: Column, width: int) -> Column:
    """Return the ``bucket`` for an integer key. Ranges of ``width`` consecutive keys are assigned round-robin."""
    return (
        pmod(call_function("div", key, lit(width)), lit(NUM_BUCKETS))
        .cast("int")
        .alias("bucket")
    )


def in_buckets_of(rows: DataFrame) -> Column:
    """Return a partition-pruning predicate that matches only the buckets present in ``rows``."""
    return col("bucket").isin(rows.agg(collect_set("bucket")).first()[0])
