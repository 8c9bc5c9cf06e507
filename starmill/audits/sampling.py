"""Random samples for manual audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from starmill.operators.ordering import top_n_per_group


def sample_per_salesperson(invoices: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` invoices per salesperson; ``weight`` is the number of invoices each one represents.

    Invoices are ranked by a hash of the seed and the document number, so the sample does not depend on
    input order or partitioning.
    """
    sort_key = xxhash64(lit(seed).cast("bigint"), "doc_entry")
    candidates = invoices.select(
        "doc_entry", "slp_code", "doc_total_fc", sort_key.alias("lot")
    )
    sampled = top_n_per_group(candidates, ["slp_code"], ["lot", "doc_entry"], size)
    group_sizes = invoices.groupBy(col("slp_code").alias("group_code")).agg(
        count("*").alias("group_size")
    )
    return sampled.join(group_sizes, expr("slp_code <=> group_code")).selectExpr(
        "doc_entry",
        "slp_code",
        "doc_total_fc",
        "group_size",
        f"group_size / least(group_size, {int(size)}) AS weight",
    )
