"""Detect duplicate deliveries of monthly files. A load counts every delivery, so duplicates inflate sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmill.functions.amounts import total
from starmill.operators.joins import splittable_join
from starmill.operators.staging import stage
from starmill.sources.monthly_sales import get_parsed_sales, parse_monthly_files
from starmill.star.summaries import get_loadable_sales, match_monthly_rates


def find_duplicate_deliveries(files: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Return deliveries that duplicate an earlier one, with the sales and USD amount a load would double-count.

    File contents are compared by SHA-256 digest, and only one file per duplicate group is parsed.
    """
    digests = stage(
        files.selectExpr("file_id", "file_name", "sha2(json_text, 256) AS digest")
    ).dropna()
    groups = digests.groupBy("digest").agg(
        F.min("file_id").alias("original_id"), count("*").alias("deliveries")
    )
    duplicate_groups = groups.filter("deliveries > 1")
    originals = files.join(
        duplicate_groups.selectExpr("original_id AS file_id"), "file_id", "left_semi"
    )
    amounts = (
        get_loadable_sales(
            match_monthly_rates(
                get_parsed_sales(parse_monthly_files(originals)), dim_time
            )
        )
        .groupBy(col("file_id").alias("original_id"))
        .agg(count("*").alias("sales"), total("doct_total_fc").alias("usd"))
    )
    group_totals = duplicate_groups.join(amounts, "original_id", "left").fillna(
        {"sales": 0, "usd": 0.0}
    )
    duplicates = splittable_join(digests, group_totals, ["digest"]).filter(
        "file_id > original_id"
    )
    return duplicates.select("file_id", "file_name", "original_id", "sales", "usd")
