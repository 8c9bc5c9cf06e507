"""Dry-run audits that show how a load would handle the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, every, expr, some, when

from starmill.functions.amounts import round_amount, rounded_total
from starmill.operators.frames import create_single_row_df, union_all
from starmill.operators.integrity import count_orphans
from starmill.operators.staging import materialize_with_metrics
from starmill.sources.monthly_sales import get_parsed_sales, parse_monthly_files
from starmill.sources.tables import Sources
from starmill.star.dimensions import Dimensions
from starmill.star.documents import match_documents
from starmill.star.rates import parse_sheet_quotes
from starmill.star.summaries import match_monthly_rates


def count_orphan_keys(document_lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count, per dimension, the document lines whose foreign key is null or missing from the dimension."""
    dimension_keys = {
        "customer": dimensions.customers.select("card_code"),
        "product": dimensions.products.select("item_code"),
        "salesperson": dimensions.salespeople.select("slp_code"),
        "time": dimensions.time.selectExpr("date AS doc_date"),
    }
    return count_orphans(document_lines, dimension_keys)


def count_load_outcomes(sources: Sources) -> DataFrame:
    """Count ``rows`` by ``source`` and expected load ``outcome``.

    The outcomes are ``loaded``, ``rejected`` and, for lines without a header, ``filtered``. Sales from the monthly
    files are also counted as ``read`` before the join to monthly rates; the files are parsed once for both counts.
    """
    dimensions = Dimensions.from_sources(sources)
    by_month = get_parsed_sales(parse_monthly_files(sources["monthly_files"])).groupBy(
        "year", "number_month", "status"
    )
    monthly_counts, (read_count,) = materialize_with_metrics(
        by_month.agg(count("*").alias("sales")), "sum(sales)"
    )
    sales = match_monthly_rates(monthly_counts, dimensions.time)
    members = {
        "partners": dimensions.customers,
        "articles": dimensions.products,
        "salespeople": dimensions.salespeople,
    }
    classified = union_all(
        [
            parse_sheet_quotes(sources["rate_sheet"]).selectExpr(
                "'rate_sheet' AS source", "reason"
            ),
            match_documents(sources, dimensions).selectExpr(
                "concat(kind, '_lines') AS source", "reason"
            ),
            sales.selectExpr("'json_sales' AS source", "reason", "sales"),
            *[
                df.selectExpr(f"'{source}' AS source", "NULL AS reason")
                for source, df in members.items()
            ],
        ],
        fill_missing=True,
    )
    outcome = "CASE WHEN reason IS NULL THEN 'loaded' WHEN reason = 'no_header' THEN 'filtered' ELSE 'rejected' END"
    counts = classified.groupBy("source", expr(outcome).alias("outcome")).agg(
        expr("sum(coalesce(sales, 1)) AS rows")
    )
    sales_read = {"source": "json_sales", "outcome": "read", "rows": read_count or 0}
    return counts.unionByName(create_single_row_df(counts.sparkSession, sales_read))


def reconcile_sales_sources(
    document_lines: DataFrame, valid_sales: DataFrame
) -> DataFrame:
    """Reconcile quantities and USD amounts between documents and monthly files, per month and item."""
    key_cols = ["year", "number_month", "item_code"]
    documents = document_lines.dropna(subset=["doc_date", "item_code"]).selectExpr(
        "year(doc_date) AS year",
        "month(doc_date) AS number_month",
        "item_code",
        "false AS from_json",
        "quantity AS doc_quantity",
        "usd AS doc_usd",
    )
    summaries = valid_sales.selectExpr(
        *key_cols,
        "true AS from_json",
        "quantity AS json_quantity",
        "quantity * price AS json_usd",
    )
    found_in = (
        when(every("from_json"), "json")
        .when(some("from_json"), "both")
        .otherwise("documents")
    )
    totals = (
        documents.unionByName(summaries, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            found_in.alias("found_in"),
            *[
                rounded_total(name).alias(name)
                for name in ("doc_quantity", "json_quantity", "doc_usd", "json_usd")
            ],
        )
    )
    return totals.withColumn("usd_gap", round_amount("json_usd - doc_usd"))
