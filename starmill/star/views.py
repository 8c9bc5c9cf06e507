"""Denormalized *sales* views (facts joined to their dimensions) for reports and models.

The views can be read from the warehouse or derived directly from the sources, with the same column
names. Spark prunes any columns that a report does not use.

The grain is one row per fact, or one per document in :func:`compute_document_subtotals`. Three columns let
reports use either grain: ``facts`` is the fact count, ``has_purchase`` is true if any fact has a positive
quantity, and ``purchase_usd`` is the USD total of those facts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod

from starmill.operators.sizing import in_bytes
from starmill.sources.files import Folder
from starmill.sources.monthly_sales import get_parsed_sales, parse_monthly_files
from starmill.sources.tables import Sources
from starmill.star.dimensions import Dimensions
from starmill.star.documents import get_loadable_lines, match_documents, match_subtotals
from starmill.star.summaries import (
    INFERRED_PRODUCT,
    PLACEHOLDER_CUSTOMER,
    PLACEHOLDER_SALESPERSON,
    get_loadable_sales,
    match_monthly_rates,
)
from starmill.warehouse.store import Release, Table
from starmill.warehouse.tables import DIM_PRODUCT, DIMENSION_IDS, FACT_SALES

# Fact columns with business keys instead of surrogate keys.
FACT_COLUMNS = [
    "date",
    "card_code",
    "item_code",
    "slp_code",
    "quantity",
    "price",
    "doc_total",
    "doct_total_fc",
]

_SINGLE_FACT_MEASURES = [
    "1L AS facts",
    "quantity > 0 AS has_purchase",
    "if(quantity > 0, doct_total_fc, NULL) AS purchase_usd",
]

# Number of salt values per key when joining a large dimension. Spark splits any partitions that remain skewed.
_SHARES = 4


def read_stored_sales(
    release: Release, dimensions: Iterable[Table] = tuple(DIMENSION_IDS)
) -> DataFrame:
    """Read the fact table and join the given dimensions on their surrogate keys.

    Each dimension too large to broadcast shuffles the facts, so request only the ones you need.
    ``year`` and ``number_month`` require no join, and filtering on them prunes partitions.
    """
    sales_df = release.read(FACT_SALES).selectExpr(
        "*", *_SINGLE_FACT_MEASURES, "file_id IS NOT NULL AS from_json"
    )
    for table in dimensions:
        dim_df = release.read(table).drop(*FACT_SALES.partition_by)
        if table is DIM_PRODUCT:
            dim_df = dim_df.withColumnRenamed("card_code", "supplier_code")
        join_key = DIMENSION_IDS[table]
        sales_df = (
            sales_df.join(dim_df, join_key)
            if _fits_broadcast(release, table)
            else _hash_join(sales_df, dim_df, join_key)
        )
    return sales_df


def read_sales_for_month(release: Release, year: int, month: int) -> DataFrame:
    """Read the stored sales for one calendar month, scanning only that month's partition."""
    return read_stored_sales(release).filter(
        (col("year") == year) & (col("number_month") == month)
    )


def document_sales(sources: Sources, dimensions: Dimensions | None = None) -> DataFrame:
    """Derive sales facts from invoices and credit notes without writing to the warehouse."""
    matched_df = match_documents(
        sources, dimensions or Dimensions.from_sources(sources)
    )
    return get_loadable_lines(matched_df).selectExpr("*", *_SINGLE_FACT_MEASURES)


def compute_document_subtotals(
    sources: Sources, dimensions: Dimensions | None = None
) -> DataFrame:
    """Return :func:`document_sales` aggregated per document, for reports that do not need items or prices.

    Map-side aggregation means the shuffle moves one row per document, regardless of its line count.
    """
    return get_loadable_lines(
        match_subtotals(sources, dimensions or Dimensions.from_sources(sources))
    )


def summary_sales(sources: Sources, dimensions: Dimensions | None = None) -> DataFrame:
    """Derive sales facts, with country and brand, from the monthly files without writing to the warehouse."""
    dimensions = dimensions or Dimensions.from_sources(sources)
    sales_df = get_loadable_sales(
        match_monthly_rates(
            get_parsed_sales(parse_monthly_files(sources["monthly_files"])),
            dimensions.time,
        )
    )
    # An existing customer with the same card_code takes precedence over the placeholder.
    existing_customer_df = dimensions.customers.filter(
        col("card_code") == PLACEHOLDER_CUSTOMER["card_code"]
    )
    enriched_df = sales_df.join(
        dimensions.products.select("item_code", "brand"), "item_code", "left"
    )
    return enriched_df.selectExpr("*", *_SINGLE_FACT_MEASURES).withColumns(
        {
            "card_code": lit(PLACEHOLDER_CUSTOMER["card_code"]),
            "slp_code": lit(PLACEHOLDER_SALESPERSON["slp_code"]).cast("bigint"),
            "country": coalesce(
                existing_customer_df.agg(F.max("country")).scalar(),
                lit(PLACEHOLDER_CUSTOMER["country"]),
            ),
            "brand": coalesce("brand", lit(INFERRED_PRODUCT["brand"])),
        }
    )


def union_sales(documents_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Union document sales and monthly summary sales on their common columns; ``from_json`` flags the latter."""
    common_columns = [
        name for name in documents_df.columns if name in summaries_df.columns
    ]
    return documents_df.selectExpr(*common_columns, "false AS from_json").union(
        summaries_df.selectExpr(*common_columns, "true AS from_json")
    )


def _fits_broadcast(release: Release, table: Table) -> bool:
    table_dir = Folder(release.spark, release.warehouse.path(table.name))
    stored_bytes = sum(map(table_dir.size, release.folders.get(table.name, [])))
    return stored_bytes <= in_bytes(
        release.spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def _hash_join(sales_df: DataFrame, dim_df: DataFrame, join_key: str) -> DataFrame:
    """Run a salted shuffle hash join with the dimension as the build side and the facts as the streamed side.

    A sort-merge join would sort all facts for a hot key, such as a best-selling product or the
    placeholder customer, in a single task's memory.
    """
    salted_sales_df = sales_df.withColumn(
        "_share", pmod(F.hash(*DIMENSION_IDS.values()), lit(_SHARES))
    )
    replicated_dim_df = dim_df.selectExpr(
        "*", f"explode(sequence(0, {_SHARES - 1})) AS _share"
    )
    return salted_sales_df.join(
        replicated_dim_df.hint("shuffle_hash"), [join_key, "_share"]
    ).drop("_share")
