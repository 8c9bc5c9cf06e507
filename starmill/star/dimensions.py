"""Builders for the customer, product and salesperson dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starmill.functions.amounts import checked_cast
from starmill.operators.joins import splittable_join
from starmill.sources.tables import Sources
from starmill.star.rates import parse_sheet_quotes, build_time_members
from starmill.warehouse.store import Release
from starmill.warehouse.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SALESPERSON,
    DIM_TIME,
)

# Defaults for attributes missing from the master data.
DEFAULT_COUNTRY = "NA"
DEFAULT_ZONE = "Sin Zona"
DEFAULT_BRAND = "Sin Marca"
DEFAULT_SUPPLIER = "NA"

IS_CUSTOMER = "card_type = 'C'"
IS_ACTIVE = "active = 'Y'"


def build_customer_members(
    partners_df: DataFrame, code_lists_df: DataFrame
) -> DataFrame:
    """Filter business partners to customers and look up their zone names."""
    return _with_code_name(
        partners_df.filter(IS_CUSTOMER), "u_zona", code_lists_df, "ZONAS"
    ).selectExpr(
        "card_code",
        "card_name",
        "card_type",
        f"coalesce(country, '{DEFAULT_COUNTRY}') AS country",
        f"coalesce(code_name, '{DEFAULT_ZONE}') AS zone",
    )


def with_brand_name(articles_df: DataFrame, code_lists_df: DataFrame) -> DataFrame:
    """Add each article's brand name as ``brand``."""
    enriched_df = _with_code_name(articles_df, "u_marca", code_lists_df, "MARCAS")
    return enriched_df.selectExpr(
        "* EXCEPT (code_name)", f"coalesce(code_name, '{DEFAULT_BRAND}') AS brand"
    )


def build_product_members(
    articles_df: DataFrame, article_prices_df: DataFrame, code_lists_df: DataFrame
) -> DataFrame:
    """Return all articles with their brand, whole-unit stock and unweighted average price across depots."""
    # Truncating the average to three decimals keeps the rounding to cents exact; avg() would round twice.
    avg_prices_df = article_prices_df.groupBy("item_code").agg(
        expr(
            "(sum(avg_price) * 1000 DIV nullif(count(avg_price), 0)) * 0.001 AS avg_price"
        )
    )
    products_df = with_brand_name(articles_df, code_lists_df).join(
        avg_prices_df, "item_code", "left"
    )
    cast_columns = {
        name: checked_cast(name, DIM_PRODUCT.columns[name])
        for name in ("on_hand", "avg_price")
    }
    return products_df.withColumns(cast_columns).selectExpr(
        "item_code",
        "item_name",
        "brand",
        "on_hand",
        "coalesce(avg_price, 0.00) AS avg_price",
        f"coalesce(card_code, '{DEFAULT_SUPPLIER}') AS card_code",
        "CAST(NULL AS string) AS whs_code",
        "CAST(NULL AS string) AS whs_name",
    )


def build_salesperson_members(salespeople_df: DataFrame) -> DataFrame:
    """Return the active salespeople; ``gestor`` is the name of their manager."""
    return salespeople_df.filter(IS_ACTIVE).selectExpr(
        "slp_code", "slp_name", "active", "u_gestor AS gestor"
    )


def _with_code_name(
    df: DataFrame, code_column: str, code_lists_df: DataFrame, list_name: str
) -> DataFrame:
    # Grouping makes the join key unique: duplicate codes cannot fan out rows, and Spark can
    # eliminate the join when code_name is unused.
    lookup_df = (
        code_lists_df.filter(col("list_name") == list_name)
        .groupBy(col("list_code").alias(code_column))
        .agg(expr("max(code_name) AS code_name"))
    )
    return splittable_join(df, lookup_df, [code_column], "left")


@dataclass(frozen=True)
class Dimensions:
    """The four dimension DataFrames. Surrogate keys are present only when read from the warehouse."""

    time: DataFrame
    customers: DataFrame
    products: DataFrame
    salespeople: DataFrame

    @classmethod
    def from_sources(cls, sources: Sources) -> Dimensions:
        """Build the dimensions that loading these sources would produce."""
        return cls(
            build_time_members(parse_sheet_quotes(sources["rate_sheet"])),
            build_customer_members(sources["partners"], sources["code_lists"]),
            build_product_members(
                sources["articles"], sources["article_prices"], sources["code_lists"]
            ),
            build_salesperson_members(sources["salespeople"]),
        )

    @classmethod
    def from_release(cls, release: Release) -> Dimensions:
        """Read the dimensions from a warehouse release."""
        return cls(
            *map(release.read, (DIM_TIME, DIM_CUSTOMER, DIM_PRODUCT, DIM_SALESPERSON))
        )
