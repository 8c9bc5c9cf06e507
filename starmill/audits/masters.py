"""Master data audits: unknown codes and duplicate customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, when

from starmill.functions.text import normalize_code, normalize_name
from starmill.operators.components import connected_components
from starmill.operators.joins import splittable_join
from starmill.operators.near_matches import find_one_edit_edges
from starmill.operators.staging import materialize, stage
from starmill.star.dimensions import Dimensions
from starmill.star.documents import get_loadable_lines, match_rejects

MIN_FUZZY_MATCH_LENGTH = 8


def code_repairs(df: DataFrame, master: DataFrame, code_col: str) -> DataFrame:
    """Return each unknown ``code_col`` value with a master code, if any, differing only in case, spaces or hyphens."""
    unknown_codes = (
        df.filter(col(code_col).isNotNull())
        .groupBy(code_col)
        .agg(count("*").alias("uses"))
        .join(master, code_col, "left_anti")
        .select(
            col(code_col).alias("raw_code"),
            "uses",
            normalize_code(col(code_col)).alias("plain"),
        )
    )
    suggestions = master.groupBy(normalize_code(col(code_col)).alias("plain")).agg(
        F.min(code_col).alias("suggested_code"), count("*").alias("candidates")
    )
    return (
        unknown_codes.join(suggestions, "plain", "left")
        .drop("plain")
        .fillna({"candidates": 0})
    )


def repairable_lines(
    rejects: DataFrame, partners: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return the rejected lines that would load if each mistyped code with a single candidate were corrected."""
    rejects = stage(
        rejects.select(
            "kind", "doc_entry", "doc_date", "card_code", "slp_code", "item_code", "usd"
        )
    )
    repaired = rejects
    for code_col, master in (
        ("card_code", partners),
        ("item_code", dimensions.products),
    ):
        repairs = code_repairs(rejects, master, code_col).filter("candidates = 1")
        repaired = (
            repaired.join(
                repairs.selectExpr(f"raw_code AS {code_col}", "suggested_code"),
                code_col,
                "left",
            )
            .withColumns(
                {
                    f"raw_{code_col}": col(code_col),
                    code_col: coalesce("suggested_code", code_col),
                }
            )
            .drop("suggested_code")
        )
    return get_loadable_lines(match_rejects(repaired, dimensions)).selectExpr(
        "kind",
        "doc_entry",
        "raw_card_code",
        "card_code AS meant_card_code",
        "raw_item_code",
        "item_code AS meant_item_code",
        "usd",
        "doc_total AS crc",
    )


def cluster_customers(customers: DataFrame) -> DataFrame:
    """Cluster customers by transitively linking names within one edit, ignoring case, accents and punctuation.

    Names are deduplicated before fuzzy matching, so a name shared by many records is still a single
    graph node. The lowest ``card_code`` in a cluster is its ``master_code``.
    """
    name = normalize_name(col("card_name"))
    match_key = when(length(name) >= MIN_FUZZY_MATCH_LENGTH, name)
    normalized = materialize(customers.select("card_code", match_key.alias("name")))
    nodes = (
        normalized.dropna()
        .groupBy("name")
        .agg(F.min("card_code").alias("node"), count("*").alias("records"))
    )
    clustered = nodes.join(
        connected_components(find_one_edit_edges(nodes, "name", "node")), "node", "left"
    ).selectExpr("name", "records", "coalesce(root, node) AS master_code")
    cluster_sizes = clustered.groupBy("master_code").agg(
        F.sum("records").alias("cluster_size")
    )
    return normalized.join(
        splittable_join(clustered, cluster_sizes, ["master_code"]), "name", "left"
    ).selectExpr(
        "card_code",
        "coalesce(master_code, card_code) AS master_code",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
