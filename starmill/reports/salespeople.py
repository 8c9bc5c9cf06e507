"""Sales by salesperson, team and management hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, rank

from starmill.functions.amounts import round_amount, rounded_total, safe_ratio, total
from starmill.operators.hierarchy import roll_up
from starmill.operators.staging import materialize


def team_ranking(sales: DataFrame) -> DataFrame:
    """Compute each salesperson's monthly net USD sales, with rank and share within their manager's team."""
    monthly_totals = sales.groupBy("year", "number_month", "slp_code", "gestor").agg(
        count_distinct("card_code").alias("customers"),
        rounded_total("doct_total_fc").alias("usd"),
    )
    team_window = Window.partitionBy("year", "number_month", "gestor")
    ranked = monthly_totals.withColumns(
        {
            "team_rank": rank().over(team_window.orderBy(desc("usd"))),
            "team_usd": F.sum("usd").over(team_window),
        }
    )
    return ranked.withColumn(
        "team_share", safe_ratio(col("usd"), round_amount("team_usd"))
    ).drop("team_usd")


def roll_up_hierarchy_sales(sales: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Compute each salesperson's own net USD sales and a team total that adds all direct and indirect reports.

    ``salespeople`` must be the source table, because inactive managers are still part of the hierarchy.
    It references managers by name; duplicate names resolve to the lowest ``slp_code``.
    """
    managers = salespeople.groupBy(col("slp_name").alias("u_gestor")).agg(
        F.min("slp_code").alias("manager_code")
    )
    salesperson_totals = sales.groupBy("slp_code").agg(
        total("doct_total_fc").alias("usd")
    )
    hierarchy = materialize(
        salespeople.join(managers, "u_gestor", "left")
        .join(salesperson_totals, "slp_code", "left")
        .selectExpr("slp_code", "manager_code", "coalesce(usd, 0) AS own_usd")
    )
    nodes = hierarchy.selectExpr("*", "1L AS team_size", "own_usd AS team_usd")
    team_totals = roll_up(nodes, "slp_code", "manager_code", ["team_size", "team_usd"])
    amount_cols = [round_amount(name).alias(name) for name in ("own_usd", "team_usd")]
    return hierarchy.join(team_totals, "slp_code").select(
        "slp_code", "manager_code", "team_size", *amount_cols
    )
