"""Customer reports: running sales, RFM scores, cohort retention and receivables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lead,
    unix_date,
    when,
)

from starmill.functions.amounts import DECIMALS, round_amount, rounded_total, total
from starmill.functions.dates import month_index, month_start
from starmill.operators.running import running_sum, with_running
from starmill.operators.staging import materialize

RFM_SCORE_LEVELS = 5


def running_sales(sales: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Return net USD per customer and sale date, with a running total and a rolling sum over trailing calendar days."""
    daily_sales = sales.groupBy("card_code", "date").agg(
        total("doct_total_fc").alias("usd")
    )
    customer_window = Window.partitionBy("card_code").orderBy("day_no")
    sum_exprs = {
        "running_usd": F.sum("usd").over(customer_window),
        "trailing_usd": F.sum("usd").over(
            customer_window.rangeBetween(1 - trailing_days, 0)
        ),
    }
    totals = daily_sales.withColumn("day_no", unix_date("date")).withColumns(sum_exprs)
    return totals.select(
        "card_code",
        "date",
        *[round_amount(name).alias(name) for name in ("usd", *sum_exprs)],
    )


def buying_habits(sales: DataFrame) -> DataFrame:
    """Return RFM metrics per customer with a purchase: days since the last one, distinct purchase days and net USD.

    Recency is measured from the latest date across all facts.
    """
    customers = materialize(
        sales.withColumn("bought_on", F.expr("if(has_purchase, date, NULL)"))
        .groupBy("card_code")
        .agg(
            F.max("date").alias("last_fact"),
            F.max("bought_on").alias("last_purchase"),
            count_distinct("bought_on").alias("buying_days"),
            rounded_total("doct_total_fc").alias("usd"),
        )
    )
    recency = datediff(customers.agg(F.max("last_fact")).scalar(), "last_purchase")
    return customers.filter("buying_days > 0").select(
        "card_code", recency.alias("recency_days"), "buying_days", "usd"
    )


def compute_rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by the share of customers ranked strictly lower."""
    metric_exprs = {
        "r_score": "-recency_days",
        "f_score": "buying_days",
        "m_score": "usd",
    }
    stack_args = ", ".join(
        f"'{score}', CAST({expr} AS double)" for score, expr in metric_exprs.items()
    )
    unpivoted = rfm_metrics.selectExpr(
        "*", f"stack({len(metric_exprs)}, {stack_args}) AS (score_name, merit)"
    )
    # Rank distinct values rather than customers to avoid skew when most customers share a value.
    value_counts = unpivoted.groupBy("score_name", "merit").agg(
        count("*").alias("holders")
    )
    ranked = with_running(
        value_counts,
        ["score_name"],
        ["merit"],
        {"worse": running_sum("holders")},
        include_current=False,
    )
    scores = ranked.withColumn(
        "everyone", rfm_metrics.agg(count("*")).scalar()
    ).selectExpr(
        "score_name",
        "merit",
        f"CAST(1 + {RFM_SCORE_LEVELS} * coalesce(worse, 0) DIV everyone AS int) AS score",
    )
    return (
        unpivoted.join(scores, ["score_name", "merit"])
        .groupBy(*rfm_metrics.columns)
        .agg(
            *[
                F.expr(f"max(if(score_name = '{score}', score, NULL)) AS {score}")
                for score in metric_exprs
            ]
        )
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Return monthly retention for customer cohorts defined by month of first purchase."""
    monthly_activity = (
        sales.filter("has_purchase")
        .groupBy("card_code", month_index("date").alias("month_no"))
        .agg(total("purchase_usd").alias("usd"))
        .withColumn(
            "first_month", F.min("month_no").over(Window.partitionBy("card_code"))
        )
    )
    cohort_totals = monthly_activity.groupBy(
        month_start(col("first_month")).alias("cohort"),
        F.expr("month_no - first_month AS months_since"),
    ).agg(count("*").alias("buyers"), F.sum("usd").alias("usd"))
    return cohort_totals.withColumn(
        "cohort_size", F.max("buyers").over(Window.partitionBy("cohort"))
    ).selectExpr(
        "cohort",
        "months_since",
        "buyers",
        "cohort_size",
        "buyers / cohort_size AS retention",
        "usd",
    )


def amounts_not_yet_due(
    invoices: DataFrame, customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the count and USD total of invoices that are posted but not yet due, per day and zone.

    Each invoice adds a positive delta on its opening date and a negative delta on its due date, so the cost
    does not grow with how long invoices stay open.
    """
    posting_date = col("doc_date")
    due_date = col("doc_due_date")
    open_intervals = (
        invoices.select(
            "card_code",
            "doc_total_fc",
            when(posting_date < start_date, start_date)
            .otherwise(posting_date)
            .alias("opens"),
            when(due_date > end_date, end_date + timedelta(1))
            .otherwise(due_date)
            .alias("closes"),
        )
        .filter("opens < closes")
        .join(customers, "card_code")
        .groupBy("zone", "opens", "closes")
        # Cast to decimal so that positive and negative deltas cancel exactly.
        .agg(
            count("*").alias("invoices"),
            total("doc_total_fc").cast("decimal(38,8)").alias("usd"),
        )
    )
    deltas = (
        open_intervals.selectExpr(
            "zone",
            "stack(2, opens, invoices, usd, closes, -invoices, -usd) AS (day, invoices, usd)",
        )
        .groupBy("zone", "day")
        .agg(F.sum("invoices").alias("invoices"), F.sum("usd").alias("usd"))
    )
    zone_window = Window.partitionBy("zone").orderBy("day")
    balances = deltas.withColumns(
        {
            "next_step": lead("day").over(zone_window),
            "open_invoices": F.sum("invoices").over(zone_window),
            "open_usd": F.round(F.sum("usd").over(zone_window), DECIMALS).cast(
                "double"
            ),
        }
    )
    day_offsets = F.expr("explode(sequence(0, datediff(next_step, day) - 1))")
    daily_balances = balances.filter("open_invoices > 0").withColumn(
        "later", day_offsets
    )
    return daily_balances.selectExpr(
        "date_add(day, later) AS date", "zone", "open_invoices", "open_usd"
    )
