"""Exchange rate audits: missing rates, and conflicts and outliers among otherwise valid rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, percentile

from starmill.functions.amounts import fact_totals, total
from starmill.star.rates import get_daily_rates


def find_rate_conflicts(valid_quotes: DataFrame) -> DataFrame:
    """Return the dates with conflicting quotes, with the minimum, maximum, most frequent and latest rate."""
    # Grouping sets aggregate by (date, rate) and by (date, workbook) in a single pass.
    grouping_sets = [["date", "tipo_cambio"], ["date", "book_id"]]
    quote_counts = valid_quotes.groupingSets(
        grouping_sets, "date", "tipo_cambio", "book_id"
    ).agg(
        expr("count(1) AS uses"),
        expr("max(struct(book_id, row_no, tipo_cambio)) AS latest"),
    )
    daily_stats = quote_counts.groupBy("date").agg(
        expr("sum(uses) FILTER (WHERE book_id IS NULL) AS quotes"),
        expr("count(book_id) AS books"),
        expr("min(tipo_cambio) AS low_rate"),
        expr("max(tipo_cambio) AS high_rate"),
        expr(
            "min_by(tipo_cambio, struct(-uses, tipo_cambio)) FILTER (WHERE book_id IS NULL) AS usual_rate"
        ),
        expr("max(latest).tipo_cambio AS last_rate"),
    )
    return daily_stats.filter("low_rate < high_rate")


def find_rate_outliers(
    dim_time: DataFrame, sales: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Return the dates whose rate deviates from the monthly median, with the resulting misstatement in CRC.

    ``tolerance`` is the allowed deviation as a fraction of the median. A zero or a rate with a misplaced
    decimal point passes validation, so the load would use it to convert that day's sales.
    """
    monthly_median = percentile("tipo_cambio", 0.5).over(
        Window.partitionBy("year", "number_month")
    )
    rates = get_daily_rates(dim_time).select(
        "date", "tipo_cambio", monthly_median.alias("usual_rate")
    )
    outliers = rates.filter(
        expr("abs(tipo_cambio - usual_rate)") > F.abs("usual_rate") * tolerance
    )
    totals = outliers.join(
        sales.groupBy("date").agg(*fact_totals()), "date", "left"
    ).fillna({"facts": 0, "usd": 0.0})
    return totals.selectExpr(
        "* EXCEPT (crc)", "usd * (tipo_cambio - usual_rate) AS crc_misstated"
    )


def rate_gaps(dim_time: DataFrame, lines_missing_rate: DataFrame) -> DataFrame:
    """Return each date range without a rate, with the count and USD amount of the affected lines.

    The gap before the first rate starts at the earliest affected line; the gap after the last rate ends at the latest.
    """
    by_date = lines_missing_rate.filter("doc_date IS NOT NULL").groupBy(
        col("doc_date").alias("date")
    )
    daily_totals = by_date.agg(count("*").alias("lines"), F.sum("usd").alias("usd"))
    days = daily_totals.unionByName(
        dim_time.selectExpr("date", "date AS rated").distinct(),
        allowMissingColumns=True,
    )
    # The unpartitioned windows hold only one row per calendar date, regardless of the number of quotes and lines.
    days_with_bounds = days.withColumns(
        {
            "earlier": F.max("rated").over(Window.orderBy("date")),
            "later": F.min("rated").over(
                Window.orderBy(desc("date")).rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    gaps = days_with_bounds.groupBy("earlier", "later").agg(
        expr("coalesce(earlier + 1, min(date)) AS first_day"),
        expr("coalesce(later - 1, max(date)) AS last_day"),
        expr("coalesce(sum(lines), 0) AS lines"),
        total("usd").alias("usd"),
    )
    gap_length = "datediff(last_day, first_day) + 1 AS days"
    return gaps.filter("first_day <= last_day").selectExpr(
        "first_day", "last_day", gap_length, "lines", "usd"
    )
