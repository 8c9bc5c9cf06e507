"""Column profiling for checking source data quality before relying on a load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmill.operators.frames import create_single_row_df, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return per-column counts (rows, rows with any null, nulls, exact distinct values, blanks) and max string length.

    Each table is scanned once. Values are pre-aggregated by column and value before the only large shuffle.
    """
    columns = [
        (table, name, data_type)
        for table, df in tables.items()
        for name, data_type in df.dtypes
    ]

    def unpivot_table(table: str, df: DataFrame) -> DataFrame:
        value_structs = [
            f"named_struct('position', {position}, {_value_fields(name, data_type)})"
            for position, (source_table, name, data_type) in enumerate(columns)
            if source_table == table
        ]
        has_null = " OR ".join(f"`{name}` IS NULL" for name in df.columns)
        return df.selectExpr(
            f"inline(array({', '.join(value_structs)}))", f"{has_null} AS incomplete"
        )

    stats = (
        union_all(unpivot_table(table, df) for table, df in tables.items())
        .groupBy("position", "text", "number")
        .agg(expr("count(1) AS uses"), expr("count_if(incomplete) AS incomplete"))
        .selectExpr("*", "text IS NULL AND number IS NULL AS is_null")
        .groupBy("position")
        .agg(
            expr("sum(uses) AS row_count"),
            expr("sum(incomplete) AS incomplete_rows"),
            expr("sum(if(is_null, uses, 0)) AS null_count"),
            expr("count_if(NOT is_null) AS distinct_count"),
            expr("sum(if(trim(text) = '', uses, 0)) AS blank_count"),
            expr("max(length(text)) AS max_length"),
        )
    )
    # Left join from the full column list so that columns of empty tables also appear in the result.
    metadata = create_single_row_df(
        stats.sparkSession, {"columns": [list(column) for column in columns]}
    ).selectExpr("posexplode(columns) AS (position, about)")
    count_cols = ("row_count", "incomplete_rows", "null_count", "distinct_count")
    return metadata.join(stats, "position", "left").selectExpr(
        "about[0] AS table_name",
        "about[1] AS column_name",
        *[f"coalesce({name}, 0) AS {name}" for name in count_cols],
        "if(about[2] = 'string', coalesce(blank_count, 0), NULL) AS blank_count",
        "if(about[2] = 'string', max_length, NULL) AS max_length",
    )


def _value_fields(name: str, data_type: str) -> str:
    """Build the SQL for a column's ``text`` and ``number`` struct fields.

    Doubles stay numeric, which is faster than casting them to strings and treats 0.0 and -0.0 as one value.
    """
    text, number = (
        ("NULL", f"`{name}`") if data_type == "double" else (f"`{name}`", "NULL")
    )
    return f"'text', CAST({text} AS string), 'number', CAST({number} AS double)"
