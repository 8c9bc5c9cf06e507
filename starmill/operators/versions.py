"""Type 2 slowly changing dimensions (SCD2): one row per version, valid over ``[valid_from, valid_to)``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from starmill.operators.joins import splittable_join
from starmill.operators.members import get_new_members


def apply_scd2_extract(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    effective_date: date | None,
) -> DataFrame:
    """Merge a full extract into the version history. ``effective_date`` may be ``None`` for the initial load.

    A current version is closed if its member is missing or a tracked column differs (null-safe comparison). A member
    without a current version gets its next version, with a new ``version_id``. Existing rows are otherwise unchanged.
    """
    change_date = lit(effective_date).cast("date")
    state = struct(*tracked_cols).alias("state")
    incoming = incoming.select(key, *tracked_cols, state)
    compared = existing.select("*", state).join(
        incoming.selectExpr(key, "state", "true AS same"), [key, "state"], "left"
    )
    valid_to = coalesce("valid_to", when(isnull("same"), change_date))
    history = compared.withColumn("valid_to", valid_to).drop("state", "same")

    latest_versions = existing.groupBy(key).agg(F.max("version").alias("latest"))
    changed = incoming.join(
        existing.filter("valid_to IS NULL").select(key, state),
        [key, "state"],
        "left_anti",
    )
    new_versions = changed.join(latest_versions, key, "left").select(
        key,
        expr("coalesce(latest, 0) + 1 AS version"),
        change_date.alias("valid_from"),
        *tracked_cols,
    )
    return history.unionByName(
        get_new_members(existing, new_versions, [key, "version"], "version_id"),
        allowMissingColumns=True,
    )


def with_version_id(
    df: DataFrame, versions: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the id of the version valid on each row's ``date``, falling back to the latest.

    A member has at most one version per extract, so its versions are joined as one small array to avoid fan-out.
    """
    version_array = sort_array(
        collect_list(struct("version", "version_id", "valid_from", "valid_to"))
    ).alias("versions")
    valid_versions = (
        "filter(versions, v -> (date < v.valid_from OR date >= v.valid_to) IS NOT TRUE)"
    )
    version_id = expr(
        f"coalesce(get({valid_versions}, 0), try_element_at(versions, -1)).version_id"
    )
    joined = splittable_join(
        df, versions.groupBy(key).agg(version_array), [key], "left"
    )
    return joined.withColumn(output_col, version_id).drop("versions")


def compare_extracts(
    old_extract: DataFrame, new_extract: DataFrame, key: str
) -> DataFrame:
    """Diff two extracts, returning the ``change`` type and column-level ``differences`` per ``member_code``.

    Added and removed members list all columns, changed members list those that differ, and unchanged members list none.
    """
    value_cols = [name for name in old_extract.columns if name != key]
    old, new = (
        df.select(col(key).alias("member_code"), struct(*value_cols).alias(side))
        for side, df in (("old", old_extract), ("new", new_extract))
    )
    diff_structs = ", ".join(
        f"struct('{name}' AS column_name, string(old.{name}) AS old_value, string(new.{name}) AS new_value)"
        for name in value_cols
    )
    return old.join(new, "member_code", "full").selectExpr(
        "member_code",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                WHEN old = new THEN 'unchanged' ELSE 'changed' END AS change""",
        f"filter(array({diff_structs}), v -> old IS NULL OR new IS NULL OR NOT v.old_value <=> v.new_value) AS differences",
    )
