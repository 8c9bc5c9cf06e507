"""Surrogate key assignment for dimension members, with ids that stay stable across loads.

New members are numbered in business-key order, continuing from the highest existing id, so ids have
no gaps and do not depend on input order or partitioning. Incoming members must be unique by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.ordering import add_row_numbers


def get_new_members(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], id_col: str
) -> DataFrame:
    """Return the incoming members whose key does not exist yet, assigning them the next available ids."""
    max_id = existing.agg(F.max(id_col)).first()[0] or 0
    return add_row_numbers(
        incoming.join(existing, list(key), "left_anti"), key, id_col, start=max_id + 1
    )


def replace_members(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], id_col: str
) -> DataFrame:
    """Return only the incoming members, reusing the ids of existing keys and assigning new ids to the rest."""
    matched = incoming.join(existing.select(*key, id_col), list(key))
    return matched.unionByName(get_new_members(existing, incoming, key, id_col))


def upsert_members(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], id_col: str
) -> DataFrame:
    """Upsert members: like :func:`replace_members`, but keep existing members absent from ``incoming``."""
    unchanged = existing.join(incoming, list(key), "left_anti")
    return replace_members(existing, incoming, key, id_col).unionByName(unchanged)
