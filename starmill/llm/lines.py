"""Remove boilerplate: lines that appear on many different sites.

Distinct sites per line are estimated with a HyperLogLog sketch. Sketches are merged before and after the shuffle,
so a line on every page of a huge site causes no skew. Exact counts are computed only for lines whose estimate is
too close to the threshold to be reliable, and those have few sites by construction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from starmill.llm.rows import document_key, join_decisions
from starmill.operators.joins import splittable_join
from starmill.operators.staging import scratch_tables, stage

_TRIM_CHARS = " \t\r\f\v"
_STANDARD_ERRORS = 6


def find_boilerplate_lines(
    docs: DataFrame, min_sites: int = 10, site_col: str = "source", precision: int = 10
) -> DataFrame:
    """Return one row per line found on at least ``min_sites`` sites, staged in the shared folder.

    The columns are ``line_hash``, ``n_sites``, whether that count is ``exact``, and ``first_id``, the lowest id
    of a document containing the line. A sketch has ``2 ** precision`` registers, and estimates within six standard
    errors of the threshold are replaced by exact counts. Null sites count as a single site.
    """
    margin = math.ceil(_STANDARD_ERRORS * 1.04 / math.sqrt(2**precision) * min_sites)
    occurrences = _explode_lines(docs, xxhash64(site_col).alias("site"))
    approx_counts = occurrences.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_sketch_agg("site", precision)).alias("n_sites"),
        F.min("document.doc_id").alias("first_id"),
    )
    with scratch_tables(docs.sparkSession) as scratch:
        candidates = scratch(approx_counts.filter(col("n_sites") >= min_sites - margin))
        above_margin = col("n_sites") > min_sites + margin
        borderline = splittable_join(
            occurrences, candidates.filter(~above_margin), ["line_hash"]
        )
        exact_counts = borderline.groupBy("line_hash", "first_id").agg(
            count_distinct("site").alias("n_sites")
        )
        confirmed = exact_counts.filter(col("n_sites") >= min_sites).withColumn(
            "exact", lit(True)
        )
        return stage(
            candidates.filter(above_margin)
            .withColumn("exact", lit(False))
            .unionByName(confirmed)
        )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    keep_first: bool = False,
    precision: int = 10,
) -> DataFrame:
    """Remove the lines found by :func:`find_boilerplate_lines` from ``text``, and add ``n_lines_removed``.

    Lines are split on line feeds and compared by 64-bit hash, ignoring surrounding whitespace. Blank lines and
    lines repeated only within one site are preserved. With ``keep_first``, the document with the lowest non-null
    id keeps the line, so one copy of a syndicated article is retained.
    Null text stays null, text that is entirely boilerplate becomes empty, and duplicate rows get the same result.
    """
    boilerplate = find_boilerplate_lines(docs, min_sites, site_col, precision)
    matches = splittable_join(
        _explode_lines(docs), boilerplate.select("line_hash", "first_id"), ["line_hash"]
    )
    if keep_first:
        matches = matches.filter(
            "document.doc_id IS NULL OR document.doc_id > first_id"
        )
    positions_to_remove = matches.groupBy("document").agg(collect_set("place"))
    return join_decisions(docs, positions_to_remove, _remove_lines)


def _explode_lines(docs: DataFrame, *columns: Column) -> DataFrame:
    """Return one row per non-blank line, with its ``document``, ``line_hash`` and position (``place``)."""
    texts = docs.select(document_key().alias("document"), "text", *columns)
    lines = texts.select("*", posexplode(split("text", "\n")).alias("place", "line"))
    trimmed = btrim("line", lit(_TRIM_CHARS))
    return (
        lines.filter(trimmed != "")
        .withColumn("line_hash", xxhash64(trimmed))
        .drop("text", "line")
    )


def _remove_lines(places: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        positions_to_keep = array_except(sequence(lit(0), size(lines) - 1), places)
        return array_join(transform(positions_to_keep, lambda pos: lines[pos]), "\n")

    # Passing the lines as a lambda argument splits the text once, rather than once per retained line.
    cleaned_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    return {
        "text": when(places.isNull(), col("text")).otherwise(cleaned_text),
        "n_lines_removed": coalesce(array_size(places), lit(0)).cast("long"),
    }
