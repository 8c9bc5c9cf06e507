"""SimHash fingerprints and Hamming distance search, using only Spark's built-in functions.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (WWW 2007). Each term's weight is added
to or subtracted from 64 totals according to its hash bits, and the signs of the totals form the fingerprint. For the
search, the bits are split into blocks. Two fingerprints within the radius differ in at most that many blocks, so they
collide in at least one of the hash tables, each keyed by a combination of ``n_blocks - radius`` blocks.

All joins are sort-merge joins. Spark's size estimates ignore that a fingerprint has an entry in every table, so
without hints it would collect the entries of a whole corpus on the driver to broadcast them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starmill.llm.rows import temp_column_name
from starmill.operators.joins import splittable_join
from starmill.operators.staging import stage

FINGERPRINT_BITS = 64
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"
_LENGTH_MASK = 15


def fingerprint_texts(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each document's ``keys`` and the 64-bit ``fingerprint`` of its full ``text``.

    Terms are lowercase words and runs of punctuation or symbols. Each is weighted by ``sqrt(count) * min(length, 15)``,
    which favours rare words without making a fingerprint depend on the rest of the corpus. A tied bit is 0, so null,
    empty and blank texts have the fingerprint 0. Rows with the same keys and text are deduplicated.
    Weights are aggregated map-side, so only the totals are shuffled.
    """
    keys = [name for name in keys if name != "fingerprint"]
    terms = regexp_extract_all(lower(coalesce("text", lit(""))), lit(_TERM_PATTERN), 0)
    # Encode each term as its hash with its length in the low bits, so that equal terms sort together cheaply.
    term_codes = transform(
        terms,
        lambda term: xxhash64(term).bitwiseAND(~_LENGTH_MASK)
        + least(length(term), lit(_LENGTH_MASK)),
    )
    document = struct(
        struct(*keys).alias("keys"), xxhash64("text").alias("text_hash")
    ).alias("document")
    is_run_end = "i < size(codes) AND (i = size(codes) - 1 OR codes[i] <> codes[i + 1])"
    term_count_expr = "named_struct('code', codes[last], 'times', last - coalesce(get(lasts, i - 1), -1))"
    weighted_terms = (
        docs.select(document, sort_array(term_codes).alias("codes"))
        .selectExpr(
            "*", f"filter(sequence(0, size(codes)), i -> {is_run_end}) AS lasts"
        )
        .selectExpr(
            "document", f"transform(lasts, (last, i) -> {term_count_expr}) AS terms"
        )
        .selectExpr("document", "inline_outer(terms)")
        .selectExpr(
            "document",
            "xxhash64(code) AS hash",
            f"bigint(sqrt(times) * (code & {_LENGTH_MASK})) AS weight",
        )
    )
    set_bit_weights = [
        expr(f"sum((shiftright(hash, {bit}) & 1) * weight) AS ayes_{bit}")
        for bit in range(FINGERPRINT_BITS)
    ]
    totals = weighted_terms.groupBy("document").agg(
        F.sum("weight").alias("weight"), *set_bit_weights
    )
    fingerprint_expr = " | ".join(
        f"IF(2 * ayes_{bit} > weight, shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    return totals.selectExpr("document.keys.*", f"{fingerprint_expr} AS fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits in which two fingerprints differ."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def near_fingerprints(
    prints: DataFrame, radius: int = 3, n_blocks: int = 6, tile_size: int = 512
) -> DataFrame:
    """Return every pair of fingerprints within ``radius`` and their ``distance``, with ``fingerprint < other``.

    Fingerprints are deduplicated and nulls are dropped. A bucket of more than ``tile_size`` fingerprints is split
    into tiles across several tasks, without skipping any comparisons.
    """
    neighbours = _find_neighbours(
        stage(_deduplicate_fingerprints(prints)), radius, n_blocks, tile_size
    )
    pairs = neighbours.select(
        "fingerprint", explode("near.fingerprint").alias("other")
    ).filter("fingerprint < other")
    return pairs.withColumn(
        "distance", hamming_distance(col("fingerprint"), col("other"))
    )


def count_near_documents(
    prints: DataFrame, radius: int = 3, n_blocks: int = 6, tile_size: int = 512
) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius``, and ``first_near_id``.

    ``first_near_id`` is the lowest id among the row and its neighbours. Both columns are null for a null fingerprint.
    This runs the same search as :func:`near_fingerprints`, but aggregates without materialising the pairs.
    ``prints`` is read twice, so stage it if it is expensive to compute.
    """
    distinct_fingerprints = stage(_deduplicate_fingerprints(prints))
    neighbour_stats = _find_neighbours(
        distinct_fingerprints, radius, n_blocks, tile_size
    ).selectExpr(
        "fingerprint",
        "aggregate(near.copies, 0L, (sum, more) -> sum + more)",
        "array_min(near.first_id)",
    )
    summary_col = temp_column_name()
    totals = struct(
        (F.sum("copies") - 1).alias("n_near"), F.min("first_id").alias("first_near_id")
    ).alias(summary_col)
    key_col = temp_column_name()
    summaries = (
        distinct_fingerprints.union(neighbour_stats)
        .groupBy(col("fingerprint").alias(key_col))
        .agg(totals)
    )
    joined = splittable_join(
        prints.withColumn(key_col, col("fingerprint")),
        summaries.hint("merge"),
        [key_col],
        "left",
    )
    return joined.withColumns(
        {name: col(summary_col)[name] for name in ("n_near", "first_near_id")}
    ).drop(key_col, summary_col)


def build_table_masks(radius: int, n_blocks: int) -> list[int]:
    """Return a signed 64-bit mask of each hash table's key bits. Masking replaces permuting them to the front."""
    if not 0 <= radius < n_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"there must be more blocks than the radius, and at most {FINGERPRINT_BITS}"
        )
    boundaries = [FINGERPRINT_BITS * i // n_blocks for i in range(n_blocks + 1)]
    block_masks = [
        (1 << end) - (1 << start) for start, end in zip(boundaries, boundaries[1:])
    ]
    masks = [
        sum(key_blocks) for key_blocks in combinations(block_masks, n_blocks - radius)
    ]
    return [
        mask - (1 << FINGERPRINT_BITS) if mask >> (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]


def _deduplicate_fingerprints(prints: DataFrame) -> DataFrame:
    non_null = prints.filter(col("fingerprint").isNotNull())
    return non_null.groupBy("fingerprint").agg(
        count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )


def _find_neighbours(
    distinct_fingerprints: DataFrame, radius: int, n_blocks: int, tile_size: int
) -> DataFrame:
    """List each ``fingerprint``'s ``near`` neighbours per tile. A pair counts only in the first table it collides in."""
    masks = [lit(mask).cast("long") for mask in build_table_masks(radius, n_blocks)]
    bucket_keys = array(*[col("fingerprint").bitwiseAND(mask) for mask in masks])
    entries = distinct_fingerprints.select(
        struct("*").alias("member"), posexplode(bucket_keys).alias("table", "key")
    )
    buckets = entries.groupBy("table", "key").count().filter("count > 1")
    sliced = splittable_join(
        entries, buckets.hint("merge"), ["table", "key"]
    ).selectExpr(
        "*",
        f"int(ceil(count / {tile_size})) AS n_slices",
        "int(pmod(xxhash64(member.fingerprint), n_slices)) AS slice",
    )
    replicated = sliced.selectExpr("*", "explode(sequence(0, n_slices - 1)) AS partner")
    tiles = replicated.groupBy(
        "table", "key", least("slice", "partner"), greatest("slice", "partner")
    ).agg(collect_list(struct("member.*", "slice", "partner")).alias("members"))

    def is_neighbour(candidate: Column) -> Column:
        differing_bits = candidate["fingerprint"].bitwiseXOR(col("fingerprint"))
        first_matching_table = coalesce(
            *[
                when(differing_bits.bitwiseAND(mask) == 0, table)
                for table, mask in enumerate(masks)
            ]
        )
        within_radius = bit_count(differing_bits).between(1, radius)
        return (
            (candidate["slice"] == col("partner"))
            & within_radius
            & (first_matching_table == col("table"))
        )

    members = tiles.select("table", "members", inline("members"))
    return members.select(
        "fingerprint", F.filter("members", is_neighbour).alias("near")
    )
