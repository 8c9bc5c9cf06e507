"""Exact Jaccard similarity join on word shingles, using partition-based filtering.

See Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (VLDB 2015).
Two similar sets differ in at most ``d`` shingles, where ``d`` can be derived from either set's size. Sets are
bucketed into bands by size, and each band hash-partitions the shingles into more than ``d`` segments. Probing an
inverted index with a set's subset for one segment finds all sets that are identical in that segment; also probing
the one-deletion neighbourhoods finds all that differ by one shingle. Each probe that misses a set proves one more
difference, so any ``d + 1`` probes find every match, and each set uses those with the shortest posting lists.

1. Sets with ``d + 1`` subsets that no other set has are pruned in a single aggregation. This removes most sets.
2. The remaining sets are deduplicated, indexed with their one-deletion neighbourhoods and assigned their probes.
3. Candidates are verified on their full sets. Sets that share posting lists form size-bounded blocks, and a candidate
   is a (set, block) pair, so a large near-duplicate cluster is spread over tasks and never materialized pairwise.
4. When only groups are needed, comparisons within a cluster's core are skipped. Core sets are so close to the
   centroid that the triangle inequality guarantees they all match, so their edges are counted in linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    inline_outer,
    isnull,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from starmill.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    to_list_array,
    mix64,
    get_offsets,
    compute_spanning_edges,
    to_struct_array,
    hash_words,
)
from starmill.llm.rows import (
    document_key,
    apply_in_batches,
    temp_column_name,
    text_or_empty,
)
from starmill.operators.components import connected_components
from starmill.operators.joins import splittable_join
from starmill.operators.staging import scratch_tables, stage

BLOCK_SHINGLES = 1 << 18
_MAX_SETS_PER_BLOCK = 1024
_BAND_GROWTH = Fraction(3, 2)
# Use more segments than the pigeonhole principle requires, so a set can skip empty and frequent subsets.
_SEGMENTS_PER_DIFFERENCE = Fraction(8, 7)

_SUMMARY_SCHEMA = "digest:long, check:long, n_shingles:long, n_bands:int"
_SET_KEY = ["digest", "check"]


class Placement(NamedTuple):
    """A set's assignment to a size band: its own (``home``), or the band below to match smaller sets."""

    band: int
    home: bool
    n_segments: int
    n_steps: int


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their sets of ``words``-word shingles have a Jaccard index of ``threshold`` or more.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words yields a single
    shingle. A null or blank text has no shingles and matches nothing, not even its exact duplicates.
    Shingles are compared by 64-bit hash, and the threshold is treated as an exact decimal.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an exact fraction, without floating-point rounding error."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


@lru_cache(maxsize=1 << 16)
def placements(size: int, similarity: Similarity) -> tuple[Placement, ...]:
    """Return the band assignments for a set of this size. A pair is matched in the smaller set's band."""
    if not size:
        return ()
    threshold = similarity.fraction
    band, lower_bound, upper_bound = 0, 0, 1
    while upper_bound < size:
        band = band + 1
        lower_bound = upper_bound
        upper_bound = int(upper_bound * max(_BAND_GROWTH, 1 / threshold)) + 1

    def count_segments(max_size: int) -> int:
        return int((max_size / threshold - max_size) * _SEGMENTS_PER_DIFFERENCE) + 2

    home = Placement(
        band, True, count_segments(upper_bound), int(size / threshold - size) + 1
    )
    if size * threshold > lower_bound:
        return (home,)
    max_differences = int((size + lower_bound) * (1 - threshold) / (1 + threshold))
    return home, Placement(
        band - 1, False, count_segments(lower_bound), max_differences + 1
    )


def find_similar_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each row's ``doc_id``, ``n_shingles``, ``n_links`` (the number of other rows it matches) and
    ``component_id`` (the lowest id in its component). ``kept`` flags each group's representative document, and
    ``document`` is the row key. Duplicate rows match each other and get the same result. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null. Each task compares about ``block_shingles``
    shingles on each side, or a single pair of longer texts.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        members, edges = _similarity_join(
            docs, similarity, block_shingles, scratch, spanning=True
        )
        degrees = edges.groupBy(col("one").alias("node")).agg(
            F.sum("n_links").alias("n_links")
        )
        components = degrees.join(
            connected_components(edges.select("one", "other")), "node", "left"
        )
        group_key = struct(
            coalesce("root", "node").alias("root"),
            when(col("node").isNull(), struct(*_SET_KEY)).alias("set"),
            when(col("n_shingles") == 0, col("document")).alias("alone"),
        )
        columns = [
            "document",
            "n_shingles",
            expr("n_links + copies - 1 AS n_links"),
            group_key.alias("group"),
        ]
        grouped = scratch(
            splittable_join(members, components, ["node"], "left").select(*columns)
        )
        representative = min_by(
            "document", struct(isnull("document.doc_id"), "document")
        ).alias("first")
        groups = grouped.groupBy("group").agg(
            representative, F.count("*").alias("size")
        )
        return stage(
            splittable_join(grouped, groups, ["group"]).selectExpr(
                "document.doc_id",
                "n_shingles",
                "first.doc_id AS component_id",
                "coalesce(n_links, IF(n_shingles > 0, size - 1, 0)) AS n_links",
                "document = first AS kept",
                "document",
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The first result has ``set_id``, a greater ``other_set_id`` and their ``jaccard``. The second has each row's
    ``doc_id`` and ``set_id``, the lowest id with the same set; rows without shingles have a null ``set_id``.
    The number of pairs is quadratic in cluster size, so prefer :func:`find_similar_groups` where possible.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        members, pairs = _similarity_join(
            docs, similarity, block_shingles, scratch, spanning=False
        )
        sets = (
            members.filter("n_shingles > 0")
            .groupBy(*_SET_KEY, "node")
            .agg(F.min("document.doc_id").alias("set_id"))
        )
        for side in ("one", "other"):
            pairs = splittable_join(
                pairs,
                sets.selectExpr(f"node AS {side}", f"set_id AS {side}_id"),
                [side],
            )
        id_exprs = [
            "least(one_id, other_id) AS set_id",
            "greatest(one_id, other_id) AS other_set_id",
        ]
        membership = splittable_join(
            members, sets.drop("node"), _SET_KEY, "left"
        ).select("document.doc_id", "set_id")
        return stage(pairs.selectExpr(*id_exprs, "jaccard")), stage(membership)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the lowest-id row of each group from :func:`find_similar_groups`. Identical rows are deduplicated too."""
    key = temp_column_name()
    duplicates = (
        find_similar_groups(docs, similarity)
        .filter("NOT kept")
        .select(col("document").alias(key))
    )
    return (
        docs.withColumn(key, document_key())
        .dropDuplicates([key])
        .join(duplicates, key, "left_anti")
        .drop(key)
    )


def _similarity_join(
    docs: DataFrame,
    similarity: Similarity,
    block_shingles: int,
    scratch: Callable[[DataFrame], DataFrame],
    spanning: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set summary, with ``node`` and ``copies`` for candidate sets, and the edges between nodes."""
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    members = scratch(
        texts.select("document", _summarize_shingles(texts, similarity, False)).select(
            "document", "set.*"
        )
    )
    candidate_docs = scratch(_filter_candidate_sets(members, texts, similarity))
    sets = texts.join(candidate_docs.hint("shuffle_hash"), "document").select(
        "copies", _summarize_shingles(texts, similarity, True)
    )
    sets = sets.select("copies", "set.*").dropDuplicates(_SET_KEY)
    sets = scratch(sets.withColumn("node", monotonically_increasing_id()))
    shared = scratch(_find_shared_entries(sets, similarity))
    node_leaders = scratch(_assign_leaders(shared, block_shingles))
    large_cluster_nodes = scratch(
        _crowded(node_leaders, block_shingles).filter(lit(spanning))
    )
    cores = scratch(
        _find_cluster_cores(sets.join(large_cluster_nodes, "node"), similarity.fraction)
    )
    blocks = scratch(_assign_blocks(node_leaders, cores, block_shingles))
    candidates = scratch(_generate_candidates(shared, blocks))
    tiles = _tiles(candidates, blocks, block_shingles).join(
        sets.select("node", "copies", "shingles"), "node"
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, similarity.fraction, spanning)

    schema = (
        "one long, other long, n_links long"
        if spanning
        else "one long, other long, jaccard double"
    )
    verified = tiles.groupBy("block", "turn").applyInArrow(verify_tile, schema)
    edges = scratch(verified.union(_build_core_edges(cores)) if spanning else verified)
    return (
        splittable_join(
            members, sets.select(*_SET_KEY, "node", "copies"), _SET_KEY, "left"
        ),
        edges,
    )


def _filter_candidate_sets(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return one ``document`` and the number of ``copies`` for each set with too few unique subsets to be pruned."""
    return_type = (
        "array<struct<digest:long, home:boolean, n_steps:int, keys:array<long>>>"
    )
    band_keys = apply_in_batches(
        texts.sparkSession,
        partial(_build_subset_keys, similarity=similarity),
        col("text"),
        return_type,
    )
    subsets = texts.select(inline_outer(band_keys)).selectExpr(
        "explode_outer(keys) AS key", "digest", "home", "n_steps"
    )
    key_stats = subsets.groupBy("key").agg(
        expr("min(digest) = max(digest) AS unique"),
        *[F.max(name).alias(name) for name in subsets.columns[1:]],
    )
    pruned_bands = (
        key_stats.filter("unique")
        .groupBy("digest", "home", "n_steps")
        .count()
        .filter("count >= n_steps")
    )
    pruned_counts = pruned_bands.groupBy("digest").agg(F.count("*").alias("n_bands"))
    by_set = members.filter("n_shingles > 0").groupBy(*_SET_KEY, "n_bands")
    distinct_sets = by_set.agg(
        F.min("document").alias("document"), F.count("*").alias("copies")
    )
    return distinct_sets.join(pruned_counts, ["digest", "n_bands"], "left_anti").select(
        "document", "copies"
    )


def _find_shared_entries(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the full and one-deletion (``cut``) index entries shared between sets, with both posting list lengths."""
    fields = "home:boolean, n_spare:int, entries:array<struct<segment:int, key:long, cut:boolean>>"
    build_entries = partial(_build_index_entries, similarity=similarity)
    band_entries = apply_in_batches(
        sets.sparkSession, build_entries, col("shingles"), f"array<struct<{fields}>>"
    )
    entries = sets.select("node", "n_shingles", inline_outer(band_entries))
    entries = entries.select(*entries.columns[:-1], inline_outer("entries"))
    key_stats = entries.groupBy("key").agg(
        expr("count_if(home AND NOT cut) AS n_whole"),
        expr("count_if(home AND cut) AS n_cut"),
        expr("min(node) FILTER (WHERE NOT cut) AS leader"),
        expr("count(1) > 1 AS shared"),
    )
    return splittable_join(
        entries,
        key_stats.filter("shared AND leader IS NOT NULL").drop("shared"),
        ["key"],
    )


def _plan_index_probes(shared: DataFrame) -> DataFrame:
    """Select the posting lists each set probes, skipping the ``n_spare`` most expensive probes in each band.

    Each segment has an exact probe and a one-deletion probe. The latter depends on the former, so it is skipped
    first. Probes with no matches produce no rows.
    """
    segments = shared.groupBy("node", "home", "n_spare", "segment").agg(
        expr("sum(IF(cut, 0, n_whole - int(home))) AS equal_cost"),
        expr("sum(IF(cut, n_whole, n_cut)) AS near_cost"),
        expr("collect_list(struct(key, cut)) FILTER (WHERE NOT cut) AS equal"),
        expr(
            "collect_list(struct(key, NOT cut AS cut)) FILTER (WHERE IF(cut, n_whole, n_cut) > 0) AS near"
        ),
    )
    unpivot_expr = "stack(2, 1, equal_cost, equal, 2, greatest(equal_cost, near_cost), near) AS (level, cost, lists)"
    probes = segments.selectExpr(
        "node", "home", "n_spare", "segment", unpivot_expr
    ).filter("cost > 0")
    cost_window = Window.partitionBy("node", "home").orderBy(
        desc("cost"), "segment", desc("level")
    )
    selected = probes.withColumn("rank", row_number().over(cost_window)).filter(
        "rank > n_spare"
    )
    return selected.select("node", inline("lists"))


def _assign_leaders(shared: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set its ``weight`` in a block and the most frequent ``leader`` among its posting lists."""
    weight = greatest(
        F.max("n_shingles"), lit(block_shingles // _MAX_SETS_PER_BLOCK)
    ).alias("weight")
    return shared.groupBy("node").agg(
        mode("leader", deterministic=True).alias("leader"), weight
    )


def _crowded(node_leaders: DataFrame, block_shingles: int) -> DataFrame:
    """Return the sets whose cluster (all sets with the same leader) exceeds one block, with its size ``n_sets``."""
    clusters = node_leaders.groupBy("leader").agg(
        F.count("*").alias("n_sets"), F.sum("weight").alias("total")
    )
    large_clusters = clusters.filter(
        (col("n_sets") > 2) & (col("total") > block_shingles)
    )
    return splittable_join(node_leaders, large_clusters, ["leader"]).select(
        "node", "leader", "n_sets"
    )


def _find_cluster_cores(crowded: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets within half the maximum Jaccard distance of their cluster's centroid.

    Any two sets in the same core are guaranteed to match. The centroid contains the shingles found in a majority
    of the cluster's sets, so it is less than twice the mean set size.
    """
    exploded = crowded.select("leader", "n_sets", explode("shingles").alias("shingle"))
    majority_shingles = (
        exploded.groupBy(*exploded.columns).count().filter("2 * count > n_sets")
    )
    centroids = majority_shingles.groupBy("leader").agg(
        collect_list("shingle").alias("centre")
    )
    # With c shingles in common, c / (size_sum - c) >= n / d is equivalent to c * (d + n) >= size_sum * n.
    numerator, denominator = ((1 + threshold) / 2).as_integer_ratio()
    overlap = expr("bigint(size(array_intersect(shingles, centre)))")
    size_sum = expr("n_shingles + size(centre)")
    is_core = overlap * (denominator + numerator) >= size_sum * numerator
    return (
        splittable_join(crowded, centroids, ["leader"])
        .filter(is_core)
        .select("node", "leader", "copies")
    )


def _build_core_edges(cores: DataFrame) -> DataFrame:
    """Connect each set to the lowest node in its core. ``n_links`` counts the rows of the core's other sets."""
    totals = cores.groupBy("leader").agg(
        F.min("node").alias("other"), F.sum("copies").alias("total")
    )
    return splittable_join(cores, totals, ["leader"]).selectExpr(
        "node AS one", "other", "total - copies AS n_links"
    )


def _assign_blocks(
    node_leaders: DataFrame, cores: DataFrame, block_shingles: int
) -> DataFrame:
    """Return each set's ``block`` and ``weight``.

    Each cluster is split into a core and a non-core subcluster (``party``), each salted into as many blocks as needed.
    """
    flagged = node_leaders.join(
        cores.selectExpr("node", "true AS core"), "node", "left"
    )
    subclusters = flagged.selectExpr(
        "node", "weight", "struct(leader, core IS NOT NULL AS core) AS party"
    )
    salted = _assign_salt_buckets(
        subclusters, _count_salt_buckets(subclusters, "party", block_shingles), "party"
    )
    return salted.select("node", "weight", struct("party", "share").alias("block"))


def _generate_candidates(shared: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each set with every ``block`` that has a member in a posting list it probes, excluding its own core.

    Probes are joined to subclusters before blocks, so a set's entire core is excluded by filtering a single row.
    """
    postings = (
        shared.filter("home")
        .join(blocks, "node")
        .select("key", "cut", "block.party", "block")
        .distinct()
    )
    probes = _plan_index_probes(shared.repartition("node")).join(blocks, "node")
    probes = probes.selectExpr("node", "weight", "key", "cut", "block.party AS own")
    matches = splittable_join(probes, postings.drop("block").distinct(), ["key", "cut"])
    candidates = splittable_join(
        matches.filter("NOT (own.core AND party = own)"),
        postings,
        ["key", "cut", "party"],
    )
    return candidates.select("node", "block", "weight").distinct()


def _tiles(candidates: DataFrame, blocks: DataFrame, block_shingles: int) -> DataFrame:
    """Salt each block's candidates into buckets of bounded weight, and replicate its members to every bucket."""
    bucket_counts = _count_salt_buckets(candidates, "block", block_shingles)
    probe_side = _assign_salt_buckets(candidates, bucket_counts, "block").selectExpr(
        "node", "block", "share AS turn", "true AS visits"
    )
    build_side = splittable_join(blocks, bucket_counts, ["block"])
    return probe_side.union(
        build_side.selectExpr(
            "node", "block", "explode(sequence(0, n_shares - 1))", "false"
        )
    )


def _count_salt_buckets(rows: DataFrame, key: str, target_weight: int) -> DataFrame:
    return rows.groupBy(key).agg(
        ceil(F.sum("weight") / target_weight).alias("n_shares")
    )


def _assign_salt_buckets(
    rows: DataFrame, bucket_counts: DataFrame, key: str
) -> DataFrame:
    return splittable_join(rows, bucket_counts, [key]).withColumn(
        "share", pmod(xxhash64("node"), "n_shares")
    )


def _summarize_shingles(
    texts: DataFrame, similarity: Similarity, with_shingles: bool
) -> Column:
    """Build a ``set`` struct column with both halves of a 128-bit digest, the set's size and its number of bands."""

    def summarize(batch: pa.Array) -> pa.Array:
        sets = list(_shingle_sets(batch, similarity.words))
        sizes = [len(shingles) for shingles in sets]
        digest, check = np.array([_digest(shingles) for shingles in sets]).T
        n_bands = np.array(
            [len(placements(size, similarity)) for size in sizes], np.int32
        )
        extra_fields = (
            {"shingles": to_list_array(counts_to_offsets(sizes), np.concatenate(sets))}
            if with_shingles
            else {}
        )
        return to_struct_array(
            digest=digest,
            check=check,
            n_shingles=np.array(sizes, np.int64),
            n_bands=n_bands,
            **extra_fields,
        )

    return_type = (
        f"struct<{_SUMMARY_SCHEMA}, shingles:array<long>>"
        if with_shingles
        else f"struct<{_SUMMARY_SCHEMA}>"
    )
    return apply_in_batches(
        texts.sparkSession, summarize, col("text"), return_type
    ).alias("set")


def _shingle_sets(texts: pa.Array, ngram_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = hash_words(texts)
    ngram_hashes = [words.hashes]
    for shift in range(1, ngram_size):
        ngram_hashes.append(ngram_hashes[-1][:-1] * GOLDEN_GAMMA + words.hashes[shift:])
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        shift = min(max(end - start, 1), ngram_size) - 1
        shingles = np.sort(ngram_hashes[shift][start : end - shift].view(np.int64))
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def _digest(shingles: np.ndarray) -> np.ndarray:
    return np.frombuffer(xxhash.xxh3_128_digest(shingles), np.int64)


@lru_cache(maxsize=256)
def _build_segments(band: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Split the hash space into equal ranges, and return each range's lower bound and empty-subset key."""
    segment_ids = np.arange(count, dtype=np.uint64)
    lower_bounds = segment_ids * np.uint64((1 << 64) // count) + np.uint64(1 << 63)
    return lower_bounds.view(np.int64), mix64(segment_ids + np.uint64(band << 40)).view(
        np.int64
    )


def _hash_segments(
    shingles: np.ndarray, hashes: np.ndarray, place: Placement
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and size of each segment's subset. Keys are additive, so deleting a shingle subtracts its hash."""
    lower_bounds, empty_keys = _build_segments(place.band, place.n_segments)
    offsets = np.concatenate([np.searchsorted(shingles, lower_bounds), [len(shingles)]])
    prefix_sums = counts_to_offsets(hashes)[offsets]
    return empty_keys + prefix_sums[1:] - prefix_sums[:-1], offsets[1:] - offsets[:-1]


def _build_subset_keys(texts: pa.Array, similarity: Similarity) -> pa.Array:
    band_counts, digests, all_placements, keys = [], [], [], []
    for shingles in _shingle_sets(texts, similarity.words):
        set_placements, hashes = placements(len(shingles), similarity), mix64(
            shingles
        ).view(np.int64)
        band_counts.append(len(set_placements))
        digests.append(_digest(shingles)[0])
        all_placements += set_placements
        keys += [
            _hash_segments(shingles, hashes, placement)[0]
            for placement in set_placements
        ]
    subsets = to_struct_array(
        digest=np.repeat(digests, band_counts),
        home=np.array([placement.home for placement in all_placements], bool),
        n_steps=np.array([placement.n_steps for placement in all_placements], np.int32),
        keys=pa.array(keys, pa.list_(pa.int64())),
    )
    return to_list_array(counts_to_offsets(band_counts), subsets)


def _build_index_entries(sets: pa.Array, similarity: Similarity) -> pa.Array:
    band_counts, all_placements, segments, keys, deletion_flags = [], [], [], [], []
    for shingles in (value.values.to_numpy() for value in sets):
        set_placements = placements(len(shingles), similarity)
        hashes = mix64(shingles).view(np.int64)
        band_counts.append(len(set_placements))
        all_placements += set_placements
        for placement in set_placements:
            full_keys, sizes = _hash_segments(shingles, hashes, placement)
            segment_ids = np.arange(len(full_keys), dtype=np.int32)
            segments.append(
                np.concatenate([segment_ids, np.repeat(segment_ids, sizes)])
            )
            keys.append(
                np.concatenate([full_keys, np.repeat(full_keys, sizes) - hashes])
            )
            deletion_flags.append(
                np.repeat([False, True], [len(full_keys), len(hashes)])
            )
    entries = to_struct_array(
        segment=np.concatenate(segments),
        key=np.concatenate(keys),
        cut=np.concatenate(deletion_flags),
    )
    band_entries = to_struct_array(
        home=np.array([placement.home for placement in all_placements], bool),
        n_spare=np.array(
            [
                2 * placement.n_segments - placement.n_steps
                for placement in all_placements
            ],
            np.int32,
        ),
        entries=to_list_array(
            counts_to_offsets([len(band_keys) for band_keys in keys]), entries
        ),
    )
    return to_list_array(counts_to_offsets(band_counts), band_entries)


def _verify_candidates(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Return the edges from a tile's probe-side sets to smaller build-side sets, so each edge is emitted only once.

    If ``spanning``, return only enough edges to preserve connectivity, plus a self-loop per set with its ``n_links``.
    """
    tile = tile.sort_by("visits")
    nodes = tile["node"].to_numpy()
    sets = tile["shingles"].combine_chunks()
    offsets = get_offsets(sets)
    n_build = int(np.sum(~tile["visits"].to_numpy()))
    sizes = np.diff(offsets)
    vocabulary, shingle_ids = np.unique(sets.values.to_numpy(), return_inverse=True)
    probe_mask = np.zeros(len(vocabulary), np.int32)
    build_shingle_ids = shingle_ids[: offsets[n_build]]
    overlap = np.zeros((len(nodes) - n_build, n_build), np.int64)
    for row, (start, end) in enumerate(zip(offsets[n_build:], offsets[n_build + 1 :])):
        probe_mask[shingle_ids[start:end]] = 1
        overlap[row] = np.add.reduceat(
            probe_mask[build_shingle_ids], offsets[:n_build], dtype=np.int32
        )
        probe_mask[shingle_ids[start:end]] = 0
    union = sizes[n_build:, None] + sizes[:n_build] - overlap
    rank = np.unique(np.stack([sizes, nodes], axis=1), axis=0, return_inverse=True)[1]
    is_match = (overlap * threshold.denominator >= union * threshold.numerator) & (
        rank[n_build:, None] > rank[:n_build]
    )
    probe_idx, build_idx = np.nonzero(is_match)
    endpoints = nodes[n_build + probe_idx], nodes[build_idx]
    if not spanning:
        return pa.table(
            [*endpoints, overlap[is_match] / union[is_match]],
            ["one", "other", "jaccard"],
        )
    copies, (src, dst) = tile["copies"].to_numpy(), compute_spanning_edges(*endpoints)
    n_links = np.concatenate([copies[n_build:] @ is_match, is_match @ copies[:n_build]])
    edges = np.hstack(
        [
            [src, dst, np.zeros_like(src)],
            np.stack([nodes, nodes, n_links])[:, n_links > 0],
        ]
    )
    return pa.table(list(edges), ["one", "other", "n_links"])
