"""Near-duplicate vector detection using multi-pass, random-projection locality-sensitive hashing (LSH).

Each pass hashes every distinct vector to the signs of 63 random projections, sorts the vectors globally by that
hash, and compares each with a bounded window of its successors. Verified pairs (edges) are unioned over all passes.
The number of passes is chosen so that a pair at the threshold is likely to share a hash prefix in at least one.

Vectors on the same topic can share a prefix without being near-duplicates, pushing true matches out of the window.
Prefix buckets that exceed the window size are therefore searched separately, either by a tiled all-pairs comparison
or, if it needs less replication, by further passes with hyperplanes through the bucket's centroid.

A window also cannot hold all neighbours of a vector in a dense cluster of near-duplicates. When a vector has many
edges in one window, its pairs are not materialized. Its edges within the cluster are counted exactly instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    log1p,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starmill.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    get_offsets,
    compute_spanning_edges,
)
from starmill.llm.rows import apply_in_batches
from starmill.operators.components import connected_components
from starmill.operators.frames import union_all
from starmill.operators.joins import splittable_join
from starmill.operators.ordering import add_row_numbers
from starmill.operators.staging import (
    materialize_with_metrics,
    scratch_tables,
    repartition_for_parallelism,
    stage,
)

_KEY_BITS = 63
_WINDOWS_PER_BLOCK = 4
_DENSE_MIN_DEGREE = 8
_MIN_ROWS_PER_JOB = 2**18
_EDGE_SCHEMA = "one long, other long, crowded boolean"
_TILE_KEY = ["cell", "lower", "upper"]

_Materializer = Callable[[DataFrame], DataFrame]


class _SearchConfig(NamedTuple):
    """LSH search settings. ``centred`` is true if hyperplanes pass through the centroids of oversized buckets."""

    threshold: float
    recall: float
    window: int
    tile_size: int
    seed: int
    rows_per_job: int
    centred: bool = False


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    window: int = 256,
    recall: float = 0.99,
    seed: int = 0,
    passes_per_job: int = 2,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each input row of ``vec_id`` and ``embedding``.

    Two vectors are linked if a pass finds their double-precision cosine similarity to be at least ``threshold``.
    ``recall`` is the target probability of finding a pair exactly at the threshold, even within a dense topic;
    identical vectors are always linked. A component's id is its minimum ``vec_id``, and the row with that id is kept.
    Each job shuffles the vectors for ``passes_per_job`` passes and retains only the edges and the ids in oversized
    prefix buckets. For large tables, those buckets are then searched in jobs of about the same size.

    Vectors that are null, empty, zero or contain a null or non-finite value are never linked, nor are vectors of
    different dimensions. Duplicate rows count as copies of each other and get the same result. Null ids are ignored
    when taking the minimum, so a row with a null id is kept only if all ids in its component are null.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1 or window < 1:
        raise ValueError(
            "the threshold and recall must lie between 0 and 1, and the window must hold a vector"
        )
    if passes_per_job < 1:
        raise ValueError("a job must run at least one pass")
    embedding = col("embedding")
    hashes = expr(
        "struct(xxhash64(embedding) AS high, hash(embedding) AS low, size(embedding) AS size)"
    )
    digest = when(_is_valid_embedding(embedding), hashes).alias("digest")
    rows = vectors.select(col("vec_id").cast("long"), embedding, digest)
    deduplicated = (
        rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            first(embedding).alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    with scratch_tables(vectors.sparkSession) as scratch:
        nodes = scratch(deduplicated.withColumn("node", monotonically_increasing_id()))
        n_nodes = nodes.count()
        prefix_bits = (
            math.ceil(math.log2(n_nodes / window)) if n_nodes > window + 1 else 0
        )
        n_passes = estimate_num_passes(
            window * 2**prefix_bits, threshold, window, recall
        )
        rows_per_job = max(passes_per_job * n_nodes, _MIN_ROWS_PER_JOB)
        search = _SearchConfig(
            threshold, recall, window, _WINDOWS_PER_BLOCK * window, seed, rows_per_job
        )
        plan_exprs = [
            "digest.size AS cell",
            f"{prefix_bits} AS bits",
            f"{n_passes} AS passes",
        ]
        members = nodes.selectExpr("node", "digest.high", "embedding", *plan_exprs)
        edges = _run_lsh_passes(
            nodes, members, range(n_passes), passes_per_job, search, scratch
        )
        annotated_nodes = scratch(_annotate_nodes(nodes, edges))
        dense_nodes = scratch(
            nodes.select("node", "embedding").join(
                annotated_nodes.filter("crowded"), "node"
            )
        )
        edge_counts = [
            annotated_nodes.selectExpr("node", "copies - 1 AS n_links"),
            _get_sparse_edges(edges, annotated_nodes),
            _count_dense_edges(dense_nodes, threshold, search.tile_size, scratch),
        ]
        degrees = (
            union_all(edge_counts)
            .groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
        )
        component_ids = annotated_nodes.groupBy("root").agg(
            F.min("first_id").alias("lowest")
        )
        results = splittable_join(
            annotated_nodes.join(degrees, "node"), component_ids, ["root"]
        )
        joined = splittable_join(rows.drop("embedding"), results, ["digest"], "left")
        columns = [
            "vec_id",
            "coalesce(n_links, 0L) AS n_links",
            "coalesce(lowest, vec_id) AS component_id",
        ]
        return stage(
            joined.selectExpr(*columns).selectExpr(
                "*", "vec_id <=> component_id AS kept"
            )
        )


def estimate_num_passes(
    n_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Estimate the number of passes needed to find a pair at ``threshold`` with probability ``recall``.

    Assumes a pair is compared if it shares a hash prefix long enough to narrow all vectors down to one window.
    """
    if n_vectors <= window + 1 or threshold == 1:
        return 1
    collision_prob = (1 - math.acos(threshold) / math.pi) ** math.log2(
        n_vectors / window
    )
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def _is_valid_embedding(embedding: Column) -> Column:
    all_finite = forall(
        embedding,
        lambda value: coalesce(F.abs(value.cast("double")) < math.inf, lit(False)),
    )
    return all_finite & exists(embedding, lambda value: value != 0)


def _run_lsh_passes(
    nodes: DataFrame,
    members: DataFrame,
    passes: range,
    passes_per_job: int,
    search: _SearchConfig,
    keep: _Materializer,
) -> DataFrame:
    """Find edges between members of a ``cell`` that share a window or a ``bits``-bit hash prefix in any pass."""
    with scratch_tables(nodes.sparkSession) as scratch:
        edge_dfs, oversized_dfs = [], []
        for start in passes[::passes_per_job]:
            with scratch_tables(nodes.sparkSession) as job_scratch:
                keyed = job_scratch(
                    _sort_keys(members, passes[start : start + passes_per_job], search)
                )
                edge_dfs.append(
                    scratch(
                        _find_window_edges(
                            nodes, keyed, search.threshold, search.window, job_scratch
                        )
                    )
                )
                oversized_dfs.append(
                    scratch(_find_oversized_prefixes(keyed, search.window))
                )
        for prefixes in _split_into_batches(
            union_all(oversized_dfs), ["cell"], search.rows_per_job
        ):
            edge_dfs.append(_find_prefix_edges(nodes, prefixes, search, scratch))
        return keep(union_all(edge_dfs).distinct())


def _split_into_batches(
    rows: DataFrame, key: list[str], rows_per_job: int
) -> list[DataFrame]:
    """Hash-partition rows by ``key`` into batches of about ``rows_per_job`` rows."""
    n_batches = math.ceil(rows.count() / rows_per_job)
    return [
        rows.filter(pmod(xxhash64(*key), lit(n_batches)) == batch_id)
        for batch_id in range(n_batches)
    ]


def _sort_keys(members: DataFrame, passes: range, search: _SearchConfig) -> DataFrame:
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        keys = np.empty((len(embeddings), len(passes)), np.int64)
        for indices, unit_vectors in _normalize_vectors(embeddings):
            for column, pass_id in enumerate(passes):
                planes = np.random.default_rng([search.seed, pass_id]).standard_normal(
                    (unit_vectors.shape[1], _KEY_BITS)
                )
                keys[indices, column] = (unit_vectors @ planes > 0) @ (
                    1 << np.arange(_KEY_BITS)
                )
        return to_list_array(np.arange(len(embeddings) + 1) * len(passes), keys.ravel())

    keys = apply_in_batches(
        members.sparkSession, hash_embeddings, col("embedding"), "array<long>"
    )
    keyed = members.select("*", posexplode_outer(keys).alias("step", "key"))
    active = keyed.withColumn("pass", col("step") + passes[0]).filter("pass < passes")
    return active.selectExpr(
        "node",
        "cell",
        "pass",
        "key",
        "bits",
        f"xxhash64(high, step, {passes[0]}) AS tie_break",
    )


def _find_window_edges(
    nodes: DataFrame,
    keyed: DataFrame,
    threshold: float,
    window: int,
    scratch: _Materializer,
) -> DataFrame:
    """Find edges within a sliding window over the sorted hash keys.

    Only the keys are sorted. Embeddings are then joined to their blocks, which overlap by one window.
    """

    def compare_block(block: pa.Table) -> pa.Table:
        return _compare_in_windows(block.sort_by("place"), threshold, window)

    ordered = add_row_numbers(
        keyed, ["pass", "cell", "key", "tie_break"], "place", start=0, keep=scratch
    )
    block_size = _WINDOWS_PER_BLOCK * window
    block_expr = f"explode(sequence(greatest(place - {window}, 0) DIV {block_size}, place DIV {block_size})) AS block"
    block_rows = ordered.selectExpr("node", "place", block_expr).join(
        nodes.select("node", "embedding"), "node"
    )
    return (
        block_rows.groupBy("block").applyInArrow(compare_block, _EDGE_SCHEMA).distinct()
    )


def _compare_in_windows(block: pa.Table, threshold: float, window: int) -> pa.Table:
    nodes, pairs = block["node"].to_numpy(), []
    for indices, unit_vectors in _normalize_vectors(
        block["embedding"].combine_chunks()
    ):
        for start in range(0, len(indices), window):
            similarities = (
                unit_vectors[start : start + window]
                @ unit_vectors[start : start + 2 * window].T
            )
            left, right = np.nonzero(similarities >= threshold)
            in_window = (left < right) & (right <= left + window)
            pairs.append(indices[start + np.stack([left, right])[:, in_window]])
    return _to_edge_table(
        nodes, np.concatenate(pairs, axis=1), min(_DENSE_MIN_DEGREE, window)
    )


def _to_edge_table(
    nodes: np.ndarray, pairs: np.ndarray, dense_min_degree: int
) -> pa.Table:
    """Convert verified index pairs to edges, keeping only spanning edges between dense (``crowded``) nodes."""
    pairs = pairs[:, nodes[pairs[0]] != nodes[pairs[1]]]
    is_dense = (np.bincount(pairs.ravel(), minlength=len(nodes)) >= dense_min_degree)[
        pairs
    ].all(axis=0)
    sparse = np.sort(nodes[pairs[:, ~is_dense]], axis=0)
    spanning = np.stack(compute_spanning_edges(*nodes[pairs[:, is_dense]]))
    dense_flags = np.repeat([False, True], [sparse.shape[1], spanning.shape[1]])
    return pa.table(
        [*np.concatenate([sparse, spanning], axis=1), dense_flags],
        ["one", "other", "crowded"],
    )


def _find_oversized_prefixes(keyed: DataFrame, window: int) -> DataFrame:
    """Return each ``node`` in a prefix bucket too large for one window, with the bucket id as ``cell``."""
    prefixed = keyed.selectExpr(
        "node", f"xxhash64(cell, pass, shiftright(key, {_KEY_BITS} - bits)) AS cell"
    )
    oversized = prefixed.groupBy("cell").count().filter(col("count") > window + 1)
    return splittable_join(prefixed, oversized.select("cell"), ["cell"])


def _find_prefix_edges(
    nodes: DataFrame, prefixes: DataFrame, search: _SearchConfig, keep: _Materializer
) -> DataFrame:
    """Find edges within oversized prefix buckets.

    Buckets that are still oversized after centring fall back to tiled comparison, regardless of size.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_in_tile(tile, search.threshold)

    with scratch_tables(nodes.sparkSession) as scratch:
        vectors = prefixes.join(
            nodes.select("node", "digest.high", "embedding"), "node"
        )
        centroids = scratch(_compute_centroids(vectors))
        members = scratch(_add_centroid_distances(vectors, centroids, search.threshold))
        plans, (n_centred, n_passes) = materialize_with_metrics(
            _plan_prefixes(members, search),
            "sum(IF(centred, n_members, 0))",
            "max(IF(centred, passes, 0))",
            keep=scratch,
        )
        planned = splittable_join(members, plans, ["cell"])
        core_members = planned.filter("core AND node <> first_of_core")
        edge_dfs = [
            core_members.selectExpr(
                "node AS one", "first_of_core AS other", "true AS crowded"
            )
        ]
        for tiles in _split_into_batches(
            _tiles(planned.filter("NOT centred")), _TILE_KEY, search.rows_per_job
        ):
            edge_dfs.append(
                scratch(
                    repartition_for_parallelism(tiles, *_TILE_KEY)
                    .groupBy(*_TILE_KEY)
                    .applyInArrow(compare_tile, _EDGE_SCHEMA)
                    .distinct()
                )
            )
        if n_centred:
            centred = scratch(_center_vectors(planned.filter("centred"), centroids))
            centred_search = search._replace(window=search.tile_size, centred=True)
            passes_per_job = max(search.rows_per_job // n_centred, 1)
            edge_dfs.append(
                _run_lsh_passes(
                    nodes,
                    centred,
                    range(n_passes),
                    passes_per_job,
                    centred_search,
                    scratch,
                )
            )
        return keep(union_all(edge_dfs).distinct())


def _plan_prefixes(members: DataFrame, search: _SearchConfig) -> DataFrame:
    """Compute each bucket's slice counts, the ``bits`` and ``passes`` centred LSH needs, and whether to use it.

    The angle between two vectors is wider from a nearby centroid than from the origin, so hyperplanes separate them
    more often. It is estimated at a squared distance from the centroid one standard deviation below the mean.
    """
    bucket_stats = members.groupBy("cell").agg(
        *_slice_counts(search.tile_size),
        count("*").alias("n_members"),
        expr("min(node) FILTER (WHERE core) AS first_of_core"),
        expr(
            "greatest(avg(squared_radius) - stddev_pop(squared_radius), 1e-12) AS squared_radius"
        ),
    )
    prefix_bits = greatest(
        ceil(log2(col("n_members") / search.tile_size)), lit(0)
    ).cast("int")
    angle = acos(
        greatest(1 - (1 - search.threshold) / col("squared_radius"), lit(-1.0))
    )
    collision_prob = least(
        greatest(F.pow(1 - angle / math.pi, prefix_bits), lit(1e-12)),
        lit(search.recall),
    )
    plans = bucket_stats.withColumns(
        {
            "bits": prefix_bits,
            "passes": ceil(math.log1p(-search.recall) / log1p(-collision_prob)),
        }
    )
    return plans.withColumn(
        "centred", lit(not search.centred) & (col("passes") < col("rim_slices"))
    )


def _center_vectors(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Subtract the cell centroid from each unit vector.

    Each cell also flips the sign of a pseudorandom subset of axes, so it effectively gets its own hyperplanes.
    """
    with_centroids = splittable_join(
        members.withColumn("unit", _unit_vector_column(members)), centres, ["cell"]
    )
    centred_expr = "transform(unit, (value, axis) -> float(value - centre[axis]) * IF(xxhash64(cell, axis) < 0, -1, 1))"
    return with_centroids.selectExpr(
        "node", "high", "cell", "bits", "passes", f"{centred_expr} AS embedding"
    )


def _compare_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    ((_, unit_vectors),) = _normalize_vectors(tile["embedding"].combine_chunks())
    slices = tile["slice"].to_numpy()
    lower, upper = (
        np.flatnonzero(slices == tile[side][0].as_py()) for side in ("lower", "upper")
    )
    rows, columns = np.nonzero(unit_vectors[lower] @ unit_vectors[upper].T >= threshold)
    left, right = lower[rows], upper[columns]
    is_unique = (slices[left] != slices[right]) | (left < right)
    return _to_edge_table(
        tile["node"].to_numpy(),
        np.stack([left[is_unique], right[is_unique]]),
        _DENSE_MIN_DEGREE,
    )


def _annotate_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop embeddings and add each node's component ``root`` and whether any pass marked it dense (``crowded``)."""
    dense_nodes = (
        edges.filter("crowded")
        .selectExpr("explode(array(one, other)) AS node", "crowded")
        .distinct()
    )
    roots = connected_components(edges.select("one", "other"))
    joined = (
        nodes.drop("embedding")
        .join(roots, "node", "left")
        .join(dense_nodes, "node", "left")
    )
    return joined.withColumn("root", coalesce("root", "node")).fillna(
        {"crowded": False}
    )


def _get_sparse_edges(edges: DataFrame, annotated_nodes: DataFrame) -> DataFrame:
    pairs = edges.filter("NOT crowded").select("one", "other").distinct()
    for side in ("one", "other"):
        node_attrs = annotated_nodes.selectExpr(
            f"node AS {side}", f"copies AS {side}_copies", f"crowded AS {side}_crowded"
        )
        pairs = splittable_join(pairs, node_attrs, [side])
    unpivot_expr = "stack(2, one, other_copies, other, one_copies) AS (node, n_links)"
    return pairs.filter("NOT (one_crowded AND other_crowded)").selectExpr(unpivot_expr)


def _count_dense_edges(
    crowded: DataFrame, threshold: float, tile_size: int, scratch: _Materializer
) -> DataFrame:
    """Compute exact edge counts among the dense nodes of each component.

    Core vectors, those within half the threshold angle of the centroid, are all linked to each other and can be
    counted without comparison. The remaining (rim) vectors are compared with all others in tiles of bounded size.
    """

    def count_edges(tile: pa.Table) -> pa.Table:
        return _count_edges_in_tile(tile, threshold)

    vectors = crowded.selectExpr(
        "root AS cell", "node", "digest.high", "copies", "embedding"
    )
    members = scratch(
        _add_centroid_distances(vectors, _compute_centroids(vectors), threshold)
    )
    core_copies = expr("sum(copies) FILTER (WHERE core) AS core_copies")
    members = splittable_join(
        members,
        members.groupBy("cell").agg(core_copies, *_slice_counts(tile_size)),
        ["cell"],
    )
    edge_counts = (
        _tiles(members, "copies")
        .groupBy(*_TILE_KEY)
        .applyInArrow(count_edges, "node long, n_links long")
    )
    return edge_counts.union(
        members.filter("core").selectExpr("node", "core_copies - copies")
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute the centroid (``centre``) of each ``cell`` as the mean of its unit vectors."""
    values = members.select("cell", posexplode_outer(_unit_vector_column(members)))
    means = values.groupBy("cell", "pos").agg(avg("col").alias("mean"))
    return means.groupBy("cell").agg(
        sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre")
    )


def _add_centroid_distances(
    members: DataFrame, centres: DataFrame, threshold: float
) -> DataFrame:
    """Add each member's squared distance to its cell centroid (``squared_radius``) and a ``core`` membership flag."""

    def cosine_similarity(embeddings: pa.Array, centroids: pa.Array) -> pa.Array:
        similarities = np.zeros(len(embeddings))
        for (indices, unit_vectors), (_, unit_centroids) in zip(
            _normalize_vectors(embeddings), _normalize_vectors(centroids)
        ):
            similarities[indices] = np.einsum("ij,ij->i", unit_vectors, unit_centroids)
        return pa.array(np.nan_to_num(similarities))

    centroids_with_norm = centres.selectExpr(
        "*",
        "sqrt(aggregate(centre, 0D, (total, value) -> total + value * value)) AS norm",
    )
    with_centroids = splittable_join(members, centroids_with_norm, ["cell"])
    return with_centroids.withColumn(
        "cosine", arrow_udf(cosine_similarity, "double")("embedding", "centre")
    ).select(
        *members.columns,
        (col("cosine") > math.sqrt((1 + threshold) / 2) + 1e-9).alias("core"),
        expr("1 + norm * (norm - 2 * cosine) AS squared_radius"),
    )


def _slice_counts(tile_size: int) -> list[Column]:
    return [
        expr(f"ceil(count_if(core) / {tile_size}) AS core_slices"),
        expr(f"ceil(count_if(NOT core) / {tile_size}) AS rim_slices"),
    ]


def _tiles(members: DataFrame, *more: str) -> DataFrame:
    """Replicate each member once per slice of its cell that its own ``slice`` is compared with.

    Core slices are compared only with non-core (rim) slices.
    """
    sliced = members.filter("rim_slices > 0").selectExpr(
        "cell",
        "node",
        "embedding",
        *more,
        "IF(core, rim_slices + pmod(high, core_slices), pmod(high, rim_slices)) AS slice",
        "explode(sequence(0, rim_slices + IF(core, 0, core_slices) - 1)) AS partner",
    )
    return sliced.selectExpr(
        "*", "least(slice, partner) AS lower", "greatest(slice, partner) AS upper"
    )


def _count_edges_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    ((_, unit_vectors),) = _normalize_vectors(tile["embedding"].combine_chunks())
    is_candidate = tile["partner"].to_numpy()[:, None] == tile["slice"].to_numpy()
    adjacency = np.triu(is_candidate & (unit_vectors @ unit_vectors.T >= threshold), 1)
    return pa.table(
        {
            "node": tile["node"],
            "n_links": (adjacency | adjacency.T) @ tile["copies"].to_numpy(),
        }
    )


def _unit_vector_column(rows: DataFrame) -> Column:
    def normalize(embeddings: pa.Array) -> pa.Array:
        offsets = counts_to_offsets(np.diff(get_offsets(embeddings)))
        values = np.empty(offsets[-1])
        for indices, unit_vectors in _normalize_vectors(embeddings):
            values[offsets[indices, None] + np.arange(unit_vectors.shape[1])] = (
                unit_vectors
            )
        return to_list_array(offsets, values)

    return apply_in_batches(
        rows.sparkSession, normalize, col("embedding"), "array<double>"
    )


def _normalize_vectors(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalized float64 vectors."""
    offsets = get_offsets(embeddings)
    values = embeddings.values.to_numpy(zero_copy_only=False)
    for dim in np.unique(np.diff(offsets)):
        indices = np.flatnonzero(np.diff(offsets) == dim)
        matrix = values[offsets[indices, None] + np.arange(dim)].astype(np.float64)
        # Scaling by the largest component first keeps the squares from overflowing.
        with np.errstate(invalid="ignore"):
            matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
