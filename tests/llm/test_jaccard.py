"""Test the shingle-based Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import jaccard
from starmill.llm.jaccard import (
    Similarity,
    placements,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    generate_words,
    reference_connected_components,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + bool(words))
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold: Fraction
) -> dict[tuple[int, int], float]:
    scores = {
        (i, j): Fraction(
            len(shingle_sets[i] & shingle_sets[j]),
            len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in combinations(range(len(shingle_sets)), 2)
        if not shingle_sets[i].isdisjoint(shingle_sets[j])
    }
    return {pair: float(score) for pair, score in scores.items() if score >= threshold}


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return near-threshold variants of many lengths, an overlapping chain, a dense cluster and small-vocabulary texts."""
    rng, word_lists = random.Random(7), []
    for length in [*range(1, 60), 90, 140, 210, 330, 500, 3000]:
        words = generate_words(length, length)
        word_lists += [
            apply_random_edits(words, rng.randint(0, 1 + length // 25), rng)
            for _ in range(3)
        ]
        word_lists += [
            words,
            words[: round(length * 0.86)],
            words[: round(length * 0.8) + 1],
        ]
    chain = generate_words("chain", 300)
    template = generate_words("crowd", 80)
    word_lists += [chain[start : start + 100] for start in range(0, 200, 7)]
    word_lists += [
        apply_random_edits(template, rng.randint(0, 3), rng) for _ in range(200)
    ]
    word_lists += [rng.choices("ab", k=rng.randint(4, 40)) for _ in range(60)]
    rng.shuffle(word_lists)
    return [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS * 2,
        "Same\tWords É",
        "same words\nÉ",
        "same words é",
    ]


@given(
    st.integers(1, 10**6),
    st.floats(0, 1),
    st.sampled_from([0.3, 0.5, 0.8, 0.85, 0.95, 1]),
)
@settings(max_examples=500, deadline=None)
def test_compatible_set_sizes_share_a_band_with_enough_steps(
    small_size, gap_fraction, threshold
):
    similarity = Similarity(threshold=threshold)
    large_size = small_size + int(
        gap_fraction * int(small_size / similarity.fraction - small_size)
    )
    max_differences = int(
        (small_size + large_size)
        * (1 - similarity.fraction)
        / (1 + similarity.fraction)
    )
    small_placement = placements(small_size, similarity)[0]
    (large_placement,) = [
        placement
        for placement in placements(large_size, similarity)
        if placement.band == small_placement.band
    ]
    assert (
        large_placement.n_segments
        == small_placement.n_segments
        >= max(small_placement.n_steps, large_placement.n_steps)
    )
    assert min(small_placement.n_steps, large_placement.n_steps) > max_differences


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [(Similarity(5, 0.8), 1500), (Similarity(2, 0.5), 10**6)],
)
def test_finds_all_similar_pairs_of_distinct_sets(
    spark, texts, similarity, block_shingles
):
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    set_ids = [
        shingle_sets.index(shingle_set) if shingle_set else None
        for shingle_set in shingle_sets
    ]
    edges = brute_force_similar_pairs(shingle_sets, similarity.fraction)
    pairs_df, membership_df = find_similar_pairs(
        create_documents_df(spark, enumerate(texts)), similarity, block_shingles
    )
    expected = [
        (a, b, score)
        for (a, b), score in edges.items()
        if (a, b) == (set_ids[a], set_ids[b])
    ]
    assert sorted(pairs_df.collect()) == expected
    assert collect_by_id(membership_df, "set_id") == dict(enumerate(set_ids))


def test_groups_match_connected_components(spark, texts, scattered):
    similarity = Similarity(4, 0.85)
    shingle_sets = [shingles(text, 4) for text in texts]
    edges = brute_force_similar_pairs(shingle_sets, similarity.fraction)
    components = reference_connected_components(range(len(texts)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    groups_df = find_similar_groups(
        create_documents_df(spark, enumerate(texts)), similarity, block_shingles=3000
    )
    expected = {
        n: (len(shingle_set), degrees[n], components[n], components[n] == n)
        for n, shingle_set in enumerate(shingle_sets)
    }
    assert (
        collect_by_id(groups_df, "n_shingles", "n_links", "component_id", "kept")
        == expected
    )


def test_cluster_core_is_counted_exactly_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(3)
    template = generate_words("core", 200)
    original_tiles = jaccard._tiles
    candidate_counts = []
    core = [apply_random_edits(template, 1, rng) for _ in range(500)]
    periphery = [
        apply_random_edits(template, n_edits, rng)
        for n_edits in range(2, 9)
        for _ in range(3)
    ]
    # The first two lie on opposite sides of the core, right on its boundary; the others fall just outside it.
    boundary_cases = [template[14:], template[:-14], template[15:], template[:-15]]
    texts = [
        " ".join(words) for words in (*core, *periphery, *boundary_cases, *core[:20])
    ]

    def spy_on_tiles(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_tiles(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_tiles", spy_on_tiles)
    groups_df = find_similar_groups(
        create_documents_df(spark, enumerate(texts)),
        Similarity(4, 0.85),
        block_shingles=1000,
    )
    shingle_sets = [shingles(text, 4) for text in texts]
    edges = brute_force_similar_pairs(shingle_sets, Fraction(85, 100))
    components = reference_connected_components(range(len(texts)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    assert collect_by_id(groups_df, "n_links", "component_id") == {
        n: (degrees[n], components[n]) for n in range(len(texts))
    }
    n_sets = len(set(shingle_sets))
    n_blocks = sum(map(len, set(shingle_sets))) // 1000
    assert candidate_counts[0] < n_sets * n_blocks / 4


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    words = generate_words("tie", 20)
    other_words = generate_words("below", 20)
    rows = [
        (5, words),
        (5, words),
        (None, words),
        (3, words[:17]),
        (8, other_words),
        (9, other_words[:16]),
        (None, ["alone"]),
    ]
    docs_df = create_documents_df(
        spark,
        [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows],
        node="clashes",
        document="clashes",
    )
    groups_df = find_similar_groups(docs_df, Similarity(1, 0.85)).select(
        "doc_id", "component_id", "kept"
    )
    retained_rows = [(3, 3, True), (8, 8, True), (9, 9, True), (None, None, True)]
    assert Counter(groups_df.collect()) == Counter(
        [(5, 3, False), (5, 3, False), (None, 3, False), *retained_rows]
    )
