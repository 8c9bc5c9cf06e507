"""Test SimHash fingerprints against a reference implementation, and near-duplicate search against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from starmill.llm.simhash import (
    count_near_documents,
    fingerprint_texts,
    near_fingerprints,
)
from tests.llm.corpus import collect_by_id, create_documents_df, generate_prose

SPARK_HASH_SEED = 42


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def plain_fingerprint(text: str | None) -> int:
    bit_sums = [0] * 64
    for term, frequency in Counter(
        re.findall(r"\w+|[^\w\s]+", (text or "").lower())
    ).items():
        length = min(len(term), 15)
        term_code = (
            xxhash.xxh64_intdigest(term.encode(), SPARK_HASH_SEED) & ~15 | length
        )
        term_hash = xxhash.xxh64_intdigest(
            term_code.to_bytes(8, "little"), SPARK_HASH_SEED
        )
        for bit in range(64):
            bit_sums[bit] += int(math.sqrt(frequency) * length) * (
                1 if term_hash >> bit & 1 else -1
            )
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_sums[bit] > 0))


@pytest.fixture(scope="module")
def crowd() -> list[int]:
    """Return clustered fingerprints, including duplicates, skewed so that about a third fall in the first cluster."""
    rng = random.Random(2)
    centers = [rng.getrandbits(64) for _ in range(30)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(360)
    ]
    return [
        to_signed_int64(center ^ mask)
        for center, mask in zip([centers[0]] * 120 + centers * 8, flip_masks)
    ]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \n",
        "word",
        "ab cd",
        "Ünï ünï, 日本語!! " + "x" * 40,
        generate_prose("long", 400) * 30,
    ]
    docs_df = create_documents_df(
        spark,
        [*enumerate(texts), (3, "word"), (None, "no id")],
        fingerprint="clashes",
        codes="clashes",
    )
    fingerprints = (
        fingerprint_texts(docs_df, ["doc_id", "codes"])
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert Counter(fingerprints) == Counter(
        [*enumerate(map(plain_fingerprint, texts)), (None, plain_fingerprint("no id"))]
    )


def test_hamming_distance_is_small_for_minor_edits_and_large_for_unrelated_texts(spark):
    text = generate_prose("original", 200)
    texts = [text, f"{text} One more.", generate_prose("other", 200)]
    fingerprints = collect_by_id(
        fingerprint_texts(create_documents_df(spark, enumerate(texts))), "fingerprint"
    )
    assert (
        hamming_distance(fingerprints[0], fingerprints[1]) <= 3
        and hamming_distance(fingerprints[0], fingerprints[2]) >= 20
    )


@pytest.mark.parametrize(("radius", "n_blocks", "tile_size"), [(3, 6, 16), (5, 6, 512)])
def test_block_tables_find_each_pair_within_radius_once(
    spark, crowd, radius, n_blocks, tile_size
):
    fingerprints_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(crowd)), "fingerprint": crowd})
    )
    all_pairs = [
        (left, right, hamming_distance(left, right))
        for left, right in combinations(sorted(set(crowd)), 2)
    ]
    result_df = near_fingerprints(fingerprints_df, radius, n_blocks, tile_size)
    assert sorted(result_df.collect()) == [
        pair for pair in all_pairs if pair[2] <= radius
    ]


def test_neighbor_counts_include_exact_duplicates(spark, crowd):
    columns = {
        "doc_id": range(len(crowd) + 1),
        "fingerprint": [*crowd, None],
        "n_near": ["clashes"] * (len(crowd) + 1),
    }
    counts_df = count_near_documents(
        spark.createDataFrame(pa.table(columns)), tile_size=16
    )
    neighbor_ids = [
        [
            doc_id
            for doc_id, right in enumerate(crowd)
            if hamming_distance(left, right) <= 3
        ]
        for left in crowd
    ]
    expected = {
        doc_id: (len(ids) - 1, ids[0]) for doc_id, ids in enumerate(neighbor_ids)
    } | {len(crowd): (None, None)}
    assert collect_by_id(counts_df, "n_near", "first_near_id") == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        count_near_documents(
            fingerprint_texts(create_documents_df(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize("search", [near_fingerprints, count_near_documents])
def test_search_does_not_broadcast_corpus_sized_tables(spark, crowd, search, capsys):
    result_df = search(
        spark.createDataFrame(
            pa.table({"doc_id": range(len(crowd)), "fingerprint": crowd})
        )
    )
    result_df.collect()
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
