"""Test bin-packing plans and verify that documents round-trip through sequence packing."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmill.llm.bin_plans import plan_bins
from starmill.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    get_vocabulary_path,
)


def n_bins(counts: dict[int, int], capacity: int) -> int:
    return sum(run.n_bins for run in plan_bins(counts, capacity))


@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 50) | st.integers(1, 10**11)),
    st.integers(1, 40),
)
@settings(deadline=None)
def test_plan_packs_each_item_once_within_bin_capacity(counts, n_groups):
    packed_counts = Counter()
    for run in plan_bins(counts, 100, n_groups):
        assert (
            run.n_bins > 0
            and 0
            < sum(length * count for length, count in run.contents)
            == 100 - run.room
            <= 100
        )
        for length, count in run.contents:
            packed_counts[length] += count * run.n_bins
    assert packed_counts == Counter(counts)


def test_bin_configurations_beat_best_fit_decreasing_on_its_worst_case():
    # Best-fit decreasing needs 11/9 of the optimal number of bins on this input.
    assert n_bins({510: 6000, 270: 6000, 260: 6000, 230: 12_000}, 1000) <= 9050
    assert n_bins({400: 1000, 300: 2000}, 1000) == 1000


def test_large_input_packs_within_half_a_percent_of_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 200_000).astype(int) % 1024 + 1
    assert n_bins(Counter(lengths.tolist()), 1024) <= 1.005 * lengths.sum() / 1024


def test_token_ids_round_trip_through_packed_sequences(spark, scattered):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose("long", 900),
        "x" * 9000 + " " * 9000,
        "a" + " a" * 62,
        "a" + " a" * 63,
    ]
    texts += [
        generate_prose(seed, rng.randint(1, 4), rng.randint(1, 9))
        for seed in range(150)
    ] + ["the same"] * 80
    docs_df = create_documents_df(
        spark, enumerate(texts), length="clashes", ids="clashes"
    )
    packed_df = pack_pieces(
        tokenize_and_split(
            docs_df, get_vocabulary_path("byte_bpe_50k.json"), 64, end_id=2
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )

    restored_ids = [[] for _ in texts]
    for row in packed_df.drop("ids").orderBy("doc_id", "piece").collect():
        assert row.start == len(restored_ids[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    assert restored_ids == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert (
        sum(map(len, sequences.values()))
        == sum(map(len, restored_ids))
        > 0.98 * 64 * len(sequences)
    )


def test_duplicate_rows_and_null_ids_get_distinct_positions(spark):
    pieces_df = spark.range(6).selectExpr(
        "IF(id < 3, NULL, 7) AS doc_id", "0 AS piece", "4 AS length", "'x' AS offset"
    )
    positions = pack_pieces(pieces_df, 8).select("sequence_id", "offset").collect()
    assert sorted(positions) == [(0, 0), (0, 4), (1, 0), (1, 4), (2, 0), (2, 4)]
    assert pack_pieces(pieces_df.limit(0), 8).collect() == []
    with pytest.raises(ValueError, match="from 1 to 3"):
        pack_pieces(pieces_df, 3)
