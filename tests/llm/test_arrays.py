"""Tests for the array helpers against pure-Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.arrays import split_into_chunks, compute_spanning_edges, hash_words
from starmill.llm.byte_pairs import SPLIT_PATTERN
from tests.llm.corpus import reference_connected_components

TEXTS = st.lists(st.text("aAbé À  \x85\t\n\x0b\x1f\x00.'s1日", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_match_iff_words_match_ignoring_ascii_case(texts):
    words = hash_words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [text.encode().lower().split() for text in texts]
    assert np.diff(words.bounds).tolist() == [
        len(text_words) for text_words in expected
    ]
    pairs = set(
        zip(
            [word for text_words in expected for word in text_words],
            words.hashes.tolist(),
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_words_with_swapped_blocks_hash_differently():
    hashes = hash_words(
        pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa aaaaaaaa aaaaaaaa\x00"])
    ).hashes
    assert len(set(hashes.tolist())) == 4


@given(TEXTS)
@settings(deadline=None)
def test_chunking_preserves_pretokenization(texts):
    chunks = split_into_chunks(pa.array(["sliced off", *texts], pa.string())[1:])
    for text, start, end in zip(texts, chunks.bounds, chunks.bounds[1:]):
        text_chunks = [chunks.distinct[index] for index in chunks.numbers[start:end]]
        pieces = [
            piece
            for chunk in text_chunks
            for piece in regex.findall(SPLIT_PATTERN, chunk)
        ]
        assert pieces == regex.findall(SPLIT_PATTERN, text)


@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30)), max_size=40))
@settings(deadline=None)
def test_spanning_edges_map_each_node_to_component_minimum(edges):
    nodes, roots = compute_spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(zip(nodes.tolist(), roots.tolist())) == {
        node: root for node, root in expected.items() if node != root
    }
