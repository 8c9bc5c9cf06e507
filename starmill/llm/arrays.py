"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SPACE = ord(" ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the buffer offsets of a string or list array, including the final end offset."""
    has_64bit_offsets = pa.types.is_large_string(
        values.type
    ) or pa.types.is_large_binary(values.type)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if has_64bit_offsets else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offsets into them."""
    offsets = get_offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words(NamedTuple):
    """Word spans and hashes for a batch of texts. Text ``i`` has the words ``bounds[i] : bounds[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def hash_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash each word to 64 bits, ignoring ASCII case."""
    data, offsets = get_byte_buffer(texts)
    is_word_byte = (data != _SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.concatenate([[False], is_word_byte]) & np.concatenate(
        [is_word_byte, [False]]
    )
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    hashes = _hash_ranges(data.tobytes().lower(), starts, ends - starts)
    return Words(
        data, offsets[:-1], np.searchsorted(starts, offsets), starts, ends, hashes
    )


def _hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte range by summing the hashes of its 8-byte blocks, each salted with the remaining length."""
    block_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    block_offsets = counts_to_offsets((lengths + 7) // 8)
    range_indices = offsets_to_parent_indices(block_offsets)
    byte_offsets = 8 * (np.arange(len(range_indices)) - block_offsets[range_indices])
    remaining = lengths[range_indices] - byte_offsets
    blocks = (
        block_view[starts[range_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    prefix_sums = np.cumsum(mix64(blocks + remaining.astype(np.uint64) * GOLDEN_GAMMA))
    return np.diff(prefix_sums[block_offsets[1:] - 1], prepend=np.uint64(0))


class Chunks(NamedTuple):
    """Dictionary-encoded text chunks. Text ``i`` has the chunk indices ``numbers[bounds[i] : bounds[i + 1]]``."""

    distinct: list[str]
    numbers: np.ndarray
    bounds: np.ndarray


def split_into_chunks(texts: pa.Array) -> Chunks:
    """Split texts before each space that is known to follow a non-whitespace character.

    No token of a word-based tokenizer spans such a boundary, so each distinct chunk only needs tokenizing once.
    """
    data, offsets = get_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data > _SPACE) & (data < 0x80)
    # Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    is_boundary[2:] |= data[:-1] >= 0xC3
    is_boundary[:-1] &= data == _SPACE
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    encoded = chunks.dictionary_encode()
    distinct_chunks = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Chunks(
        distinct_chunks,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest that links each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = endpoints.reshape(2, len(src))
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]
