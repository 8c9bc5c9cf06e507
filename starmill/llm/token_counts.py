"""BPE token counting with a heap and a linked list, without producing token ids.

A word starts as a list of single symbols, and the lowest-ranked adjacent pair is merged repeatedly. Each merge
shortens the list by one, so the token count is the number of symbols minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starmill.llm.arrays import counts_to_offsets, split_into_chunks
from starmill.llm.rows import SLICE_SIZE, apply_in_batches, text_or_empty

_MAX_CACHE_ENTRIES = 650_000
_MAX_CACHE_KEY_LENGTH = 40

# Normalizers and pre-tokenizers that give the same result on a full text as on its space-separated chunks.
_CHUNKWISE_STEPS = {
    "NFC",
    "NFD",
    "NFKC",
    "NFKD",
    "Lowercase",
    "Replace",
    "Split",
    "ByteLevel",
    "Whitespace",
    "Digits",
}


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``: how many tokens a BPE ``tokenizer.json`` makes of the whole ``text``.

    Nothing is added, padded or truncated, and a special token's string inside a text counts as one token. Null
    and empty texts count 0. Rows are counted one by one, repeated ones too, without a shuffle, and a word of any
    length takes ``n log n`` steps. The tokenizer's patterns must not match across the start of white space.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_tokenizer(json.loads(tokenizer_json))
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        chunks = split_into_chunks(texts)
        counter = _build_token_counter(broadcast_json.value)
        counts = np.array([counter[chunk] for chunk in chunks.distinct], np.int64)
        return pa.array(
            np.diff(counts_to_offsets(counts[chunks.numbers])[chunks.bounds])
        )

    return docs.withColumn(
        "n_tokens",
        apply_in_batches(
            docs.sparkSession,
            count_batch_tokens,
            text_or_empty(),
            "long",
            2 * SLICE_SIZE,
        ),
    )


def count_merges(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> int:
    """Merge a word's symbols in place and return the merge count. ``merges`` maps a pair to its rank and result.

    Ties go to the leftmost pair. The heap uses lazy deletion: entries are not removed when a neighbour changes,
    but are skipped as stale when popped.
    """
    heap = [
        (*merges[pair], index)
        for index, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]
    heapq.heapify(heap)
    # One sentinel guards both ends, since index -1 wraps to the last element.
    symbols.append(-1)
    prev_indices = list(range(-1, len(symbols)))
    next_indices = list(range(1, len(symbols) + 1))
    n_merges = 0
    while heap:
        rank, merged, left = heapq.heappop(heap)
        right = next_indices[left]
        if merges.get((symbols[left], symbols[right])) != (rank, merged):
            continue
        n_merges += 1
        symbols[left], symbols[right] = merged, -1
        predecessor = prev_indices[left]
        successor = next_indices[right]
        next_indices[left], prev_indices[successor] = successor, left
        if merge := merges.get((symbols[predecessor], merged)):
            heapq.heappush(heap, (*merge, predecessor))
        if merge := merges.get((merged, symbols[successor])):
            heapq.heappush(heap, (*merge, left))
    return n_merges


class _TokenCountCache(dict):
    """Cache of token counts for short strings, populated lazily and cleared entirely when full."""

    def __init__(self, count_fn: Callable[[str], int]) -> None:
        self._count = count_fn

    def __missing__(self, text: str) -> int:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        count = self._count(text)
        if len(text) <= _MAX_CACHE_KEY_LENGTH:
            self[text] = count
        return count


@lru_cache(maxsize=1)
def _build_token_counter(description: str) -> _TokenCountCache:
    """Build a cached per-chunk token counter using the tokenizer's normalizer and pre-tokenizer, but not its model."""
    config = json.loads(description)
    tokenizer = Tokenizer.from_str(description)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    vocabulary = config["model"]["vocab"]
    word_suffix = config["model"].get("end_of_word_suffix") or ""
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    merges = {
        (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
        for rank, (a, b) in enumerate(pairs)
    }
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    special_token_pattern = re.compile(
        "|".join(map(re.escape, special_tokens)) or "(?!)"
    )

    def count_word_tokens(word: str) -> int:
        symbols = [
            vocabulary[symbol] for symbol in (*word[:-1], word[-1] + word_suffix)
        ]
        return len(word) - count_merges(symbols, merges)

    def count_chunk_tokens(chunk: str) -> int:
        parts = special_token_pattern.split(chunk)
        return (
            len(parts)
            - 1
            + sum(
                [
                    word_cache[word]
                    for part in parts
                    for word, _ in pre_tokenize(normalize(part))
                ]
            )
        )

    word_cache = _TokenCountCache(count_word_tokens)
    return _TokenCountCache(count_chunk_tokens)


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    steps = [
        *_flatten_steps(config["normalizer"], "normalizers"),
        *_flatten_steps(config["pre_tokenizer"], "pretokenizers"),
    ]
    if model["type"] != "BPE" or not any(step["type"] == "ByteLevel" for step in steps):
        raise ValueError("only byte-level BPE tokenizers can be counted")
    options = [
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "add_prefix_space",
    ]
    options += ["single_word", "lstrip", "rstrip", "normalized"]
    unsupported = {
        name
        for component in (model, *steps, *config["added_tokens"])
        for name in options
        if component.get(name)
    }
    if unsupported := unsupported | {step["type"] for step in steps} - _CHUNKWISE_STEPS:
        raise ValueError(
            f"the tokenizer uses {', '.join(sorted(unsupported))}, which counting does not support"
        )


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    if step is None:
        return []
    return (
        [
            leaf
            for child in step[children_key]
            for leaf in _flatten_steps(child, children_key)
        ]
        if children_key in step
        else [step]
    )
