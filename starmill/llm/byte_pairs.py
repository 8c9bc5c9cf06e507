"""Byte-level BPE encoding and decoding, using tables of the last token of each byte prefix.

A regex pre-tokenizes each text into pieces, and each piece is encoded independently with :class:`PrefixCodec`. The
prefix tables can be stored as a column, so an edited text is re-encoded by recomputing only the prefixes near its
edits. All three operators work row by row, without a shuffle, so duplicate rows are encoded separately.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Callable
from functools import cache, lru_cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from starmill.llm.arrays import (
    counts_to_offsets,
    get_byte_buffer,
    split_into_chunks,
    to_list_array,
    get_offsets,
    to_struct_array,
)
from starmill.llm.prefix_tables import PrefixCodec
from starmill.llm.rows import (
    SLICE_SIZE,
    apply_in_batches,
    add_package_to_worker_path,
    text_or_empty,
)

# GPT-2 pre-tokenization pattern: contractions, words, numbers and punctuation with a leading space, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONCHARACTER = "\uffff"


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64 token and its rank per line. A token's rank is its id."""
    lines = Path(ranks_file).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line.strip())
    }


def build_pretokenizer(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """Return a function that splits a text into the same pattern matches as tiktoken.

    The two regex engines may support different Unicode versions. A letter or digit that is too new for tiktoken
    is matched as an unassigned character, so the ids do not depend on the version of the ``regex`` module.
    """
    compiled = regex.compile(pattern)
    unsupported_chars = _find_tiktoken_unsupported_chars()

    def pretokenize(text: str) -> list[str]:
        if text.isascii() or unsupported_chars.isdisjoint(text):
            return compiled.findall(text)
        masked = "".join(
            _NONCHARACTER if char in unsupported_chars else char for char in text
        )
        return [
            text[match.start() : match.end()] for match in compiled.finditer(masked)
        ]

    return pretokenize


def encode(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    keep_tables: bool = False,
) -> DataFrame:
    """Add the token ``ids`` of each full ``text``. With ``keep_tables``, also add ``last_tokens``, one per byte.

    Null and empty texts produce no ids, and there are no special tokens. The pattern must match every character, and
    no match may contain a space that follows a non-whitespace character. Encoding time is linear in piece length.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(
        _load_codec(ranks_file, os.path.getmtime(ranks_file))
    )
    output_cols = ["ids", "last_tokens"] if keep_tables else ["ids"]
    pretokenize = build_pretokenizer(pattern)

    def encode_batch(texts: pa.Array) -> pa.Array:
        chunks = split_into_chunks(texts)
        matches = list(map(pretokenize, chunks.distinct))
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.string()
        ).dictionary_encode()
        data, offsets = get_byte_buffer(pieces.dictionary)
        table = broadcast_codec.value.tables(data, offsets).astype(np.int32)
        token_ends = broadcast_codec.value.token_ends(table, offsets)
        piece_results = {
            "ids": to_list_array(
                np.searchsorted(token_ends, offsets), table[token_ends]
            ),
            "last_tokens": to_list_array(offsets, table),
        }
        chunk_offsets = counts_to_offsets(list(map(len, matches)))
        chunk_results = {
            name: _concat_lists(piece_results[name], pieces.indices, chunk_offsets)
            for name in output_cols
        }
        return to_struct_array(
            **{
                name: _concat_lists(chunk_results[name], chunks.numbers, chunks.bounds)
                for name in output_cols
            }
        )

    return_type = f"struct<{', '.join(f'{name}:array<int>' for name in output_cols)}>"
    encoded = apply_in_batches(
        docs.sparkSession, encode_batch, text_or_empty(), return_type, 4 * SLICE_SIZE
    )
    return docs.withColumns({name: encoded[name] for name in output_cols})


def reencode_edited_texts(
    encoded_df: DataFrame,
    new_text_col: str,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Incrementally update ``text``, ``ids`` and ``last_tokens`` from ``new_text_col``, matching :func:`encode`.

    A piece found in the old text reuses its table. A piece at the same offset as an old one reuses the entries of
    their common prefix, so an append only computes the added bytes. Null ``last_tokens`` forces a full re-encode.
    """
    add_package_to_worker_path(encoded_df.sparkSession)
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(
        _load_codec(ranks_file, os.path.getmtime(ranks_file))
    )
    pretokenize = build_pretokenizer(pattern)

    def get_pieces_by_offset(text: str) -> dict[int, bytes]:
        pieces = [piece.encode() for piece in pretokenize(text)]
        return dict(zip(accumulate(map(len, pieces), initial=0), pieces))

    def reencode_row(
        old_text: str, old_table: list[int] | None, new_text: str
    ) -> tuple[np.ndarray, np.ndarray]:
        old_pieces = get_pieces_by_offset(old_text if old_table else "")
        new_pieces = get_pieces_by_offset(new_text)
        old_starts = {piece: start for start, piece in old_pieces.items()}
        entries = []
        for start, piece in new_pieces.items():
            old_start = old_starts.get(piece, start)
            cached_entries = (old_table or [])[
                old_start : old_start
                + len(os.path.commonprefix([piece, old_pieces.get(old_start, b"")]))
            ]
            entries += (
                cached_entries
                if len(cached_entries) == len(piece)
                else broadcast_codec.value.extend(cached_entries, piece)
            )
        table = np.array(entries, np.int32)
        return (
            table[
                broadcast_codec.value.token_ends(
                    table, np.array([*new_pieces, len(table)])
                )
            ],
            table,
        )

    def reencode_batch(
        old_texts: pa.Array, old_tables: pa.Array, new_texts: pa.Array
    ) -> pa.Array:
        rows = [
            reencode_row(*[value.as_py() for value in row])
            for row in zip(old_texts, old_tables, new_texts)
        ]
        return pa.array(
            rows, pa.struct(dict.fromkeys(["ids", "last_tokens"], pa.list_(pa.int32())))
        )

    text = text_or_empty(new_text_col)
    reencoded = arrow_udf(reencode_batch, "ids array<int>, last_tokens array<int>")(
        text_or_empty(), "last_tokens", text
    )
    return encoded_df.withColumns(
        {
            "text": col(new_text_col),
            "ids": reencoded["ids"],
            "last_tokens": reencoded["last_tokens"],
        }
    )


def decode(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which is null if ``ids`` is null or has a null or unknown id."""
    ranks = read_ranks(ranks_file)
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(
        pa.array(sorted(ranks, key=ranks.get), pa.binary())
    )

    def decode_batch(sequences: pa.Array) -> pa.Array:
        vocab = broadcast_vocab.value
        offsets = get_offsets(sequences)
        ids = sequences.values[offsets[0] : offsets[-1]].fill_null(-1).to_numpy()
        token_bytes = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
        decoded = pc.binary_join(to_list_array(offsets - offsets[0], token_bytes), b"")
        return pc.if_else(sequences.is_valid(), decoded, None)

    return encoded_df.withColumn(
        "decoded",
        apply_in_batches(encoded_df.sparkSession, decode_batch, col("ids"), "binary"),
    )


@lru_cache(maxsize=2)
def _load_codec(ranks_file: str, version: float) -> PrefixCodec:
    """Build the codec for a vocabulary, cached per file version. Its size depends only on the vocabulary file."""
    return PrefixCodec(read_ranks(ranks_file))


@cache
def _find_tiktoken_unsupported_chars() -> frozenset[str]:
    """Return the characters that are assigned in the ``regex`` module but unassigned in tiktoken.

    Relies on a tiktoken encoding dropping any text that its pattern does not match.
    """
    assigned_chars = regex.sub(
        r"[\p{Cn}\p{Cs}\p{Co}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    unassigned_encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(
        unassigned_encoding.decode(unassigned_encoding.encode_ordinary(assigned_chars))
    )


def _concat_lists(
    lists: pa.ListArray, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Select the lists at ``indices`` and concatenate them into one list per segment of ``offsets``."""
    selected = lists.take(indices)
    return to_list_array(get_offsets(selected)[offsets], selected.values)
