"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Spark tokenizes and splits the documents and builds a histogram of piece lengths. A single bin-packing plan for the
corpus is computed from that histogram (see :mod:`starmill.llm.bin_plans`). Each piece then gets a global row number,
ordered by length, which determines its sequence and offset. Planning and assignment do not need the token ids.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from starmill.llm.arrays import counts_to_offsets, to_list_array
from starmill.llm.bin_plans import BinGroup, plan_bins
from starmill.llm.byte_pairs import SPLIT_PATTERN
from starmill.llm.rows import apply_in_batches, temp_column_name, text_or_empty
from starmill.operators.ordering import add_row_numbers
from starmill.operators.staging import scratch_tables

ID_TYPE = np.dtype("<u4")
_SLOT_COLUMNS = ("length", "first", "end", "times", "sequence_id", "offset")
_MAX_UNBROKEN_CHARS = 2048


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each whole text with a ``tokenizer.json``, append ``end_id``, and cut it if it exceeds ``capacity``.

    Each piece has its ``doc_id``, its number ``piece`` from 0, the ``start`` and ``length`` of its tokens, and their
    ``ids`` as little-endian unsigned 32-bit integers. Only a document's first piece can be shorter than the capacity.
    A null or empty text is one piece of ``end_id`` alone. Every row is cut, whether its id is null or repeated.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()
    max_bytes = capacity * ID_TYPE.itemsize

    def split_ids(ids: bytes) -> list[bytes]:
        return [
            ids[max(stop - max_bytes, 0) : stop]
            for stop in reversed(range(len(ids), 0, -max_bytes))
        ]

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        tokenize = _build_tokenizer(tokenizer_broadcast.value)
        pieces = [
            split_ids(np.asarray(tokenize(text), ID_TYPE).tobytes() + eos_bytes)
            for text in texts.to_pylist()
        ]
        return to_list_array(
            counts_to_offsets(list(map(len, pieces))),
            pa.array([ids for doc_pieces in pieces for ids in doc_pieces], pa.binary()),
        )

    tokenized = docs.select(
        "doc_id",
        apply_in_batches(
            docs.sparkSession, tokenize_batch, text_or_empty(), "array<binary>"
        ).alias("all"),
    )
    with_first_length = tokenized.selectExpr("*", "length(all[0]) AS first")
    return with_first_length.selectExpr(
        "doc_id", "first", "posexplode_outer(all) AS (piece, ids)"
    ).selectExpr(
        "doc_id",
        "piece",
        f"IF(piece = 0, 0, first DIV {ID_TYPE.itemsize} + (piece - 1L) * {capacity}) AS start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS length",
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    order_by: Sequence[str] = ("doc_id", "piece"),
    n_groups: int = 512,
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``length`` must be between 1 and ``capacity``. Pieces of equal length are distributed by a hash of the
    ``order_by`` columns to avoid skew; duplicate rows each get their own position. Only one count per length is
    collected to the driver, and the size of the broadcast plan is bounded by the capacity. All columns of ``pieces``
    go through the sort, so drop the token ids if only the layout is needed.
    """
    spark = pieces.sparkSession
    row_number_col = temp_column_name()
    slot_col = temp_column_name()
    with scratch_tables(spark) as scratch:
        numbered = add_row_numbers(
            scratch(pieces),
            ["length", xxhash64(*order_by), *order_by],
            row_number_col,
            start=0,
        )
    counts = {
        length or 0: count
        for length, count in numbered.groupBy("length")
        .count()
        .limit(capacity + 1)
        .collect()
    }
    bin_groups = plan_bins(counts, capacity, n_groups)
    columns = (
        np.array(list(_iter_slots(bin_groups, counts)), np.int64)
        .reshape(-1, len(_SLOT_COLUMNS))
        .T
    )
    slots = spark.createDataFrame(pa.table(list(columns), _SLOT_COLUMNS)).select(
        struct("*").alias(slot_col)
    )
    length, slot = col("length"), col(slot_col)
    rank = col(row_number_col) - slot["first"]
    matched = numbered.join(
        broadcast(slots),
        (length == slot["length"]) & (rank >= 0) & (col(row_number_col) < slot["end"]),
    )
    position_columns = {
        "sequence_id": slot["sequence_id"] + call_function("div", rank, slot["times"]),
        "offset": slot["offset"] + rank % slot["times"] * length,
    }
    return matched.withColumns(position_columns).drop(row_number_col, slot_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the packed pieces' ``ids`` into one row per sequence, with their ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return packed_pieces.groupBy("sequence_id").agg(
        ids.alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _iter_slots(
    bin_groups: list[BinGroup], counts: dict[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield slots that map the row numbers in ``[first, end)`` to consecutive sequences, ``times`` per sequence."""
    lengths = sorted(counts)
    next_row_number = dict(
        zip(lengths, accumulate((counts[length] for length in lengths), initial=0))
    )
    for group, sequence_id in zip(
        bin_groups, accumulate((group.n_bins for group in bin_groups), initial=0)
    ):
        offset = 0
        for length, pieces_per_bin in group.contents:
            first = next_row_number[length]
            next_row_number[length] += pieces_per_bin * group.n_bins
            yield length, first, next_row_number[
                length
            ], pieces_per_bin, sequence_id, offset
            offset += pieces_per_bin * length


@lru_cache(maxsize=1)
def _build_tokenizer(description: str) -> Callable[[str], Sequence[int]]:
    """Build a function that encodes text to the same token ids as the tokenizers library.

    Plain byte-level BPE uses tiktoken, which produces identical ids several times faster. Texts with a very long
    unbroken run of characters fall back to tokenizers, because tiktoken's regex engine cannot match them.
    """
    tokenizer = Tokenizer.from_str(description)
    tiktoken_encoding = _to_tiktoken_encoding(json.loads(description))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def tokenize(text: str) -> Sequence[int]:
        window_ends = range(_MAX_UNBROKEN_CHARS, len(text), _MAX_UNBROKEN_CHARS)
        if tiktoken_encoding and all(
            len(text[end - _MAX_UNBROKEN_CHARS : end].split(None, 1)) == 2
            for end in window_ends
        ):
            return tiktoken_encoding.encode_to_numpy(text, allowed_special="all")
        return tokenizer.encode(text, add_special_tokens=False).ids

    return tokenize


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "add_prefix_space",
    ]
    unsupported_options += ["single_word", "lstrip", "rstrip"]
    is_plain_bpe = (
        model["type"] == "BPE"
        and pre_tokenizer.get("use_regex")
        and not config["normalizer"]
    )
    if not is_plain_bpe or any(
        section.get(name)
        for section in (model, pre_tokenizer, *added_tokens)
        for name in unsupported_options
    ):
        return None
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != list(range(256, len(model["vocab"]))):
        return None
    # Byte-level vocabularies map visible bytes to themselves, and all other bytes to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    return tiktoken.Encoding(
        "packing",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in model["vocab"].items()
        },
        special_tokens={token["content"]: token["id"] for token in added_tokens},
    )
