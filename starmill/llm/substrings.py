"""Passage-level deduplication using sliding spans of consecutive sentences.

Every minimal run of sentences that is long enough to be more than a stock phrase is hashed. The hashes are
grouped over the whole corpus to find each span's first document, and joined back to mark all later occurrences.
Those steps use only hashes and byte offsets; the texts are shuffled once, to join them to the ranges to remove.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline_outer,
    length,
    lit,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from starmill.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    to_list_array,
    mix64,
    offsets_to_parent_indices,
    to_struct_array,
    hash_words,
)
from starmill.llm.rows import document_key, apply_in_batches, join_decisions
from starmill.operators.joins import splittable_join
from starmill.operators.staging import scratch_tables, stage

_SPANS_SCHEMA = (
    "array<struct<span:long, n_words:int, start:int, end:int, again:boolean>>"
)
_SPAN_KEY = ["span", "n_words"]
_STOPS, _CLOSERS = list(b".!?"), list(b"\"')]")
_RUN_ON_WORDS = 24
_CLAUSE_WORDS = 6


def remove_repeated_spans(
    docs: DataFrame, min_sentences: int = 2, min_words: int = 20
) -> DataFrame:
    """Remove duplicate spans of at least ``min_sentences`` sentences and ``min_words`` words from ``text``.

    A span is a duplicate if it occurs in a document with a lower ``doc_id``, or earlier in the same text.
    ``removed_spans`` lists the removed ranges as ``start`` and ``end`` offsets into the original UTF-8 bytes, and
    ``n_bytes_removed`` is their total length.

    Words are split on ASCII whitespace, and matching ignores whitespace differences and ASCII case. A sentence
    ends at a line break, or with a word that ends in ``.``, ``!`` or ``?``. Sentences of more than 24 words are also
    split by word hash (content-defined chunking), so unpunctuated text splits the same way wherever it is copied.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Null ids sort last. Rows that
    share an id, such as duplicate rows, are not deduplicated against each other.
    """
    if min_sentences < 1 or min_words < 1:
        raise ValueError("a span needs at least one sentence and one word")
    extract_spans = partial(
        _extract_spans, min_sentences=min_sentences, min_words=min_words
    )
    span_array = apply_in_batches(
        docs.sparkSession,
        extract_spans,
        coalesce("text", lit("")).cast("binary"),
        _SPANS_SCHEMA,
    )
    spans_by_document = docs.select(
        document_key().alias("document"), span_array.alias("spans")
    )
    # Recomputing the span hashes is cheaper than persisting them.
    spans = spans_by_document.select("document", inline_outer("spans"))
    with scratch_tables(docs.sparkSession) as scratch:
        joined = splittable_join(
            spans.where("span IS NOT NULL"),
            scratch(_find_first_documents(spans)),
            _SPAN_KEY,
            "left",
        )
        duplicate_spans = joined.where(
            "again OR (first_id IS NOT NULL AND document.doc_id IS DISTINCT FROM first_id)"
        )
        ranges_to_remove = stage(_merge_ranges(duplicate_spans))
    return join_decisions(docs, ranges_to_remove, _remove_ranges)


def _find_first_documents(spans: DataFrame) -> DataFrame:
    """Return the lowest ``doc_id`` for each span found in multiple rows. Rows are only counted, never collected."""
    by_span = spans.where("NOT again").groupBy(*_SPAN_KEY)
    span_counts = by_span.agg(
        F.min("document.doc_id").alias("first_id"), count("*").alias("copies")
    )
    return span_counts.where("copies > 1").drop("copies")


def _merge_ranges(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted list of disjoint ranges."""
    window = Window.partitionBy("document").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = spans.withColumn(
        "opens", col("start") > coalesce(previous_max_end, lit(-1))
    )
    with_range_ids = with_start_flags.withColumn(
        "range", count_if("opens").over(window)
    )
    ranges = with_range_ids.groupBy("document", "range").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return ranges.groupBy("document").agg(
        sort_array(collect_list(struct("start", "end"))).alias("ranges")
    )


def _remove_ranges(found: Column) -> dict[str, Column]:
    ranges = coalesce(found, array())
    text_bytes = col("text").cast("binary")
    starts = array_prepend(ranges["end"], 0)
    ends = array_append(ranges["start"], length(text_bytes))

    def concat_retained_segments(data: Column) -> Column:
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substr(data, start + 1, end - start).cast("string"),
        )
        return array_join(segments, "")

    return {
        "text": when(found.isNull(), col("text")).otherwise(
            transform(array(text_bytes), concat_retained_segments)[0]
        ),
        "n_bytes_removed": aggregate(
            ranges, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ),
        "removed_spans": ranges,
    }


def _extract_spans(texts: pa.Array, min_sentences: int, min_words: int) -> pa.Array:
    """Return each text's spans, each ending where the next sentence starts. ``again`` flags repeats within a text."""
    words = hash_words(texts)
    word_to_text = offsets_to_parent_indices(words.bounds)
    starts, ends = _find_minimal_spans(
        find_sentence_offsets(words), min_sentences, min_words
    )
    in_same_text = word_to_text[starts] == word_to_text[ends - 1]
    starts = starts[in_same_text]
    ends = ends[in_same_text]
    text_indices = word_to_text[starts]
    hashes = _hash_spans(words.hashes, starts, ends)
    text_ends = np.append(words.text_starts[1:], len(words.data))
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[text_indices]
    )
    spans = to_struct_array(
        span=hashes.view(np.int64),
        n_words=(ends - starts).astype(np.int32),
        start=(words.starts[starts] - words.text_starts[text_indices]).astype(np.int32),
        end=(byte_ends - words.text_starts[text_indices]).astype(np.int32),
        again=pd.Index(hashes + mix64(text_indices)).duplicated(),
    )
    return to_list_array(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), spans
    )


def find_sentence_offsets(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    ends_with_closer = np.isin(words.data[words.ends - 1], _CLOSERS) & (
        words.ends - words.starts > 1
    )
    is_boundary = np.concatenate(
        [[True], np.isin(words.data[words.ends - 1 - ends_with_closer], _STOPS)]
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    is_boundary[words.bounds] = True
    lengths = np.diff(np.flatnonzero(is_boundary))
    is_boundary[1:] |= np.repeat(lengths > _RUN_ON_WORDS, lengths) & (
        words.hashes % np.uint64(_CLAUSE_WORDS) == 0
    )
    return np.flatnonzero(is_boundary)


def _find_minimal_spans(
    offsets: np.ndarray, min_sentences: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted word ranges for the shortest qualifying span starting at, and ending at, each sentence.

    Searching both directions ensures every sentence of a longer duplicate passage is covered by a duplicate span.
    """
    indices = np.arange(len(offsets))
    forward_ends = np.maximum(
        indices + min_sentences, np.searchsorted(offsets, offsets + min_words)
    )
    backward_starts = np.minimum(
        indices - min_sentences,
        np.searchsorted(offsets, offsets - min_words, side="right") - 1,
    )
    starts = np.concatenate([indices, backward_starts])
    ends = np.concatenate([forward_ends, indices])
    encoded_spans = np.sort(
        (starts * len(offsets) + ends)[(starts >= 0) & (ends < len(offsets))]
    )
    starts, ends = np.divmod(
        encoded_spans[np.diff(encoded_spans, prepend=-1) > 0], len(offsets)
    )
    return offsets[starts], offsets[ends]


def _hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each word range from prefix sums, normalised to be position-independent."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
