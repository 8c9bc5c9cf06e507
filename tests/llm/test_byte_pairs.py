"""Tests for prefix-table BPE encoding: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.arrays import get_byte_buffer
from starmill.llm.byte_pairs import (
    SPLIT_PATTERN,
    decode,
    encode,
    reencode_edited_texts,
    read_ranks,
    build_pretokenizer,
)
from starmill.llm.prefix_tables import PrefixCodec
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_prose,
    get_vocabulary_path,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"


def load_tiktoken_encoding(
    name: str, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        name,
        pat_str=pattern,
        mergeable_ranks=read_ranks(get_vocabulary_path(name)),
        special_tokens={},
    )


@pytest.fixture(scope="module")
def codec() -> PrefixCodec:
    return PrefixCodec(read_ranks(get_vocabulary_path(RANKS_FILE)))


@pytest.fixture(scope="module")
def unsplit() -> tiktoken.Encoding:
    return load_tiktoken_encoding(RANKS_FILE, "(?s).+")


@given(st.lists(st.text("aeinth =-0é", max_size=70) | st.text(max_size=12), max_size=5))
@settings(deadline=None, max_examples=60)
def test_prefix_table_stores_last_token_of_each_prefix(codec, unsplit, pieces):
    data, offsets = get_byte_buffer(pa.array(pieces, pa.string()))
    table = codec.tables(data, offsets)
    for piece, start, end in zip(pieces, offsets, offsets[1:]):
        last_tokens = table[start:end].tolist()
        assert (
            codec.extend(last_tokens[: len(last_tokens) // 2], piece.encode())
            == last_tokens
        )
        for length in range(1, len(piece) + 1):
            assert (
                last_tokens[len(piece[:length].encode()) - 1]
                == unsplit.encode_ordinary(piece[:length])[-1]
            )


def test_rejects_vocabulary_with_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="not a merge"):
        PrefixCodec({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose("long", 4000),
        "a" * 20_001,
        "=" * 300 + " " * 300,
        "日本語" * 500,
    ]
    docs_df = create_documents_df(
        spark, [(None, text) for text in texts * 2], ids="clashes", decoded="clashes"
    )
    rows = decode(
        encode(docs_df, get_vocabulary_path(name)), get_vocabulary_path(name)
    ).collect()
    reference = load_tiktoken_encoding(name)
    assert [(row.ids, row.decoded) for row in rows] == [
        (reference.encode_ordinary(text or ""), (text or "").encode())
        for text in texts * 2
    ]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    reference = load_tiktoken_encoding(RANKS_FILE, kind)
    assert set(build_pretokenizer(kind)(characters)) == set(
        reference.decode(reference.encode_ordinary(characters))
    )


def test_pretokenization_of_new_unicode_characters_matches_tiktoken(spark):
    # An ideograph and a digit added in Unicode 17.
    texts = ["\U000323b0's turn", "it\U00011de0'll do"]
    encoded_df = encode(
        create_documents_df(spark, enumerate(texts)), get_vocabulary_path(RANKS_FILE)
    )
    assert collect_by_id(encoded_df, "ids") == dict(
        enumerate(map(load_tiktoken_encoding(RANKS_FILE).encode_ordinary, texts))
    )


def test_incremental_reencoding_matches_full_encoding(spark):
    text = generate_prose("edit", 20)
    edits = [
        ("internation", "internationalization"),
        ("trailing  ", "trailing  word"),
        (text, text[:200] + "é new " + text[230:]),
        ("x" * 500, "x" * 250 + "y" + "x" * 250),
        (text, None),
        (None, text),
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, *edit) for doc_id, edit in enumerate(edits)]
    )
    updated_df = reencode_edited_texts(
        encode(docs_df, get_vocabulary_path(RANKS_FILE), keep_tables=True),
        "source",
        get_vocabulary_path(RANKS_FILE),
    )
    expected_df = encode(
        docs_df.selectExpr("doc_id", "source AS text"),
        get_vocabulary_path(RANKS_FILE),
        keep_tables=True,
    )
    assert collect_by_id(updated_df, "text", "ids", "last_tokens") == collect_by_id(
        expected_df, "text", "ids", "last_tokens"
    )


def test_null_and_unknown_ids_decode_to_null(spark):
    ids = pa.array(
        [None, [], [64, None], [-1], [10**6], [64, 65]], pa.list_(pa.int32())
    )
    decoded_df = decode(
        spark.createDataFrame(pa.table({"ids": ids})), get_vocabulary_path(RANKS_FILE)
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        b"",
        None,
        None,
        None,
        b"ab",
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode(
            encode(create_documents_df(spark, []), get_vocabulary_path(RANKS_FILE)),
            get_vocabulary_path(RANKS_FILE),
        ).collect()
        == []
    )
