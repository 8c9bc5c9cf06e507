"""Test token counts against the tokenizers library."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from starmill.llm.token_counts import count_merges, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    get_vocabulary_path,
)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    # [1, 2, 3] could merge to [4, 3] and then [6], but (2, 3) has a lower rank and leaves no further merges.
    assert (
        count_merges([1, 2, 3], {(2, 3): (0, 5), (1, 2): (1, 4), (4, 3): (2, 6)}) == 1
    )
    assert count_merges([1, 1, 1], {(1, 1): (0, 2), (2, 1): (1, 3)}) == 2
    assert count_merges([1, 1, 1], {(1, 1): (0, 2), (1, 2): (1, 3)}) == 1
    assert count_merges([], {}) == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_tokenizers_library(spark, name):
    rng = random.Random(3)
    chars = "".join(EDGE_CASE_TEXTS[1:])
    random_texts = ["".join(rng.choices(chars, k=60)) for _ in range(300)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *random_texts,
        generate_prose("long", 3000),
        "ab" * 30_000,
    ]
    docs_df = create_documents_df(
        spark, [(None, text) for text in texts], n_tokens="clashes"
    )
    reference_tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    assert [
        row.n_tokens
        for row in count_tokens(docs_df, get_vocabulary_path(name)).collect()
    ] == [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    ]
    assert count_tokens(docs_df.limit(0), get_vocabulary_path(name)).collect() == []


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(
        Path(get_vocabulary_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="add_prefix_space"):
        count_tokens(create_documents_df(spark, []), str(tmp_path / "tokenizer.json"))
