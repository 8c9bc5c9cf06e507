"""Test sentence-span deduplication against a brute-force search of all contiguous spans."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from starmill.llm.substrings import remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_words,
    generate_prose,
)


def reference_deduplicate_substrings(
    corpus: list[list[str]], min_sentences: int, min_words: int
) -> list[str]:
    seen_spans, cleaned_texts = set(), []
    for sentences in corpus:
        duplicate_indices = set()
        for start, end in combinations(range(len(sentences) + 1), 2):
            span = "".join(sentences[start:end])
            if end - start >= min_sentences and len(span.split()) >= min_words:
                duplicate_indices.update(
                    range(start, end) if span in seen_spans else ()
                )
                seen_spans.add(span)
        cleaned_texts.append(
            "".join(
                sentence
                for index, sentence in enumerate(sentences)
                if index not in duplicate_indices
            )
        )
    return cleaned_texts


def test_removes_exactly_the_previously_seen_spans(spark, scattered):
    rng = random.Random(6)
    sentence_pool = [
        f"é{generate_prose(seed, 1, rng.randint(1, 9))} " for seed in range(9)
    ]
    corpus = [rng.choices(sentence_pool, k=rng.randint(0, 14)) for _ in range(150)]
    rows = rng.sample(list(enumerate(map("".join, corpus))), len(corpus))
    cleaned_df = remove_repeated_spans(
        create_documents_df(spark, rows), min_sentences=3, min_words=12
    )
    assert collect_by_id(cleaned_df, "text") == dict(
        enumerate(reference_deduplicate_substrings(corpus, 3, 12))
    )


def test_detects_duplicate_passages_despite_case_whitespace_and_missing_punctuation(
    spark,
):
    passage = generate_prose("passage", 7)
    unpunctuated_text = " ".join(generate_words("run-on", 80))
    texts = [
        f"{generate_prose(0, 2)} {passage}\n{unpunctuated_text}",
        f"Né.\n{passage.upper().replace(' ', '  ')} End.",
        f"Some start {unpunctuated_text} and an end",
        f"{generate_prose(3, 2)} {generate_prose('passage', 2)}",
    ]
    result = collect_by_id(
        remove_repeated_spans(create_documents_df(spark, enumerate(texts))),
        "text",
        "n_bytes_removed",
        "removed_spans",
    )
    assert result[0] == (texts[0], 0, []) and result[3] == (texts[3], 0, [])
    end = len(texts[1].encode()) - len("End.")
    assert result[1] == ("Né.\nEnd.", end - 5, [(5, end)])
    assert (
        result[2][1] > 0.6 * len(unpunctuated_text)
        and result[2][0].startswith("Some start")
        and result[2][0].endswith("and an end")
    )


def test_handles_edge_case_rows(spark):
    text = generate_prose("copied", 5)
    long_text = generate_prose("long", 20_000)
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS * 2, start=10)]
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, text),
        (3, f"{long_text} {long_text}"),
        *edge_case_rows,
    ]
    cleaned_df = remove_repeated_spans(
        create_documents_df(spark, rows, start="clashes", removed_spans="clashes")
    )
    assert Counter(cleaned_df.select("doc_id", "text").collect()) == Counter(
        [
            (1, text),
            (1, text),
            (None, ""),
            (2, ""),
            (3, f"{long_text} "),
            *edge_case_rows,
        ]
    )
