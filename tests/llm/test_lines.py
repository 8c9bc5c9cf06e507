"""Test boilerplate removal based on the number of distinct sites containing each line."""

from __future__ import annotations

from collections import Counter

from starmill.llm.lines import find_boilerplate_lines, remove_boilerplate
from tests.llm.corpus import collect_by_id, create_documents_df


def test_removes_only_lines_meeting_min_sites(spark):
    rows = [
        (n, f"own {n}\n  Accept cookies\r\n\ntwo sites {n % 2}", f"site{n}")
        for n in range(3)
    ]
    rows += [(doc_id, "Our shop's footer", "shop") for doc_id in range(10, 60)]
    actual = collect_by_id(
        remove_boilerplate(create_documents_df(spark, rows), min_sites=3),
        "text",
        "n_lines_removed",
    )
    expected = {
        doc_id: (f"own {doc_id}\n\ntwo sites {doc_id % 2}", 1) for doc_id in range(3)
    }
    assert actual == expected | dict.fromkeys(range(10, 60), ("Our shop's footer", 0))


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    site_counts = [5, *range(290, 311), 2000]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site{site}",
        )
        for site in range(2000)
    ]
    boilerplate_rows = find_boilerplate_lines(
        create_documents_df(spark, rows), min_sites=300, precision=7
    ).collect()
    assert sorted(row.n_sites for row in boilerplate_rows if row.exact) == list(
        range(300, 311)
    )
    assert [
        abs(row.n_sites - 2000) < 600 for row in boilerplate_rows if not row.exact
    ] == [True]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {line_number}" for line_number in range(50_000))
    rows = [
        (1, "menu", "a"),
        (2, "menu\nmenu", "b"),
        (2, "menu\nmenu", "b"),
        (2, "other\nmenu", None),
    ]
    rows += [
        (None, f"menu\n{long_text}", None),
        (4, None, "c"),
        (5, "", "d"),
        (6, "nulls", None),
        (7, "nulls", "a"),
    ]
    docs_df = create_documents_df(
        spark,
        [*rows, (8, "nulls", None)],
        line="clashes",
        site="clashes",
        n_lines_removed="clashes",
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=3, keep_first=True)
    assert cleaned_df.columns == docs_df.columns
    assert Counter(
        cleaned_df.select("doc_id", "text", "n_lines_removed").collect()
    ) == Counter(
        [
            (1, "menu", 0),
            (2, "", 2),
            (2, "", 2),
            (2, "other", 1),
            (None, long_text, 1),
            (4, None, 0),
            (5, "", 0),
        ]
        + [(doc_id, "nulls", 0) for doc_id in (6, 7, 8)]
    )
