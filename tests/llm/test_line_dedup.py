"""Tests that lines are removed based on their exact distinct site count, regardless of sketch precision."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    count_rows,
    create_documents_df,
    edge_case_rows,
    random_text,
)
from tests.support import assert_same_rows, run_sql
from weekcast.llm import queries, queries_sql
from weekcast.llm.line_dedup import remove_boilerplate


def test_query_matches_reference_sql(spark, given_data):
    expected = run_sql(queries_sql.BOILERPLATE_FREE_TEXTS, given_data)
    assert expected.n_removed.sum() > 0
    assert_same_rows(queries.boilerplate_free_texts(spark, given_data), expected)


def test_removes_lines_by_distinct_site_count_and_preserves_edge_case_rows(spark):
    rows = [
        (1, "Menu\nown one\n\nfooter", "en", "a"),
        (2, " Menu\t\r\nfooter\n\nMenu", "en", "b"),
        (3, "Menu", "en", ""),
        (None, "footer\nMenu\nmenu\n", "en", None),
        *[(4, "footer\nMenu", "en", "a")] * 300,
    ]
    result = remove_boilerplate(
        create_documents_df(spark, rows + edge_case_rows()), min_sites=3
    )
    expected = Counter(
        {(1, "own one\n\nfooter", 4, 1), (2, "footer\n", 4, 2), (3, "", 1, 1)}
    )
    expected += {(None, "footer\nmenu\n", 4, 1): 1, (4, "footer", 2, 1): 300}
    expected += Counter(
        (row[0], row[1], 0 if row[1] is None else row[1].count("\n") + 1, 0)
        for row in edge_case_rows()
    )
    assert count_rows(result, "doc_id", "text", "n_lines", "n_removed") == expected
    assert_columns_preserved(result, "n_removed")


@pytest.mark.parametrize("sketch_bits", [7, 12])
def test_site_counts_are_exact_near_threshold(spark, sketch_bits):
    site_counts = [1, 100, *range(590, 611), 1500]
    rows = [
        (
            site,
            "\n".join(f"on {n}" for n in site_counts if site < n),
            "en",
            f"site{site}",
        )
        for site in range(1500)
    ]
    result = remove_boilerplate(
        create_documents_df(spark, rows), min_sites=600, sketch_bits=sketch_bits
    )
    assert result.filter("doc_id = 0").first().text.split("\n") == [
        f"on {n}" for n in site_counts if n < 600
    ]


def test_spare_copies_preserves_duplicate_bodies_and_removes_boilerplate(spark):
    article = "\n".join(random_text(seed, 20) for seed in range(100, 104))
    bodies = [
        *(random_text(seed, 30) for seed in range(20, 23)),
        article,
        article,
        f"{article}\nown remark",
    ]
    rows = [
        (doc_id, f"Menu\n{body}", "en", f"site{doc_id % 3}")
        for doc_id, body in enumerate(bodies)
    ]
    docs = create_documents_df(
        spark, [*rows * 100, (6, "Menu", "en", "site0"), *edge_case_rows()]
    )
    assert remove_boilerplate(docs, min_sites=3).filter("doc_id = 3").first().text == ""

    result = remove_boilerplate(docs, min_sites=3, spare_copies=True)
    expected = Counter(
        [*enumerate(bodies)] * 100 + [(6, "")] + [row[:2] for row in edge_case_rows()]
    )
    assert count_rows(result, "doc_id", "text") == expected
    assert_columns_preserved(result, "n_removed")


@pytest.mark.parametrize("spare_copies", [False, True])
def test_empty_input(spark, spare_copies):
    assert remove_boilerplate(
        create_documents_df(spark, []), spare_copies=spare_copies
    ).isEmpty()
