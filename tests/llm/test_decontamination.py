"""Tests that decontamination detects word-for-word benchmark matches with no false positives."""

from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    count_rows,
    create_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
)
from tests.support import assert_same_rows, run_sql
from weekcast.llm import decontamination, queries, queries_sql
from weekcast.llm.decontamination import (
    contamination_report,
    remove_contaminated_spans,
    drop_contaminated,
)
from weekcast.sources.tables import create_small_dataframe

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    (10, "One two three four."),
    (9, "two three four five"),
    (9, "Café olé"),
    (None, "nameless"),
    (3, None),
    (4, "?"),
]
TEXTS = [
    "é ONE, two;\nthree four five! six, one two three",
    "one two four three",
    "ends with one two",
    "three begins CAFÉ OLÉ",
    f"{random_text(1, 50_000)} Café olé",
    "a nameless thing",
]
ROWS = [
    *make_document_rows(TEXTS),
    *[(None, "one two three", None, None)] * 300,
    *edge_case_rows(),
]


@pytest.fixture
def benchmark(spark):
    return create_small_dataframe(spark, BENCHMARK_ITEMS * 2, BENCHMARK_SCHEMA)


def test_query_matches_reference_sql(spark, given_data):
    expected = run_sql(queries_sql.BENCHMARK_CONTAMINATION, given_data)
    assert expected.contaminated.any()
    assert_same_rows(queries.benchmark_contamination(spark, given_data), expected)


@pytest.mark.parametrize(("max_hashes", "sieve_bits"), [(1000, 28), (0, 6)])
def test_matches_are_exact_even_with_saturated_prefilter(
    spark, benchmark, monkeypatch, max_hashes, sieve_bits
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", sieve_bits)
    report = contamination_report(
        create_documents_df(spark, ROWS),
        benchmark,
        window_words=3,
        max_hashes=max_hashes,
    )
    assert count_rows(report, "doc_id", "n_words") == Counter(
        (row[0], len(brute_force.split_words(row[1]))) for row in ROWS
    )
    contaminated_rows = report.filter("n_hit > 0 OR size(items) > 0").collect()
    assert Counter(
        (row.doc_id, row.n_hit, *row["items"], len(row.spans))
        for row in contaminated_rows
    ) == {
        (0, 8, "10", "9", 2): 1,
        (4, 2, "9", 1): 1,
        (5, 1, 1): 1,
        (None, 3, "10", 1): 300,
    }


def test_removes_contaminated_spans(spark, benchmark):
    result = remove_contaminated_spans(
        create_documents_df(spark, ROWS), benchmark, window_words=3
    )
    cleaned_texts = {
        TEXTS[0]: "é ! six, ",
        TEXTS[4]: f"{random_text(1, 50_000)} ",
        TEXTS[5]: "a  thing",
        "one two three": "",
    }
    assert count_rows(result, "doc_id", "text") == Counter(
        (row[0], cleaned_texts.get(row[1], row[1])) for row in ROWS
    )
    assert_columns_preserved(result)


def test_drops_contaminated_documents(spark, benchmark):
    result = drop_contaminated(
        create_documents_df(spark, ROWS), benchmark, window_words=3
    )
    assert count_rows(result, "doc_id", "text", "lang", "source") == Counter(
        ROWS[1:4] + edge_case_rows()
    )
    assert_columns_preserved(result)


def test_empty_inputs(spark, benchmark):
    assert contamination_report(create_documents_df(spark, []), benchmark).isEmpty()
    report = contamination_report(
        create_documents_df(spark, make_document_rows(["a b"])),
        create_small_dataframe(spark, [], BENCHMARK_SCHEMA),
    )
    assert report.collect() == [(0, 2, 0, [], [])]
