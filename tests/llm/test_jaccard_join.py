"""Tests that the Jaccard similarity join produces the same components as an all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    count_rows,
    create_documents_df,
    apply_random_edits,
    make_document_rows,
    edge_case_rows,
    random_text,
    random_words,
)
from tests.support import assert_same_rows, run_sql
from weekcast.llm import queries, queries_sql
from weekcast.llm.count_tree import CountTree, meets_jaccard_threshold, spanning_links
from weekcast.llm.jaccard_join import drop_near_duplicates, similarity_components
from weekcast.llm.shingles import SignatureGenerator


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from(["1/2", "4/5", "17/20", "1"]),
    st.integers(0, 99),
)
def test_sets_at_threshold_share_signature(n_shared, split_ratio, threshold, seed):
    threshold = Fraction(threshold)
    rng = np.random.default_rng(seed)
    n_different = int(n_shared / threshold) - n_shared
    tokens = rng.integers(0, 2**64, n_shared + n_different, np.uint64)
    split_index = int(split_ratio * n_different)
    left = np.sort(tokens[: split_index + n_shared])
    right = np.sort(tokens[split_index:])
    generator = SignatureGenerator(threshold)
    frequent = np.sort(
        np.concatenate(
            [signatures[:: 1 + seed % 3] for signatures, _, _ in generator.groups(left)]
        )
    )
    for demoted in (frequent[:0], frequent):
        assert set(generator.signatures(left, demoted)) & set(
            generator.signatures(right, demoted)
        )


def test_count_tree_search_matches_linear_scan():
    rng = np.random.default_rng(0)
    threshold = Fraction(4, 5)
    points = rng.poisson(6, (30, 8))[rng.integers(0, 30, 700)] + rng.integers(
        0, 3, (700, 8)
    )
    sizes = points.sum(axis=1)
    tree = CountTree(points, sizes, np.arange(700))
    assert len(tree.levels) == 3
    for point, size in zip(points[:50], sizes, strict=False):
        expected = np.flatnonzero(
            meets_jaccard_threshold(
                np.minimum(points, point).sum(axis=1), sizes + size, threshold
            )
        )
        assert sorted(
            tree.search(point, size, threshold, lambda members: members >= 0)
        ) == list(expected)


@pytest.mark.parametrize("seed", range(5))
def test_spanning_links_meet_threshold_and_preserve_components(seed):
    rng = random.Random(seed)
    threshold = Fraction(17, 20)
    sets = [
        set(rng.sample(range(base, base + 40), rng.randint(30, 38)))
        for base in rng.choices([0, 10, 99], k=150)
    ]
    indices = np.arange(150)
    pairs = brute_force.find_similar_pairs(sets, threshold)
    edges = list(
        spanning_links(
            [np.array(sorted(tokens), np.uint64) for tokens in sets],
            indices,
            indices,
            indices,
            threshold,
        )
    )
    assert {tuple(sorted(edge)) for edge in edges} <= set(pairs) and len(edges) < 150
    assert brute_force.groups(150, edges) == brute_force.groups(150, pairs)


def near_duplicate_edge_cases() -> list[tuple]:
    base_text = random_text(1, 150)
    shared_prefix = random_text(2, 70)
    words = random_words(3, 400)
    texts = [
        *(apply_random_edits(base_text, seed, seed % 6) for seed in range(120)),
        *(
            f"{shared_prefix} {random_text(100 + seed, 4 + seed % 30)}"
            for seed in range(60)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 7)),
        *(" ".join(random_words(8, n_words)) for n_words in (20, 23)),
        *(" ".join(random_words(9, n_words)) for n_words in (19, 22)),
        *[base_text.upper().replace(" ", "\t\n")] * 200,
        *("a b", "A  B", "a b c", "b a", "a b a b a b", "a b a b a b a b", "é", "É"),
    ]
    random.Random(0).shuffle(texts)
    long_near_duplicate = (
        7777,
        apply_random_edits(random_text(7, 60_000), 1, 500),
        "en",
        "a",
    )
    return [
        *make_document_rows(texts),
        *edge_case_rows(),
        (None, base_text, None, None),
        long_near_duplicate,
    ]


@pytest.mark.parametrize(
    ("size", "threshold", "block_shingles"), [(4, "0.85", 1_000_000), (5, "0.8", 6000)]
)
def test_components_match_brute_force(spark, size, threshold, block_shingles):
    rows = near_duplicate_edge_cases()
    result = similarity_components(
        create_documents_df(spark, rows), size, float(threshold), block_shingles
    )
    assert count_rows(result, *result.columns) == brute_force.components(
        rows, size, Fraction(threshold)
    )


def test_keeps_one_document_per_component(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (5, other_text),
        (8, ""),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, [(*row, "en", "a") for row in rows])
    )
    assert count_rows(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        [rows[1], *rows[4:]], 1
    )
    assert_columns_preserved(deduplicated_df)


def test_empty_input(spark):
    assert similarity_components(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, given_data):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_COMPONENTS, given_data)
    assert_same_rows(queries.near_duplicate_components(spark, given_data), expected)
