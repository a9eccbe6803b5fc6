"""Tests that code lengths match a reference PPM coder and identify the language of unseen documents."""

import zlib

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    count_rows,
    create_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
)
from weekcast.llm import language_id, queries
from weekcast.llm.language_id import (
    CodeLengthScorer,
    ContextTree,
    fit_language_model,
    identify_languages,
    filter_identified,
    normalise_text,
)

ALPHABETS = {"aa": "abcdefghij", "bb": "ghijklmnéü"}
TRAINING_TEXTS = {
    lang: [random_text(seed, 150, alphabet) for seed in range(20)]
    for lang, alphabet in ALPHABETS.items()
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (1, text, lang, "a") for lang, texts in TRAINING_TEXTS.items() for text in texts
    ]
    return create_documents_df(
        spark, [*rows, (2, "zzz", None, "a"), (3, None, "cc", "a"), (4, "", "dd", "a")]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_normalise_text_lowercases_and_strips_non_letters():
    assert normalise_text(" Ärger, 12 MAL!\n".encode()) == "ärger mal ".encode()


def test_code_lengths_match_reference_coder(model, monkeypatch):
    monkeypatch.setattr(language_id, "SLICE_BYTES", 50)
    monkeypatch.setattr(language_id, "CACHED_LENGTHS", 256)
    texts = [
        text.encode()
        for text in (
            random_text(99, 40),
            "",
            TRAINING_TEXTS["bb"][0],
            "Xyz 日本 abc",
            "a",
            random_text(99, 40),
        )
    ]
    training_sets = [
        [normalise_text(text.encode()) for text in TRAINING_TEXTS[lang]]
        for lang in model.trees
    ]
    expected = [
        [
            brute_force.ppm_bits(
                train, normalise_text(text), model.order, language_id.TEXT_START
            )
            for train in training_sets
        ]
        for text in texts
    ]
    assert list(model.trees) == ["aa", "bb"]
    assert_allclose(
        CodeLengthScorer(model.order, model.trees).code_lengths(texts)[0],
        expected,
        atol=1e-4,
    )


def test_pruned_tree_respects_node_limit_and_probabilities_sum_to_one(labelled):
    pruned_model = fit_language_model(labelled, max_nodes=1000)
    assert all(100 < len(nodes) <= 500 for nodes, _ in pruned_model.trees.values())
    for context in (b"abcd", b"ab c", b"zzzz", b"zzza"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256, dtype=np.uint64)
        assert np.exp2(
            -ContextTree(*pruned_model.trees["aa"]).code_lengths(
                ngrams, pruned_model.order
            )
        ).sum() == pytest.approx(1)


def test_prediction_uses_full_text_and_handles_edge_cases(spark, model):
    mixed_language_text = (
        f"{random_text(1, 20_000)} {random_text(2, 60_000, ALPHABETS['bb'])}"
    )
    result = identify_languages(
        create_documents_df(
            spark,
            [*make_document_rows([mixed_language_text, "… €"]), *edge_case_rows()],
        ),
        model,
    )
    rows = result.collect()
    assert len(rows) == len(edge_case_rows()) + 2 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        for row in rows
    )
    assert {row.doc_id: row.lang_pred for row in rows}.items() >= {
        0: "bb",
        2**62: "aa",
        9003: "aa",
    }.items()
    assert_columns_preserved(result, "score")


def test_ties_resolve_to_first_language(model):
    identical_trees = dict.fromkeys(["first", "second"], model.trees["aa"])
    assert next(CodeLengthScorer(model.order, identical_trees).guess([b"abc"]))[:2] == (
        "first",
        0.5,
    )


def test_drops_documents_with_unknown_or_undetermined_language(spark, model):
    rows = [
        (1, random_text(50, 60), None, "a"),
        (2, random_text(51, 60), "own", "a"),
        (3, "привет мир " * 20, "aa", "a"),
    ]
    filtered_df = filter_identified(
        create_documents_df(spark, [*rows, (4, None, "aa", "a"), (5, "12", "aa", "a")]),
        model,
    )
    assert count_rows(filtered_df, "doc_id", "lang") == {(1, "aa"): 1, (2, "own"): 1}
    assert_columns_preserved(filtered_df)


def test_empty_inputs(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()
    untrained_result = identify_languages(
        create_documents_df(spark, make_document_rows(["abc"])),
        fit_language_model(create_documents_df(spark, [])),
    )
    assert count_rows(untrained_result, "lang_pred", "score") == {("und", 0.0): 1}


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, given_data, tmp_path
):
    docs = pd.read_parquet(f"{given_data}/documents.parquet")
    is_held_out = docs.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    docs.assign(lang=docs.lang.mask(is_held_out, "leaked")).to_parquet(
        tmp_path / "documents.parquet"
    )
    result = docs.merge(
        queries.language_predictions(spark, tmp_path).toPandas(), validate="1:1"
    )
    assert list(result.held_out) == list(is_held_out) and "leaked" not in set(
        result.lang_pred
    )
    assert (result.lang_pred == result.lang)[is_held_out].mean() >= 0.95
