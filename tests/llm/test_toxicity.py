"""Tests for detecting injected words and phrases in held-out texts and for per-language threshold calibration."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests.llm.corpus import (
    assert_columns_preserved,
    count_rows,
    create_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
    random_words,
)
from weekcast.llm import queries, text_cnn, toxicity
from weekcast.llm.toxicity import (
    fit_toxicity,
    flag_toxic,
    calibrate_language_thresholds,
    score_toxicity,
)
from weekcast.sources.tables import create_small_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Nonsense words used as placeholders for insults.
TOXIC_WORDS = ["zork", "quux", "wumpus"]


def make_text_with_insert(seed: int, phrase: str = "", n_words: int = 80) -> str:
    words = random_words(seed, n_words)
    words.insert(random.Random(seed).randint(0, n_words), phrase)
    return " ".join(words)


def make_labelled_examples(seeds: range) -> tuple[list[str], np.ndarray]:
    labels = np.array([seed % 5 == 0 for seed in seeds], int)
    return [
        make_text_with_insert(seed, TOXIC_WORDS[seed % 3] * label)
        for seed, label in zip(seeds, labels, strict=True)
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_examples(range(500))
    edge_case_labels = [
        (9000, 0),
        (9001, None),
        (None, 1),
        (9003, 0),
        (9003, 0),
        (9004, 7),
        (123456, 1),
    ]
    labels_df = create_small_dataframe(
        spark, [*enumerate(labels.tolist()), *edge_case_labels], LABELS_SCHEMA
    )
    return fit_toxicity(
        create_documents_df(spark, make_document_rows(texts) + edge_case_rows()),
        labels_df,
    )


def test_classifies_held_out_texts(model):
    texts, labels = make_labelled_examples(range(1000, 1300))
    assert (
        (model.probabilities([text.encode() for text in texts]) >= 0.5) == labels
    ).mean() >= 0.99


def test_detects_toxic_word_at_end_of_long_text(model):
    clean_score, toxic_score = model.probabilities(
        [random_text(1, 50_000).encode(), f"{random_text(1, 50_000)} ZORK!".encode()]
    )
    assert clean_score < 0.5 < toxic_score


def test_batched_scores_match_per_text_forward_pass(model, monkeypatch):
    monkeypatch.setattr(text_cnn, "SLICE_WORDS", 7)
    texts = [
        b"",
        b"zork",
        make_text_with_insert(1).encode(),
        b"",
        make_text_with_insert(2, "quux").encode(),
        b"ab cd",
    ]
    expected = []
    for text in texts:
        embedded = model.embeddings[text_cnn.compute_embedding_indices([text])[0]].sum(
            axis=0
        )
        activations = [
            model.filters @ embedded[start : start + 3].ravel()
            for start in range(len(embedded) - 2)
        ]
        top_k = np.sort(activations, axis=0)[::-1][: text_cnn.POOLING_TOP_K].T
        logit = (
            np.maximum(top_k + model.filter_bias, 0)
            * model.weights[:, : len(activations)]
        ).sum() + model.bias
        expected.append(1 / (1 + np.exp(-logit)))
    assert_allclose(model.probabilities(texts), expected, atol=1e-5)


def test_wider_filters_learn_word_order():
    labels = np.arange(900) % 2
    texts = [
        make_text_with_insert(seed, "you zork" if label else "zork you", 12).encode()
        for seed, label in enumerate(labels)
    ]
    trained_model = text_cnn.train(texts[:700], labels[:700], base_rate=0.5)
    assert (
        (trained_model.probabilities(texts[700:]) >= 0.5) == labels[700:]
    ).mean() >= 0.95


def test_distinguishes_single_from_repeated_occurrences():
    labels = np.arange(900) % 2
    texts = [
        " ".join(
            make_text_with_insert(
                3 * seed + part, "zork" if label or part == 1 else "", 9
            )
            for part in range(3)
        ).encode()
        for seed, label in enumerate(labels)
    ]
    trained_model = text_cnn.train(texts[:700], labels[:700], base_rate=0.5)
    assert (
        (trained_model.probabilities(texts[700:]) >= 0.5) == labels[700:]
    ).mean() >= 0.95


def test_scores_all_edge_case_rows(spark, model):
    result_df = score_toxicity(create_documents_df(spark, edge_case_rows()), model)
    scores = {row.text: row.score for row in result_df.collect()}
    assert result_df.count() == len(edge_case_rows()) and all(
        0 <= score < 0.5 for score in scores.values()
    )
    assert scores[None] == scores[""]
    assert_columns_preserved(result_df, "score")


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda texts, labels, base_rate, seed: (texts, labels)
    )
    texts, labels = make_labelled_examples(range(500))
    docs_df = create_documents_df(spark, make_document_rows(texts))
    labels_df = create_small_dataframe(spark, enumerate(labels.tolist()), LABELS_SCHEMA)
    sampled_texts, sampled_labels = fit_toxicity(docs_df, labels_df, sample_rows=40)
    assert (len(sampled_texts), sampled_labels.sum()) == (40, 10)
    assert (
        4000
        < sum(map(len, fit_toxicity(docs_df, labels_df, sample_bytes=5000)[0]))
        <= 5000
    )


def test_empty_training_set_predicts_base_rate_and_flags_nothing(spark):
    empty_docs_df = create_documents_df(spark, [])
    empty_labels_df = create_small_dataframe(spark, [], LABELS_SCHEMA)
    untrained_model = fit_toxicity(empty_docs_df, empty_labels_df)
    assert_allclose(untrained_model.probabilities([b"", b"zork"]), 0.1, rtol=1e-6)
    scored_df = score_toxicity(empty_docs_df, untrained_model)
    assert flag_toxic(
        scored_df, calibrate_language_thresholds(scored_df, empty_labels_df)
    ).isEmpty()


def test_calibration_selects_optimal_threshold_nearest_default_per_language(spark):
    scores_by_lang = {
        "timid": (0.1, 0.25),
        "bold": (0.75, 0.9),
        "fair": (0.0, 1.0),
        None: (0.1, 0.25),
    }
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
        for _ in range(10)
    ]
    rows += [("rare", 0.2, 1), ("rare", 0.1, 0)]
    schema = "doc_id long, lang string, score double, toxic int"
    scored_df = create_small_dataframe(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    flagged_df = flag_toxic(
        scored_df, calibrate_language_thresholds(scored_df, scored_df)
    )
    assert set(
        count_rows(flagged_df.where("toxic = 1"), "lang", "threshold", "flagged")
    ) == {
        ("timid", 0.25, True),
        ("bold", 193 / 256, True),
        ("fair", 0.5, True),
        ("rare", 0.5, False),
        (None, 0.5, False),
    }
    assert flagged_df.where("toxic = 0 AND flagged").isEmpty()


def test_query_ignores_held_out_labels_and_document_metadata(
    spark, given_data, tmp_path
):
    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{given_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels_pdf.assign(
        toxic=labels_pdf.toxic.mask(is_held_out, 1 - labels_pdf.toxic)
    ).to_parquet(tmp_path / "labels.parquet")
    docs_pdf.assign(lang="xx", source="elsewhere").to_parquet(
        tmp_path / "documents.parquet"
    )

    result_pdf = queries.toxicity_scores(spark, given_data).orderBy("doc_id").toPandas()
    altered_pdf = queries.toxicity_scores(spark, tmp_path).orderBy("doc_id").toPandas()
    assert_allclose(altered_pdf.score, result_pdf.score, atol=1e-6)
    eval_pdf = labels_pdf.merge(result_pdf)
    assert len(result_pdf) == len(docs_pdf) and list(eval_pdf.held_out) == list(
        is_held_out
    )
    assert list(result_pdf.predicted) == list(result_pdf.score >= 0.5)
    assert (eval_pdf.predicted == eval_pdf.toxic)[eval_pdf.held_out].mean() > 0.9
