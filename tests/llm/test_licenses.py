"""Tests that the filtered license join matches a brute-force comparison of every block with every template."""

import random
from collections import Counter
from fractions import Fraction

import pandas as pd
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    count_rows,
    create_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
)
from weekcast.llm import queries
from weekcast.llm.license_templates import PHRASES, TEMPLATES
from weekcast.llm.licenses import block_stride, scan_licenses

BASE_COLUMNS = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"


def base_findings(doc_id, text) -> tuple:
    words = brute_force.split_words(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def brute_force_matches(
    text: str, templates: dict[str, list[str]], threshold: Fraction
) -> list[tuple]:
    words = text.split()
    template_tokens = {
        label: set(texts[0].split()) for label, texts in templates.items()
    }
    stride = block_stride(max(len(texts[0].split()) for texts in templates.values()))
    matches = []
    for start in range(0, max(len(words) - stride, 1), stride):
        overlaps = {
            label: tokens & set(words[start : start + 2 * stride])
            for label, tokens in template_tokens.items()
        }
        candidates = {
            label: tokens
            for label, tokens in overlaps.items()
            if len(tokens) >= threshold * len(template_tokens[label])
        }
        maximal_labels = [
            label
            for label, tokens in candidates.items()
            if not any(tokens < other for other in candidates.values())
        ]
        matches += [
            (start, label, len(candidates[label]) / len(template_tokens[label]))
            for label in sorted(maximal_labels)
        ]
    return matches


@pytest.mark.parametrize("threshold", ["0.5", "0.7", "1"])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(threshold)
    vocabulary = [f"w{i}" for i in range(40)]

    def sample_text(n_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 41)], k=n_words)
        )

    templates = {f"t{size}": [sample_text(size)] for size in range(3, 14)}
    texts = [sample_text(size) for size in range(0, 200, 3)]
    result = sorted(
        scan_licenses(
            create_documents_df(spark, make_document_rows(texts)),
            templates,
            {},
            float(threshold),
        ).collect()
    )
    expected = [
        brute_force_matches(text, templates, Fraction(threshold)) for text in texts
    ]
    assert (
        any(expected) and [list(map(tuple, row.matches)) for row in result] == expected
    )


def test_detects_reworded_and_rewrapped_notice_at_any_offset(spark):
    notice = (
        TEMPLATES["mit"][-1].replace("any person", "anyone").replace(", ", ",\n * ")
    )
    texts = [
        f"{random_text(offset, offset)} {notice} {random_text(1, 50)}"
        for offset in range(0, 130, 7)
    ]
    result = scan_licenses(create_documents_df(spark, make_document_rows(texts)))
    assert count_rows(result, "labels", "base_labels") == {("mit", ""): len(texts)}


def test_phrase_matches_and_labels_with_edge_cases(spark):
    texts = [
        "MIT\nLicense, mit-license; the APACHE license. general public license",
        "permit license, mit licenses, mıt license, mit license, general license mit",
        f"{random_text(1, 30_000)} Licensed under CC BY-NC 4.0.",
    ]
    rows = (
        make_document_rows(texts)
        + [(None, "Released under the MIT License.", None, None)] * 2
        + edge_case_rows()
    )
    result = scan_licenses(create_documents_df(spark, rows))
    assert count_rows(result, *BASE_COLUMNS) == Counter(
        base_findings(*row[:2]) for row in rows
    )
    assert count_rows(
        result.where("labels != '' OR score > 0"), "doc_id", "labels", "score"
    ) == {
        (0, "apache,gpl,mit", 0.0): 1,
        (2, "cc-by-nc", 1.0): 1,
        (None, "mit", 1.0): 2,
    }


def test_empty_input(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_query_detects_notices_in_sample_documents(spark, given_data):
    docs = pd.read_parquet(f"{given_data}/documents.parquet")
    result = queries.license_findings(spark, given_data)
    assert count_rows(result, *BASE_COLUMNS) == Counter(
        map(base_findings, docs.doc_id, docs.text)
    )
    expected_ids = docs.doc_id[docs.text.str.contains("License|rights reserved")]
    assert {row.doc_id for row in result.where("score > 0").collect()} == set(
        expected_ids
    )
