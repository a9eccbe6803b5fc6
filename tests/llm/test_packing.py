"""Tests that packing preserves each document's token ids and tree packing is nearly as dense as single-task packing."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_columns_preserved,
    count_rows,
    create_documents_df,
    make_document_rows,
    edge_case_rows,
)
from weekcast.llm import queries
from weekcast.llm.packing import assemble_sequences, best_fit, pack_pieces, packing_plan
from weekcast.llm.tokens import (
    DEFAULT_TOKENIZER,
    build_encoder,
    extract_merge_ranks,
    tokenize_and_chunk,
)
from weekcast.sources.tables import create_small_dataframe


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="module")
def encode(tokenizer):
    assert extract_merge_ranks(tokenizer)
    return build_encoder(tokenizer.to_str(), extract_merge_ranks(tokenizer))


def expected_pieces(tokenizer, doc_id, text, capacity: int) -> list[tuple]:
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    pieces = []
    while ids:
        ids, tail = ids[:-capacity], ids[-capacity:]
        pieces.insert(0, (len(ids), len(tail), np.array(tail, "<u4").tobytes()))
    return [(doc_id, index, *piece) for index, piece in enumerate(pieces)]


def assert_contiguous_offsets(packed_pdf: pd.DataFrame, capacity: int) -> None:
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (
        sorted_pdf.offset + sorted_pdf.length == end_offsets
    ).all() and end_offsets.max() <= capacity


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=4)
        | st.sampled_from([" ", "\n", "'s", " ", "the", "12", "<|endoftext|>"])
    )
)
def test_fast_encoder_matches_tokenizer(tokenizer, encode, parts):
    assert (
        encode("".join(parts)).tolist()
        == tokenizer.encode("".join(parts), add_special_tokens=False).ids
    )


def test_fast_encoder_matches_tokenizer_on_unicode_and_long_runs(tokenizer, encode):
    unicode_text = "".join(
        f"{chr(code_point)}'s\n\n"
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    )
    for text in (unicode_text, "\t" * 1_100_000 + "x"):
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_encoder_falls_back_to_tokenizer_without_merge_ranks():
    other_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert extract_merge_ranks(other_tokenizer) is None
    expected = other_tokenizer.encode("Some Text", add_special_tokens=False).ids
    assert (
        build_encoder(other_tokenizer.to_str(), None)("Some Text").tolist() == expected
    )


def test_best_fit_selects_fullest_bin_that_fits():
    assert best_fit([6, 7, 3, 4, 1], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 6, 0])


def test_packing_round_trips_edge_case_rows(spark, tokenizer):
    rows = edge_case_rows() + make_document_rows(
        [" a" * count for count in (510, 511, 512, 1023, 1024)]
    )
    packed_df = pack_pieces(
        tokenize_and_chunk(create_documents_df(spark, rows), max_length=512),
        512,
        items_per_group=100,
    )
    expected = Counter(
        piece for row in rows for piece in expected_pieces(tokenizer, *row[:2], 512)
    )
    assert (
        count_rows(packed_df, "doc_id", "piece", "start", "length", "ids") == expected
    )
    assert_contiguous_offsets(packed_df.toPandas(), 512)

    unpacked = Counter(
        (doc_id, sequence.ids[4 * start : 4 * end])
        for sequence in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids,
            sequence.offsets,
            [*sequence.offsets[1:], 512],
            strict=True,
        )
    )
    assert unpacked == Counter((piece[0], piece[-1]) for piece in expected.elements())


def test_underfilled_bins_are_merged_across_groups(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 20) for _ in range(3000)]
    packed_pdf = pack_pieces(
        create_small_dataframe(spark, zip(lengths), "length int"),
        1000,
        items_per_group=12,
    ).toPandas()
    assert sorted(packed_pdf.length) == sorted(lengths)
    assert_contiguous_offsets(packed_pdf, 1000)
    assert packed_pdf.sequence_id.nunique() <= 1.2 * sum(lengths) / 1000


def test_packing_terminates_on_unmergeable_pieces_and_leaves_invalid_lengths_unassigned(
    spark,
):
    rows = [(length, "", None, None) for length in [*[60] * 50, None, 0, 101]]
    result_df = pack_pieces(
        create_documents_df(spark, rows).withColumnRenamed("doc_id", "length"),
        100,
        items_per_group=5,
    )
    assert count_rows(result_df, "length", "offset") == {
        (60, 0): 50,
        (None, None): 1,
        (0, None): 1,
        (101, None): 1,
    }
    assert_columns_preserved(result_df, "offset")


def test_packing_plan_handles_empty_input(spark):
    assert packing_plan(create_documents_df(spark, [])).isEmpty()


def test_query_packs_documents_near_optimally(spark, given_data, tokenizer):
    docs_pdf = pd.read_parquet(f"{given_data}/documents.parquet")
    result_df = queries.packed_pieces(spark, given_data)
    pieces = [
        piece
        for row in docs_pdf.itertuples()
        for piece in expected_pieces(tokenizer, row.doc_id, row.text, 2048)
    ]
    expected = Counter((*piece[:-1], zlib.crc32(piece[-1])) for piece in pieces)
    assert (
        count_rows(result_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    packed_pdf = result_df.toPandas()
    assert_contiguous_offsets(packed_pdf, 2048)
    assert (
        packed_pdf.sequence_id.nunique()
        <= math.ceil(packed_pdf.length.sum() / 2048) + 1
    )
