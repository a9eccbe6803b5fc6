"""Tokenize documents using a pretrained tokenizer file from the ``tokenizers`` library."""

import contextlib
import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weekcast.llm.words import make_text_udf

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 0

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in its vocabulary.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = SEQUENCE_LENGTH,
    eos_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the result into chunks of at most ``max_length`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Only a document's first chunk can be shorter than ``max_length``.
    Null or empty text yields only ``eos_id``, and invalid UTF-8 is decoded as the replacement character. Duplicate rows
    and rows with null ids get their own chunks; other columns are ignored.

    The tokenizer file is read on the driver and defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer.to_str(), extract_merge_ranks(tokenizer))
    )

    def build_batch_tokenizer() -> Callable[[list[bytes]], Iterator]:
        encode = build_encoder(*tokenizer_broadcast.value)
        return lambda texts: (
            _chunk_token_ids(encode(text.decode(errors="replace")), max_length, eos_id)
            for text in texts
        )

    tokenize_udf = make_text_udf(
        build_batch_tokenizer,
        "array<struct<piece int, start long, length long, ids binary>>",
    )
    return docs.select("doc_id", tokenize_udf("text").alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def extract_merge_ranks(
    tokenizer: Tokenizer,
) -> tuple[dict[bytes, int], list[str]] | None:
    """Return the vocabulary keyed by bytes and the added tokens, or None if token ids cannot serve as merge ranks.

    Requires plain byte-level BPE whose ids increase in merge order and whose tokens each encode to themselves.
    """
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        config["normalizer"]
        or not pre_tokenizer.items() >= required_settings.items()
        or model["type"] != "BPE"
    ):
        return None
    if (
        model["dropout"]
        or model["continuing_subword_prefix"]
        or model["end_of_word_suffix"]
        or model["ignore_merges"]
    ):
        return None
    vocab = model["vocab"]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    base_vocab = {
        token: token_id
        for token, token_id in vocab.items()
        if token not in added_tokens
    }
    merge_ids = [vocab[left + right] for left, right in model["merges"]]
    if merge_ids != sorted(set(merge_ids)) or len(base_vocab) != 256 + len(merge_ids):
        return None
    if any(len(tokenizer.model.tokenize(token)) != 1 for token in base_vocab):
        return None
    byte_decoder = {
        256 + i: byte
        for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
    }
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in base_vocab.items()
    }, added_tokens


def build_encoder(
    tokenizer_json: str, ranks: tuple[dict[bytes, int], list[str]] | None
) -> Callable[[str], np.ndarray]:
    """Build a function that encodes text to the same ids as ``tokenizers``, without adding special tokens.

    Given ``ranks`` from ``extract_merge_ranks``, it uses tiktoken, which is several times faster. It falls back to
    ``tokenizers`` for texts containing an added token or a whitespace run long enough that tiktoken rejects it.
    """
    get_fallback_tokenizer = cache(lambda: Tokenizer.from_str(tokenizer_json))
    fast_encoder = ranks and tiktoken.Encoding(
        "corpus",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks[0],
        special_tokens={},
    )

    def encode(text: str) -> np.ndarray:
        if fast_encoder and not any(added_token in text for added_token in ranks[1]):
            with contextlib.suppress(ValueError):
                return fast_encoder.encode_to_numpy(text, disallowed_special=())
        return np.array(
            get_fallback_tokenizer().encode(text, add_special_tokens=False).ids,
            np.uint32,
        )

    return encode


def _chunk_token_ids(ids: np.ndarray, max_length: int, eos_id: int) -> list[tuple]:
    data = ids.astype("<u4", copy=False).tobytes() + eos_id.to_bytes(4, "little")
    ends = range(len(ids) % max_length + 1, len(ids) + 2, max_length)
    bounds = zip([0, *ends], ends, strict=False)
    return [
        (chunk_idx, start, end - start, data[4 * start : 4 * end])
        for chunk_idx, (start, end) in enumerate(bounds)
    ]
