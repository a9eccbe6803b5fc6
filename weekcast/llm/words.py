"""Splitting and hashing the words of many texts at once, inside a task."""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from weekcast.llm.arrays import (
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER_64,
    sliding_int_view,
    mix64,
    concat_ranges,
)

CHUNK_BYTES = 1 << 18
SPACE = ord(" ")


def build_translation_table(separators: Iterable[int]) -> bytes:
    """A byte translation that lower-cases A-Z and turns the separators into spaces."""
    gaps = bytes(separators)
    return bytes.maketrans(
        string.ascii_uppercase.encode() + gaps,
        string.ascii_lowercase.encode() + b" " * len(gaps),
    )


NOT_WHITESPACE = build_translation_table(string.whitespace.encode())
LETTERS_AND_DIGITS = build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)
LETTERS = build_translation_table(
    code for code in range(128) if not chr(code).isalpha()
)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Whole texts as bytes, null as empty, in lists small enough for their arrays to stay in the processor's cache."""
    chunk, size = [], 0
    for text in texts.cast(pa.large_binary()):
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1]) + 1
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def make_text_udf(
    prepare: Callable[[], Callable[[list[bytes]], Iterable]], returns: str
) -> Callable[..., Column]:
    """A column function of a text. ``prepare`` runs once in a task; what it gives maps a chunk to a value per text."""
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = prepare()
        for texts in batches:
            parts = [
                pa.array(list(compute(chunk)), arrow_kind)
                for chunk in iter_text_chunks(texts)
            ]
            yield pa.chunked_array(parts, arrow_kind).combine_chunks()

    # Marked so that the optimizer never copies the call into a filter and runs it twice.
    return F.arrow_udf(apply, kind).asNondeterministic()


def compute_ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes, by the place of the first."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, size):
        combined *= HASH_MULTIPLIER_64
        combined += hashes[step : step + count]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """The words of several texts. Those of text i are numbered ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], alphabet: bytes) -> "Words":
        """Split texts where the alphabet has a space."""
        data = b" ".join([b"", *texts, b" " * 8]).translate(alphabet)
        in_word = np.frombuffer(data, np.uint8) != SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def heads(self, n_bytes: int) -> np.ndarray:
        """The first bytes of each word, eight at most, as a number."""
        return (
            sliding_int_view(self.data)[self.starts]
            & LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, n_bytes)]
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads(8)) + lengths.astype(np.uint64) * HASH_MULTIPLIER_64
        long = np.flatnonzero(lengths > 8)
        n_more = (lengths[long] - 1) // 8
        word = np.repeat(long, n_more)
        step = 8 * concat_ranges(np.ones_like(n_more), n_more)
        more = (
            sliding_int_view(self.data)[self.starts[word] + step]
            & LOW_BYTE_MASKS[np.minimum(lengths[word] - step, 8)]
        )
        np.add.at(
            hashes,
            word,
            mix64(mix64(more) + step.astype(np.uint64) * HASH_MULTIPLIER_64),
        )
        return mix64(hashes)

    def spaced(self, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """The words' places and the texts' bounds in a row that leaves ``gap`` empty places after each text."""
        bounds = self.bounds + gap * np.arange(len(self.bounds))
        return concat_ranges(bounds[:-1], self.counts), bounds

    def phrase(self, first: int, size: int) -> bytes:
        """Consecutive words, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[first] : self.ends[first + size - 1]].split()
        )
