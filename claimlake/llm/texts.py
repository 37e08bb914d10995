"""Documents as columns, and as blocks of bytes and words inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, substring, unhex

from claimlake.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    batch_slices,
    span_hashes,
)

BLOCK_BYTES = 1 << 20
PASSAGE_CHARACTERS = 1 << 18

# For each byte value, whether it can be part of a word.
NON_WHITESPACE_BYTES = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC_BYTES = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)


def text_bytes(text: Column | str = "text") -> Column:
    """The UTF-8 bytes of a text; none for null."""
    return coalesce(text, lit("")).cast("binary")


def digest(content: Column) -> Column:
    """Sixteen bytes that stand for ``content`` in joins and aggregations."""
    return unhex(substring(sha2(content, 256), 1, 32))


def select_id_and_bytes(docs: DataFrame, *more: Column) -> DataFrame:
    """Just ``doc_id``, the bytes of ``text`` and ``more``, so that no other column can clash."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, text_bytes().alias("text"), *more)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of whole rows with about ``limit`` bytes of ``text`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for rows in batch_slices(lengths_to_offsets(lengths), limit):
            yield batch[rows]


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """The rows of a binary column as strings, one at a time."""
    return (text.as_py().decode("utf-8", "replace") for text in texts)


def split_passages(text: str, overlap: int = 0) -> Iterator[str]:
    """Consecutive parts that cover a text, which bound the memory that a very long one needs."""
    for start in range(0, max(len(text), 1), PASSAGE_CHARACTERS):
        yield text[start : start + PASSAGE_CHARACTERS + overlap]


def character_ngrams(words: list[str], longest: int) -> Iterator[np.ndarray]:
    """32-bit hashes, best in their high bits, of the 1- to ``longest``-grams of spaced words."""
    characters = np.frombuffer(
        " ".join(["", *words, ""]).encode("utf-32-le"), np.uint32
    )
    hashes = np.ones(len(characters) + 1, np.uint32)
    for size in range(longest):
        hashes = (hashes[:-1] ^ characters[size:]) * np.uint32(0x9E3779B1)
        yield hashes


class Words(NamedTuple):
    """The words of a block of texts, with A to Z in lower case."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, however long."""
        return span_hashes(self.data, self.starts, self.lengths)


def find_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """The longest runs of ``word_bytes`` in each text; ``offsets`` tells whose they are."""
    data, bounds = from_binary(texts, np.uint8)
    lowered = data.tobytes().lower()
    inside = np.frombuffer(lowered.translate(word_bytes), bool)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[bounds] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    lengths = np.flatnonzero(inside & ~joined[1:]) + 1 - starts
    offsets = np.searchsorted(starts, bounds)
    return Words(np.frombuffer(lowered, np.uint8), inside, starts, lengths, offsets)
