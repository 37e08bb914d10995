"""Cached byte-level BPE encoding that matches the ``tokenizers`` library exactly but runs faster.

A byte-level BPE tokenizer first splits text with a fixed regex into runs of letters, digits,
symbols or whitespace, and never merges across a split. No run contains whitespace after a
non-whitespace character, or a symbol after a letter or digit. The regex has no lookbehind, and uses
lookahead only after whitespace. At those two kinds of position, called *stable boundaries*,
encoding each side separately and concatenating the ids is therefore always equivalent to encoding
the whole text.

Tasks split text into words at stable boundaries and call the library only on cache misses.
"""

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from claimlake.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    span_hashes,
    to_binary,
)
from claimlake.llm.texts import select_id_and_bytes

ENCODE_BYTES = 2 << 20

_REMEMBERED_BYTES = 16 << 20
_CACHE_SLOTS = 1 << 22
_BYTES_PER_CALL = 1 << 12


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return str(Path(folder, name))


def sanitise_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` as bytes, replacing invalid UTF-8 with U+FFFD."""
    return select_id_and_bytes(
        docs.select("doc_id", make_valid_utf8("text").alias("text"))
    )


def _has_stable_boundaries(spec: dict) -> bool:
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    return (
        spec.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not spec["model"].get("dropout")
        and not spec["model"].get("end_of_word_suffix")
        and not spec["model"].get("continuing_subword_prefix")
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    )


def _stable_boundary_table(special_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs that have a stable boundary between them."""
    whitespace = (
        chr(code) for code in range(0x3001) if chr(code).isspace() or code == 0x180E
    )
    is_stable = np.zeros((256, 256), bool)
    is_stable[:, list(b" \t\n\r")] = True
    is_stable[[char.encode()[-1] for char in whitespace]] = False
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    is_stable[np.ix_(alphanumeric, list(string.punctuation.encode()))] = True
    for token in special_tokens:
        is_stable[list(token[:-1]), list(token[1:])] = False
    return is_stable.ravel()


class CachingEncoder:
    """A tokenizer with a bounded cache of token ids per word."""

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        special_tokens = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._token_bytes[list(special_tokens)] = list(
            map(len, special_tokens.values())
        )
        self._stable = _stable_boundary_table(list(special_tokens.values()))
        # Each slot holds the index of the latest word hashed to it. Index 0 is an empty sentinel
        # that never matches a real word.
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        self._words = pa.array([b""])
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(2, np.int64)

    def byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's start byte offset in the decoded text, followed by the end offset."""
        return lengths_to_offsets(self._token_bytes[ids])

    def stable_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the interior byte offsets that no token can span in any context."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._stable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return is_boundary

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, ending each text with ``end_id`` if given."""
        data, text_bounds = from_binary(texts, np.uint8)
        is_boundary = self.stable_boundaries(data)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        id_chunks = [np.empty(0, np.uint32)]
        token_counts = np.empty(len(word_bounds) - 1, np.int64)
        for word_slice in batch_slices(word_bounds, ENCODE_BYTES):
            bounds = word_bounds[word_slice.start : word_slice.stop + 1]
            cache_indices = self._numbers_of(
                to_binary(data[bounds[0] : bounds[-1]], bounds - bounds[0])
            )
            starts = self._offsets[cache_indices]
            token_counts[word_slice] = self._offsets[cache_indices + 1] - starts
            id_chunks.append(self._ids[concat_ranges(starts, token_counts[word_slice])])
        ids = np.concatenate(id_chunks)
        offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(word_bounds, text_bounds)
        ]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, inserting any words that are not cached."""
        while self._words.nbytes > _REMEMBERED_BYTES:
            self._forget_later_half()
        dict_array = words.dictionary_encode()
        data, bounds = from_binary(dict_array.dictionary, np.uint8)
        slots = span_hashes(data, bounds[:-1], np.diff(bounds)) % _CACHE_SLOTS
        cache_indices = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(cache_indices), dict_array.dictionary)
        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        cache_indices[misses] = self._slots[slots[misses]] = len(
            self._words
        ) + np.arange(len(misses))
        self._remember(dict_array.dictionary.take(misses))
        return cache_indices[dict_array.indices.to_numpy()]

    def _remember(self, words: pa.Array) -> None:
        """Encode and cache new words. Words separated by a stable boundary are sent as one text."""
        data, bounds = from_binary(words, np.uint8)
        text_bounds = bounds[~self.stable_boundaries(data)[bounds]]
        texts = to_binary(data, text_bounds).cast(pa.string()).to_pylist()
        ids = []
        for text_slice in batch_slices(text_bounds, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[text_slice], add_special_tokens=False
            )
            for encoding in encodings:
                ids += encoding.ids
        ids = np.array(ids, np.uint32)
        end_offsets = len(self._ids) + np.searchsorted(
            self.byte_offsets(ids), bounds[1:]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._offsets = np.append(self._ids, ids), np.append(
            self._offsets, end_offsets
        )

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached first."""
        num_retained = len(self._words) // 2
        self._words, self._offsets = (
            self._words[:num_retained],
            self._offsets[: num_retained + 1],
        )
        self._ids = self._ids[: self._offsets[-1]]
        self._slots[self._slots >= num_retained] = 0


class BroadcastTokenizer:
    """A vocabulary file read once on the driver and broadcast, so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str):
        spec_json = Path(path).read_text("utf-8")
        spec = json.loads(spec_json)
        if not _has_stable_boundaries(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        added_token_ids = (token["id"] for token in spec["added_tokens"])
        self.highest_id = max(*spec["model"]["vocab"].values(), *added_token_ids)
        self._shared = spark.sparkContext.broadcast({"spec": spec_json})

    def encoder(self) -> CachingEncoder:
        """Return this process's encoder, cached in the broadcast value for reuse across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["spec"])
        return state["encoder"]
