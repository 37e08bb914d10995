"""HyperMinHash sketches of shingle sets (Yu and Weber, IEEE TKDE 2022).

The leading bits of a shingle's hash select a bucket. Each bucket's minimum hash is compressed into
a 16-bit register that stores only the number of leading zeros and the first bits of the mantissa.
An empty bucket has a register value of 0.
"""

import numpy as np
import pyarrow as pa

from claimlake.llm.arrays import (
    changes,
    splitmix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from claimlake.llm.texts import NON_WHITESPACE_BYTES, find_words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_FRACTION_BITS = 52


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, and per-text offsets.

    A text with fewer than ``shingle_size`` words has one shingle, and a text without words has none.
    """
    words = find_words(texts, NON_WHITESPACE_BYTES)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for position in range(shingle_size):
        hashes = splitmix64(hashes + padded_hashes[position : position - shingle_size])
    hashes = hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in zip(offsets, offsets[1:]):
        hashes[start:stop].sort()
    is_distinct = changes(lengths_to_parent_indices(shingle_counts), hashes)
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers for each sorted set of hashes."""
    set_idx = lengths_to_parent_indices(np.diff(offsets))
    bucket = hashes >> np.uint64(64 - BUCKET_BITS)
    is_bucket_min = changes(set_idx, bucket)
    suffix = (
        hashes[is_bucket_min]
        << np.uint64(BUCKET_BITS)
        >> np.uint64(64 - _FRACTION_BITS)
    )
    fraction, bit_length = np.frexp(np.maximum(suffix, 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, BUCKETS), "<u2")
    leading_zeros = _FRACTION_BITS - bit_length
    registers[set_idx[is_bucket_min], bucket[is_bucket_min]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def band_keys(registers: np.ndarray, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Compute one LSH key per band, with one row for each sketch of a non-empty set.

    Sketches are densified first: each empty bucket copies the first non-empty bucket in its own
    fixed random probe order (Shrivastava, ICML 2017). This keeps two small sets from colliding in a
    band more often than their similarity implies.
    """
    tagged_registers = registers.astype(np.uint64) << np.uint64(BUCKET_BITS)
    tagged_registers |= np.arange(BUCKETS, dtype=np.uint64)
    densified = tagged_registers[:, : num_bands * rows_per_band].copy()
    sketch_idx, empty_buckets = np.nonzero(
        registers[:, : num_bands * rows_per_band] == 0
    )
    probe_hashes = splitmix64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    for source_buckets in np.argsort(probe_hashes, axis=1).T:
        if not len(sketch_idx):
            break
        fill_values = tagged_registers[sketch_idx, source_buckets[empty_buckets]]
        densified[sketch_idx, empty_buckets] = fill_values
        sketch_idx = sketch_idx[fill_values < BUCKETS]
        empty_buckets = empty_buckets[fill_values < BUCKETS]
    keys = splitmix64(np.arange(num_bands, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = splitmix64(keys + densified[:, row::rows_per_band])
    return keys.view(np.int64)


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Estimate how many registers of two disjoint sets of these sizes match due to truncation."""
    rate_a = size_a[..., None] / BUCKETS
    rate_b = size_b[..., None] / BUCKETS
    interval_width = 0.5 ** np.arange(1, _FRACTION_BITS + 1)
    prob_none_below = np.exp(-(rate_a + rate_b) * interval_width)
    density = (
        rate_a * rate_b / (rate_a + rate_b) * prob_none_below * (1 - prob_none_below)
    )
    return BUCKETS * (density * interval_width).sum(axis=-1) / (1 << MANTISSA_BITS)


def count_matching_registers(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-empty buckets that match, and the buckets that are non-empty in either sketch."""
    num_occupied = np.add.reduce((a | b) != 0, axis=-1, dtype=np.int16)
    return num_occupied - np.add.reduce(a != b, axis=-1, dtype=np.int16), num_occupied


def estimate_jaccard(
    num_matching: np.ndarray,
    num_occupied: np.ndarray,
    size_a: np.ndarray,
    size_b: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of non-empty sets, corrected for register collisions.

    The counts come from ``count_matching_registers``.
    """
    return (
        np.maximum(num_matching - expected_collisions(size_a, size_b), 0) / num_occupied
    )


def meets_jaccard_threshold(
    a: np.ndarray,
    b: np.ndarray,
    size_a: np.ndarray,
    size_b: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a pairwise mask over ``a`` and ``b`` of Jaccard estimates at or above ``threshold``."""
    num_matching, num_occupied = count_matching_registers(a[:, None], b)
    mask = num_matching >= threshold * num_occupied
    rows, columns = np.nonzero(mask)
    estimates = estimate_jaccard(
        num_matching[mask], num_occupied[mask], size_a[rows], size_b[columns]
    )
    mask[rows, columns] = estimates >= threshold
    return mask
