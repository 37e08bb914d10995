"""Suffix array (SA-IS) and permuted longest common prefix (LCP) array construction for one shard.

Based on Nong, Zhang and Chan (DCC 2009) and Kärkkäinen, Manzini and Puglisi (CPM 2009). A text is
an array of small integers terminated by a unique 0 sentinel.
"""

import numpy as np

from claimlake.llm.arrays import (
    changes,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
)

_PENDING = -1


def _scan(order: np.ndarray, bucket_heads: np.ndarray, prev_bucket: np.ndarray) -> None:
    """Scan ``order``, placing each suffix's predecessor at the head of ``prev_bucket[suffix]``.

    This vectorises the standard induction loop: each iteration processes a batch of entries up to
    the first pending one. A negative bucket means the predecessor is not placed in this pass.
    """
    pos = 0
    batch_size = 64
    indices = np.arange(len(order))
    while pos < len(order):
        batch = order[pos : pos + batch_size]
        min_index = batch.argmin()
        if batch[min_index] == _PENDING:
            batch = batch[:min_index]
        pos = pos + len(batch)
        batch_size = 2 * len(batch) + 512
        keys = np.left_shift(prev_bucket[batch], 32, dtype=np.int64)
        keys |= indices[: len(keys)]
        keys = keys.compress(keys >= 0)
        keys.sort()
        symbols = keys >> 32
        # A bucket's new entries take consecutive slots. Its first entry has the largest
        # head-minus-index offset, so a running maximum carries that offset to the rest.
        offsets = np.maximum.accumulate(bucket_heads[symbols] - indices[: len(keys)])
        slots = offsets + indices[: len(keys)]
        order[slots] = batch[keys & 0xFFFFFFFF] - 1
        bucket_heads[symbols] = slots + 1


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the leftmost S-type (LMS) suffixes.

    ``lms_starts`` must be sorted by at least the first symbol.
    """
    type_counts = np.bincount(2 * text + is_s_type, minlength=2 * text.max() + 2)
    buckets = lengths_to_offsets(type_counts)[::2]
    is_s_slot = np.repeat(np.arange(len(type_counts)) % 2 == 1, type_counts)
    # Suffix 0 has no predecessor, so it doubles as the empty marker for slots the scan skips.
    order = is_s_slot + _PENDING
    lms_counts = np.bincount(text[lms_starts], minlength=len(buckets) - 1)
    order[concat_ranges(buckets[1:] - lms_counts, lms_counts)] = lms_starts
    prev_symbol = np.roll(text + 1, 1).astype(np.min_scalar_type(-len(buckets) - 1))
    prev_is_s_type = np.roll(is_s_type, 1)
    _scan(order, buckets[:-1].copy(), prev_symbol * ~prev_is_s_type - 1)
    # The right-to-left pass reuses the same scan with slots and symbols reversed.
    order[1:][is_s_slot[1:]] = _PENDING
    order = order[::-1].copy()
    prev_is_s_type[0] = False
    _scan(
        order,
        len(text) - buckets[:0:-1],
        (len(buckets) - prev_symbol) * prev_is_s_type - 1,
    )
    return order[::-1]


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit
) -> np.ndarray:
    """Return the LCP length of each suffix pair, stopping once it is at least ``limit``."""
    compact = text.astype(np.min_scalar_type(text.max()))
    words = sliding_uint64(compact)
    stride = 8 // compact.itemsize
    lengths = np.zeros(len(left), np.int32)
    limit = np.broadcast_to(limit, left.shape)
    active, offset = np.arange(len(left)), 0
    while len(active):
        diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
        equal_bits = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lengths[active] = np.int32(offset) + equal_bits // (8 * compact.itemsize)
        offset += stride
        active = active[diff_bits == 0]
        active = active[limit[active] > offset]
    return lengths


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of ``text``, sorted lexicographically by suffix."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    text = text.astype(np.int32, copy=False)
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = (text[:-1] < text[1:])[run_ends]
    is_s_type = np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_starts = np.flatnonzero(is_lms)

    lms_by_symbol = (
        np.sort(text[lms_starts].astype(np.int64) << 32 | lms_starts) & 0xFFFFFFFF
    )
    order = _induced_sort(text, is_s_type, lms_by_symbol)
    sorted_lms = order.compress(is_lms[order])
    lms_indices = np.cumsum(is_lms, dtype=np.int32)[sorted_lms] - 1
    sizes = np.diff(lms_starts, append=lms_starts[-1])[lms_indices] + 1
    is_new = changes(sizes)
    is_new[1:] |= (
        _common_prefix_lengths(text, sorted_lms[:-1], sorted_lms[1:], sizes[1:])
        < sizes[1:]
    )
    if is_new.all():
        return _induced_sort(text, is_s_type, sorted_lms)
    reduced_text = np.empty(len(lms_starts), np.int32)
    reduced_text[lms_indices] = np.cumsum(is_new) - 1
    return _induced_sort(text, is_s_type, lms_starts[build_suffix_array(reduced_text)])


def permuted_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with its predecessor in the suffix array.

    If both are preceded by the same symbol, the value is one less than at the previous text
    position. Only the remaining (irreducible) values are computed directly; they sum to O(n log n).
    """
    phi = np.empty(len(text), np.int32)
    phi[suffix_array] = np.roll(suffix_array, 1)
    prev_symbol = np.roll(text, 1)
    irreducible = np.flatnonzero(prev_symbol != prev_symbol[phi])
    ends = np.arange(len(text), dtype=np.int32)
    ends[irreducible] += _common_prefix_lengths(
        text, irreducible, phi[irreducible], len(text)
    )
    return np.maximum.accumulate(ends) - np.arange(len(text), dtype=np.int32)
