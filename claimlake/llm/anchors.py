"""Split texts into overlapping chunks so that identical windows get the same chunk key.

A window's *anchor* is its minimizer, the fixed-length substring with the lowest hash (Roberts et
al., Bioinformatics 2004). That hash is the key, and it depends only on the window's bytes.
Adjacent windows usually share a key, and each run of such windows forms one chunk.
"""

from typing import NamedTuple

import numpy as np

from claimlake.llm.arrays import (
    changes,
    splitmix64,
    lengths_to_parent_indices,
    concat_ranges,
)

_WINDOWS_PER_BATCH = 1 << 15
_WINDOWS_PER_CHUNK = 1 << 10


class AnchoredChunks(NamedTuple):
    """Per-chunk arrays. ``sightings`` is 2 if the anchor may repeat in the chunk, otherwise 1."""

    text: np.ndarray
    key: np.ndarray
    start: np.ndarray
    length: np.ndarray
    sightings: np.ndarray


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that build a sliding aggregate over ``width`` elements by doubling."""
    shifts, current_width = [], 1
    while current_width < width:
        shifts.append(min(current_width, width - current_width))
        current_width += shifts[-1]
    return shifts


def _find_anchor_changes(
    data: np.ndarray, batch_start: int, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return the window start, anchor position and key of each anchor change in one batch.

    Hash ties go to the leftmost anchor. In periodic text the anchor changes once per period, so
    only the first two changes in a run of equal keys are returned.
    """
    hashes = data[
        batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1
    ].astype(np.uint64)
    for level, shift in enumerate(_doubling_shifts(anchor_size)):
        multiplier = np.uint64(0x9E3779B97F4A7C15 * (2 * level + 1) % 2**64)
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    hashes = splitmix64(hashes)
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(window_size - anchor_size + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    change_positions = np.flatnonzero(changes(minimizers))
    anchor_positions = (minimizers[change_positions] & position_mask).astype(np.int64)
    keys = hashes[anchor_positions].view(np.int64)
    keep_mask = changes(keys) | np.roll(changes(keys), 1)
    return np.stack(
        [batch_start + change_positions, batch_start + anchor_positions, keys]
    )[:, keep_mask]


def split_anchored_chunks(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> AnchoredChunks:
    """Split texts into chunks that cover each window once. No text may be shorter than a window."""
    batch_starts = range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH)
    anchor_changes = np.hstack(
        [
            _find_anchor_changes(data, batch_start, window_size, anchor_size)
            for batch_start in batch_starts
        ]
    )
    change_positions, _, keys = anchor_changes[:, changes(anchor_changes[1])]
    last_window_starts = offsets[1:] - window_size
    run_bounds = np.sort(
        np.concatenate(
            [change_positions[changes(keys)], offsets[:-1], last_window_starts + 1]
        )
    )
    text_idx = np.searchsorted(offsets[:-1], run_bounds[:-1], "right") - 1
    windows_per_run = np.diff(run_bounds) * (
        run_bounds[:-1] <= last_window_starts[text_idx]
    )
    chunks_per_run = -(-windows_per_run // _WINDOWS_PER_CHUNK)
    run_idx = lengths_to_parent_indices(chunks_per_run)
    first_window = (
        run_bounds[run_idx] + concat_ranges(0, chunks_per_run) * _WINDOWS_PER_CHUNK
    )
    last_window = (
        np.minimum(first_window + _WINDOWS_PER_CHUNK, run_bounds[run_idx + 1]) - 1
    )
    change_idx = np.searchsorted(change_positions, last_window, "right") - 1
    starts = first_window - offsets[text_idx[run_idx]]
    anchor_counts = 2 - changes(keys)[change_idx]
    return AnchoredChunks(
        text_idx[run_idx],
        keys[change_idx],
        starts,
        last_window - first_window + window_size,
        anchor_counts,
    )
