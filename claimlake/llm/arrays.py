"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def batch_slices(offsets: np.ndarray, max_length: int) -> Iterator[slice]:
    """Batch consecutive segments up to ``max_length`` in total; a longer one gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_length, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_uint64(values: np.ndarray) -> np.ndarray:
    """Read the 8 bytes starting at each element as a little-endian uint64, zero-padding the end."""
    padded = values.tobytes() + bytes(8)
    return np.ndarray(len(values) + 1, "<u8", padded, strides=values.itemsize)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of the bytes in each span of ``data``. Spans must be non-empty."""
    chunks = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
        return splitmix64(
            (chunks[positions] << excess_bits)
            ^ splitmix64(remaining_bytes.astype(np.uint64))
        )

    hashes = hash_chunks(starts, lengths)
    long_span_idx = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_span_idx] - 1) // 8
    span_idx = np.repeat(long_span_idx, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    np.add.at(
        hashes,
        span_idx,
        hash_chunks(
            starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        ),
    )
    return hashes


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of ``values`` into an Arrow binary column, split at ``offsets``."""
    byte_width = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets) * byte_width),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow binary column into a flat array of values and the row offsets into it."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // np.dtype(dtype).itemsize
