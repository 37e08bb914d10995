"""Shuffle numeric columns as batched messages, with one row per (block, shard) pair.

A corpus has nearly as many distinct bigrams as words, and a shuffle row costs several times the
twelve bytes that a bigram needs. Keys are 64-bit hashes, range-partitioned across shards. A block's
sorted keys therefore split into one contiguous slice per shard, and responses concatenated in shard
order align with those keys.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimlake.llm.arrays import changes, from_binary, to_binary


def message_schema(*columns: str) -> str:
    """Return the DDL schema for messages with the given binary payload columns."""
    return ", ".join(
        ["block long", "shard long", *(f"{name} binary" for name in columns)]
    )


def partition_by_shard(
    block: int, n_shards: int, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Split a block's sorted ``keys`` and their aligned columns into one message per shard."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int64
    )
    starts = np.flatnonzero(changes(shard_ids))
    offsets = np.append(starts, len(keys))
    payload = {
        name: to_binary(values, offsets)
        for name, values in {"keys": keys, **columns}.items()
    }
    return pa.record_batch(
        {"block": np.full(len(starts), block), "shard": shard_ids[starts], **payload}
    )


def concat_column(
    messages: pa.Table | pa.RecordBatch, column: str, dtype
) -> np.ndarray:
    """Decode a binary column and concatenate its values across all messages."""
    return from_binary(messages[column], dtype)[0]


def gather_responses(messages: pa.Table, column: str, dtype) -> np.ndarray:
    """Return ``column`` from the shards' responses to one block, aligned with the block's keys."""
    return concat_column(
        messages.select(["shard", column]).drop_null().sort_by("shard"), column, dtype
    )


class Inbox(NamedTuple):
    """The messages received by one shard, in an order that is deterministic across task retries."""

    parcels: pa.Table
    keys: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, messages: pa.Table) -> "Inbox":
        """Sort a shard's messages by block and decode their keys."""
        messages = messages.sort_by("block")
        return cls(messages, *from_binary(messages["keys"], np.uint64))

    def reply(self, **columns: np.ndarray) -> pa.Table:
        """Build one response per requesting block from columns aligned with ``keys``."""
        payload = {
            name: to_binary(values, self.edges) for name, values in columns.items()
        }
        return pa.table(
            {"block": self.parcels["block"], "shard": self.parcels["shard"], **payload}
        )
