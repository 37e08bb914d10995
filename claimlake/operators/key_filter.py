"""Bloom filter pruning to reduce shuffle volume when few rows match a large key set."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from claimlake.operators.joins import fits_broadcast, lookup
from claimlake.workspace import materialize

WORDS = 2**20

# Offsets of the 6-bit hash fields that give a key's bit positions. The low bits select the word.
_SHIFTS = (34, 40, 46, 52)


def _word(key_hash: Column) -> Column:
    return pmod(key_hash, WORDS)


def _bits(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in _SHIFTS
    )
    one = lit(1).cast("long")
    return reduce(
        Column.bitwiseOR, (call_function("shiftleft", one, pos) for pos in positions)
    )


@dataclass(frozen=True)
class BloomKeyFilter:
    """A Bloom filter stored as a DataFrame of at most ``WORDS`` rows, so it is safe to broadcast.

    There are no false negatives, and rows with equal keys get the same result. False positives are
    rare up to about ten million keys and more frequent beyond that, so an exact check must follow.
    """

    keys: Sequence[str]
    words: DataFrame

    @classmethod
    def _of_hashes(cls, hashes: DataFrame, keys: Sequence[str]) -> Self:
        key_hash = col("_hash")
        by_word = hashes.groupBy(_word(key_hash).alias("_word"))
        return cls(keys, by_word.agg(bit_or(_bits(key_hash)).alias("_bits")))

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Build a filter from the keys in ``rows``."""
        return cls._of_hashes(rows.select(xxhash64(*keys).alias("_hash")), keys)

    @classmethod
    def of_repeats(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Build a filter from the duplicate keys in ``rows``, shuffling an 8-byte hash per row."""
        counts = rows.groupBy(xxhash64(*keys).alias("_hash")).count()
        return cls._of_hashes(counts.filter(col("count") > 1), keys)

    def materialized(self) -> Self:
        """Return a materialized copy of the filter, so it is not recomputed for every action."""
        return replace(self, words=materialize(self.words))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches, without shuffling them."""
        key_hash = xxhash64(*self.keys)
        words = broadcast(self.words)
        mask = _bits(key_hash)
        may_match = (_word(key_hash) == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(words, may_match, "left_semi"), rows.join(
            words, may_match, "left_anti"
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.split(rows)[0]


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows whose key is in ``keys_df``, which is read up to three times.

    Most non-matching rows are dropped before any shuffle, even if ``keys_df`` is large.
    """
    keys = keys_df.columns
    if fits_broadcast(keys_df):
        return lookup(rows, broadcast(keys_df), keys, "left_semi")
    return lookup(
        BloomKeyFilter.of(keys_df, keys).passing(rows), keys_df, keys, "left_semi"
    )
