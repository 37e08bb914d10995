"""Deterministic pseudo-random column expressions.

Each value is derived from a hash of the seed, a name and the row key. Unlike ``rand()``, the result
is stable across repartitioning and task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)


@dataclass(frozen=True)
class KeyedRandom:
    """Random value generator keyed by the row ``key``. Different names give independent values."""

    seed: int
    key: Column

    def _bits(self, name: str) -> Column:
        return xxhash64(lit(f"{self.seed}/{name}"), self.key)

    def uniform(
        self, name: str, low: Column | float = 0.0, high: Column | float = 1.0
    ) -> Column:
        """Return a uniformly distributed double in ``[low, high)``."""
        return (
            shiftrightunsigned(self._bits(name), 11) / float(2**53) * (high - low) + low
        )

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return pmod(self._bits(name), lit(high - low + 1)) + low

    def choice(self, name: str, options: Sequence[str]) -> Column:
        """Pick one of ``options`` uniformly at random."""
        return lit(list(options))[self.integer(name, 0, len(options) - 1).cast("int")]

    def weighted_choice(self, name: str, weights: Mapping[str, float]) -> Column:
        """Pick a key of ``weights`` with probability proportional to its weight."""
        sample = self.uniform(name, 0.0, sum(weights.values()))
        *cumulative_weights, (last_option, _) = zip(
            weights, accumulate(weights.values())
        )
        return coalesce(
            *(when(sample < bound, option) for option, bound in cumulative_weights),
            lit(last_option),
        )
