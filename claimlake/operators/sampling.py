"""Exact-size random sampling without replacement.

Each row gets a deterministic random score, and the rows with the lowest scores are selected. Only
the cutoff score has to be computed; sampling is then a simple filter that never shuffles the rows.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimlake.errors import InsufficientRowsError
from claimlake.functions.draws import KeyedRandom
from claimlake.operators.quantiles import order_statistics


def sample_size(population: int, rate: float) -> int:
    """Return ``population * rate`` rounded half to even; at least 1 for a non-empty population."""
    return max(1, round(population * Decimal(str(rate)))) if population else 0


def sample_condition(
    df: DataFrame, key: str, size: int, population: int, seed: int, name: str = "sample"
) -> Column:
    """Return a filter condition that selects exactly ``size`` of the ``population`` rows.

    ``key`` must be unique and non-null. Samples with different names are independent.
    """
    if size > population:
        raise InsufficientRowsError(
            f"cannot draw {size} of {population} rows for {name}"
        )
    if size in (0, population):
        return lit(size > 0)
    # Shift the range so the expected cutoff is zero, where the histogram buckets are narrowest.
    score = KeyedRandom(seed, col(key)).uniform(name, -size, population - size)
    boundary_scores = order_statistics(df, score, lambda _: lit([size, size + 1]))
    cutoff, next_score = boundary_scores.agg(F.min("value"), F.max("value")).first()
    if cutoff < next_score:
        return score <= cutoff
    num_remaining = size - df.filter(score < cutoff).count()
    selected_ties = df.filter(score == cutoff).orderBy(key).limit(num_remaining)
    cutoff_key = selected_ties.agg(F.max(key)).first()[0]
    return (score < cutoff) | ((score == cutoff) & (col(key) <= cutoff_key))


def sample_exact(df: DataFrame, key: str, rate: float, seed: int) -> DataFrame:
    """Sample exactly ``sample_size`` rows and add the total row count as ``population_count``.

    ``df`` is read several times, so materialize it if it is expensive to compute.
    """
    population = df.count()
    is_sampled = sample_condition(
        df, key, sample_size(population, rate), population, seed
    )
    return df.filter(is_sampled).withColumn(
        "population_count", lit(population).cast("bigint")
    )
