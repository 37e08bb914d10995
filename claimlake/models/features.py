"""Feature expressions shared by several models."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import stddev_pop, when, xxhash64


def hash_category(*col_names: str) -> Column:
    """Hash the given columns into one 64-bit category key, treating null as a distinct value."""
    return xxhash64(*(xxhash64(name) for name in col_names))


def deviation(value: Column) -> Column:
    """Return a population standard deviation aggregate that is exactly 0 for a constant column.

    Merging partial aggregates of a constant leaves floating-point error, which feature scaling
    would amplify.
    """
    return when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)
