"""Monetary amounts use two-place decimals so sums are exact and independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from claimlake.functions.numbers import sum_or_zero
from claimlake.schemas import MONEY, MONEY_TOTAL


def to_money(amount: Column) -> Column:
    """Round to cents, with ties away from zero. NaN and magnitudes of 1e16 or more become null."""
    return amount.try_cast(MONEY)


def total(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, or 0 if it has no non-null values."""
    return sum_or_zero(amount).cast(MONEY_TOTAL)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. This loses precision, so apply it only to final output."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
