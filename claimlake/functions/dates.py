"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    dayofmonth,
    lit,
    month,
    trunc,
    unix_micros,
    year,
)

from claimlake.functions.numbers import floor_divide

MICROS_PER_DAY = 86_400_000_000


def utc_date(instant: Column) -> Column:
    """Return the UTC date of the timestamp ``instant``."""
    epoch_days = floor_divide(unix_micros(instant), MICROS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def month_start(date_col: Column) -> Column:
    """Truncate ``date_col`` to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def age_by_days(birth: Column, as_of: date) -> Column:
    """Return age in whole 365-day years. Leap days make it increment just before the birthday."""
    return floor_divide(datediff(lit(as_of), birth), 365).cast("int")


def age_by_birthdays(birth: Column, as_of: date) -> Column:
    """Return age in completed calendar years."""
    is_before_birthday = (
        month(birth) * 100 + dayofmonth(birth) > as_of.month * 100 + as_of.day
    )
    return lit(as_of.year) - year(birth) - is_before_birthday.cast("int")


AGE_METHODS = {"days": age_by_days, "birthdays": age_by_birthdays}
