"""Helpers for cleaning manually entered text and formatting values for display."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    format_number,
    initcap,
    lit,
    lower,
    nullif,
    translate,
    when,
)

# The characters with Unicode's White_Space property. Spark's trim() removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or whitespace-only, or null for null input."""
    starts_with_visible_ascii = text.between("!", "~")
    return ~starts_with_visible_ascii & (strip(text) == "")


def normalise(text: Column, canonical_values: Collection[str] = ()) -> Column:
    """Strip and lowercase ``text``, with a fast path for already normalised ``canonical_values``."""
    return when(text.isin(*canonical_values), text).otherwise(lower(strip(text)))


def title(name: Column) -> Column:
    """A readable label: ``unknown_patient_id`` becomes ``Unknown Patient Id``."""
    return initcap(translate(name, "_", " "))


def currency(amount: Column, places: int = 2) -> Column:
    """Format an amount as currency, such as ``$1,234.50``."""
    return concat(lit("$"), format_number(amount, places))


def percentage(share: Column, places: int = 1) -> Column:
    """Format a fraction as a percentage: 0.256 becomes ``25.6%``."""
    return concat(format_number(share * 100, places), lit("%"))


def concat_true_condition_names(
    conditions: Mapping[str, Column], separator: str = ";"
) -> Column:
    """Concatenate the names of the true conditions in order, or return null if none are true."""
    names = concat_ws(
        separator, *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(names, lit(""))
