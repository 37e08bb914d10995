"""Parser for manually entered claims, with one CSV record per line.

Spark's CSV parser silently repairs stray quotes and drops some control characters. Data entry
errors must be quarantined rather than repaired, so lines are parsed with a strict regex instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from claimlake.schemas import CLAIM_CONTENT, DATE, DOUBLE

HEADER_PREFIX = "claim_id,"

# Possessive quantifiers never backtrack, so long lines match in linear time without stack growth.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(CLAIM_CONTENT) - 1}}}\z"
)
_AMOUNT_PATTERN = r"\A *+-?[0-9]++(?:\.[0-9]++)? *+\z"

# Supported date formats, and the replacement that rewrites any of them as yyyy-MM-dd.
_YEAR = "((?!0000)[0-9]{4})"
_MONTH = "([0-9]{2})"
_DAY = "([0-9]{2})"
_DATE_PATTERNS = (
    f"{_YEAR}-{_MONTH}-{_DAY}",
    f"{_MONTH}/{_DAY}/{_YEAR}",
    f"{_YEAR}{_MONTH}{_DAY}",
)
_ISO_DATE_REPLACEMENT = "$1$6$7-$2$4$8-$3$5$9"


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _split_record(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    has_quotes = record.contains('"')
    return when(has_quotes, transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a date, returning null for an unsupported format or an invalid date."""
    pattern_with_fallback = rf"(?s)\A(?:{'|'.join(_DATE_PATTERNS)}|.*)\z"
    return regexp_replace(
        trim(text), pattern_with_fallback, _ISO_DATE_REPLACEMENT
    ).try_cast(DATE)


def parse_amount(text: Column) -> Column:
    """Parse ``text`` as a double, returning null unless it is in plain decimal notation."""
    return when(text.rlike(_AMOUNT_PATTERN), text.try_cast(DOUBLE))


def parse_claim_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and parse the rest into typed claim columns. Never raises on bad input.

    A line is ``malformed`` if it is null, has a stray quote or has the wrong number of fields; all
    its claim columns are null. For other lines, ``failed_fields`` counts the dates and amounts that
    could not be parsed.
    """
    line = coalesce("line_text", lit(""))
    is_malformed = col("malformed")
    string_columns = {
        name: nullif(col("fields")[index], lit(""))
        for index, name in enumerate(CLAIM_CONTENT.names)
    }
    parsers = {DATE: parse_date, DOUBLE: parse_amount}
    typed_columns = {
        field.name: parsers[field.dataType](col(field.name))
        for field in CLAIM_CONTENT
        if field.dataType in parsers
    }
    non_blank_count = sum(
        when(trim(name) != "", 1).otherwise(0) for name in typed_columns
    )
    parsed_count = sum(col(name).isNotNull().cast("int") for name in typed_columns)
    return (
        lines.filter(~line.startswith(HEADER_PREFIX))
        .withColumn("malformed", ~line.rlike(_RECORD_PATTERN))
        .withColumn("fields", when(~is_malformed, _split_record(line)))
        .withColumns(string_columns)
        .withColumns({"filled": non_blank_count, **typed_columns})
        .select(
            *lines.columns,
            is_malformed,
            when(~is_malformed, col("filled") - parsed_count).alias("failed_fields"),
            *CLAIM_CONTENT.names,
        )
    )
