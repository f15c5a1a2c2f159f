"""Strict parsing of CSV lines and their fields. Malformed input becomes null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Options for Spark's CSV parser: quotes are escaped by doubling, with no other escape character.
CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# An RFC 4180 field. Possessive quantifiers keep matching linear on long or malformed lines.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_EXPORT_TIME = rf"{_DATE} {_CLOCK}\z"
_ISO_TIME = rf"{_DATE}(?:[ T]{_CLOCK})?\z"


def parse_csv_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields, or return null if its quoting is invalid.

    Spark's CSV parser is not used because it silently repairs stray and unclosed quotes.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"))
    has_valid_quoting = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
    )
    simple_split = when(~line.contains('"'), split(line, ","))
    return simple_split.when(has_valid_quoting, transform(fields, unquote))


def parse_timestamp(text: Column, iso: bool = False) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp with up to six fractional digits.

    With ``iso``, also accept a ``T`` separator and date-only values, which parse as midnight.
    """
    return when(
        text.rlike(_ISO_TIME if iso else _EXPORT_TIME), text.try_cast("timestamp_ntz")
    )


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively."""
    lowercased = lower(text)
    return when(lowercased == "true", True).when(lowercased == "false", False)


def parse_as(text: Column, data_type: str, iso_times: bool = False) -> Column:
    """Parse a text field as a ``string``, ``boolean`` or ``timestamp_ntz`` value."""
    if data_type == "string":
        return text
    return (
        parse_boolean(text)
        if data_type == "boolean"
        else parse_timestamp(text, iso_times)
    )
