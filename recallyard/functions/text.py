"""Strict parsing of feed text.

Spark's casts accept `2024-03` or `2024-01-05 junk` as dates. A feed value must match its declared
format exactly, so each parser validates the format first and returns null on a mismatch.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat_ws,
    length,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    translate,
    trim,
    unix_timestamp,
    when,
)

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}"
NUMBER_PATTERN = r"-?[0-9]{1,12}([.][0-9]{1,9})?"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def strict_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date, returning null if it is invalid."""
    return _null_unless_matches(text, DATE_PATTERN).try_cast("date")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a naive timestamp as UTC. A plain cast would use the session time zone."""
    return timestamp_seconds(unix_timestamp(text.try_cast("timestamp_ntz")))


def strict_time(text: Column) -> Column:
    """Parse a `yyyy-MM-ddTHH:mm:ss` UTC timestamp, returning null if it is invalid."""
    return parse_utc_timestamp(_null_unless_matches(text, TIMESTAMP_PATTERN))


def strict_number(text: Column) -> Column:
    """Return plain decimal text with at most 12 integer and 9 fractional digits, otherwise null."""
    return _null_unless_matches(text, NUMBER_PATTERN)


def date_in_name(name: Column) -> Column:
    """Parse a name's first eight consecutive digits as a `yyyyMMdd` date, or return null."""
    digits = regexp_extract(name, "[0-9]{8}", 0)
    return strict_date(regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3"))


def normalize_dotted_date(text: Column) -> Column:
    """Reformat `dd.MM.yyyy` as `yyyy-MM-dd`, leaving other text unchanged."""
    return regexp_replace(text, r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1")


def has_content(text: Column) -> Column:
    """Check for any character other than Unicode whitespace. Null input returns false."""
    return text.isNotNull() & text.rlike(r"\P{IsWhite_Space}")


def tidy_id(text: Column) -> Column:
    """Trim an id and uppercase its ASCII letters to correct common data entry errors."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)


def phone_key(text: Column) -> Column:
    """Return the digits of a phone number, or null if there are fewer than seven."""
    digits = regexp_replace(text, "[^0-9]", "")
    return when(length(digits) >= 7, digits)


def email_key(text: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters, or return null if it has no @."""
    return when(
        text.contains("@"), translate(trim(text), ascii_uppercase, ascii_lowercase)
    )


def matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in rule order."""
    return array_compact(array(*[when(cond, label) for label, cond in rules.items()]))


def join_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose condition is true, or '' if there are none."""
    return concat_ws(",", *[when(cond, label) for label, cond in rules.items()])


def first_matching_label(rules: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if there is none."""
    return coalesce(*[when(cond, label) for label, cond in rules.items()])
