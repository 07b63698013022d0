"""Serialize and parse rows as UTF-8 JSON, the format used to store quarantined rows for replay."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

_WRITE_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}
_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_payload(columns: Sequence[str]) -> Column:
    """Serialize columns as a JSON object, with explicit nulls to distinguish them from ''."""
    return to_json(struct(*columns), _WRITE_OPTIONS).cast("binary")


def decode_payload(payload: Column, fields: Sequence[str]) -> Column:
    """Parse a payload into a struct of strings, or null unless it is one complete JSON object.

    Spark's JSON reader ignores anything after the first value, so the payload is parsed twice: as
    the only element of an array and as a member of an object. Trailing content that is valid in
    one context is an error or a second element in the other, so only whitespace passes both.
    """
    text = try_validate_utf8(payload.cast("string"))
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    wrapped = concat(lit('{"payload":'), text, lit(',"complete":true}'))
    fields_ddl = ", ".join(f"{field}: string" for field in fields)
    parsed = from_json(
        wrapped, f"payload struct<{fields_ddl}>, complete boolean", _READ_OPTIONS
    )
    return when(is_single_value & parsed["complete"], parsed["payload"])
