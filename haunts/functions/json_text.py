"""Strict parsing of JSON objects with Spark's built-in parser."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "fault",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Prefix that ``mark_strings`` adds to every JSON string, including field names.
STRING_MARKER = "_"

# Maps a raw value's first character to its JSON type. Any other character indicates a number.
_TYPE_BY_FIRST_CHAR = {
    STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_object(
    text: Column, data_type: str, convert: Callable[[Column], Column]
) -> Column:
    """Parse ``text`` as a struct or map and apply ``convert``. Return null unless it is one complete object of that type.

    ``from_json`` stops at the end of the first object and ignores trailing content. The text is therefore wrapped
    in an envelope that only validates if nothing but whitespace follows the object. The envelope
    ends with a checksum of the text, so the input cannot forge the end of the envelope.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit('{"body":['), text, lit(',null],"seal":'), checksum.cast("string"), lit("}")
    )
    parsed = from_json(
        wrapped,
        f"body array<{data_type}>, seal bigint, fault string",
        STRICT_JSON_OPTIONS,
    )

    def extract_payload(envelope: Column) -> Column:
        is_valid = (
            envelope["fault"].isNull()
            & (envelope["seal"] == checksum)
            & (size(envelope["body"]) == 2)
        )
        return when(
            is_valid & envelope["body"][0].isNotNull(), convert(envelope["body"][0])
        )

    # Bind the result to a lambda variable so the JSON is parsed once rather than once per reference.
    return transform(array(parsed), extract_payload)[0]


def mark_strings(text: Column) -> Column:
    """Prefix JSON strings with a marker, so any value can be read as a raw string without losing its JSON type."""
    return regexp_replace(text, r'(?s)"((?:[^"\\]++|\\.)*+"?)', f'"{STRING_MARKER}$1')


def parse_integer(raw: Column, data_type: str) -> Column:
    """Cast a raw value to an integer type. Return null unless it is an unquoted integer within the type's range."""
    return when(raw.rlike(r"\A-?[0-9]+\z"), raw.try_cast(data_type))


def json_type(raw: Column) -> Column:
    """Return the JSON type of a raw value: string, number, boolean, null, array or object."""
    type_expr = when(raw.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHAR.items():
        type_expr = type_expr.when(raw.startswith(first_char), type_name)
    return type_expr.otherwise("number")
