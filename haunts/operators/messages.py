"""Decode, validate and encode check-in and pair messages.

A check-in is a JSON object with five fields. A pair message is the text ``userid,increment,friendid``.
Decoding never raises: invalid messages get a rejection ``reason``, which is null for valid ones.
"""

import operator
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    inline_outer,
    lit,
    struct,
    to_json,
    when,
)

from haunts.functions.json_text import (
    STRING_MARKER,
    parse_integer,
    mark_strings,
    parse_object,
)
from haunts.functions.times import format_timestamp

# The fields of a check-in message and their types.
INTEGER_FIELDS = {"userid": "bigint", "venueid": "bigint", "rating": "int"}
TEXT_FIELDS = {"created_at": "string", "partitionkey": "string"}
CHECKIN_FIELDS = {**INTEGER_FIELDS, **TEXT_FIELDS}

# The producers' exact check-in format, with unescaped ASCII strings and short integers. Matches skip JSON parsing.
_TEXT, _NUMBER = r'"[ !#-\[\]-~]*"', "(?:0|[1-9][0-9]{0,17})"
CANONICAL_CHECKIN_PATTERN = (
    rf'\A\{{"partitionkey": {_TEXT}, "userid": {_NUMBER}, "venueid": {_NUMBER}, '
    rf'"created_at": {_TEXT}, "rating": [0-9]\}}\z'
)

# Three comma-separated integers, optionally followed by extra fields.
PAIR_MESSAGE_PATTERN = r"\A[+-]?[0-9]+,[+-]?[0-9]+,[+-]?[0-9]+(?:,|\z)"


def with_checkin_fields(df: DataFrame, text: str) -> DataFrame:
    """Parse the JSON column ``text`` and add the five check-in fields, with null for missing or mistyped values.

    ``is_complete`` is true if all five are present, regardless of type, and null if the text is not a JSON object.
    """
    tokenized = df.withColumn(
        "_pieces", when(col(text).rlike(CANONICAL_CHECKIN_PATTERN), F.split(text, '"'))
    )
    # The generator blocks predicate pushdown, which would reparse the text for each downstream filter.
    return tokenized.select(*df.columns, inline_outer(array(_parse_checkin(text))))


def decode_checkins(messages: DataFrame) -> DataFrame:
    """Add the check-in fields parsed from ``msg_value``, and the first validation failure as ``reason``."""
    reason = (
        when(col("is_complete").isNull(), "not_object")
        .when(~col("is_complete"), "missing_field")
        .when(~_all_not_null([col(name) for name in INTEGER_FIELDS]), "wrong_type")
        .otherwise(_content_rejection_reason())
    )
    return (
        with_checkin_fields(messages, "msg_value")
        .withColumn("reason", reason)
        .drop("is_complete")
    )


def validate_visits(visits: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to already decoded visits, using the streaming validation rules."""
    is_complete = _all_not_null([col(name) for name in CHECKIN_FIELDS])
    return visits.withColumn(
        "reason",
        when(~is_complete, "missing_field").otherwise(_content_rejection_reason()),
    )


def encode_checkins(visits: DataFrame) -> DataFrame:
    """Encode visits as keyed JSON messages, keeping their fields as columns.

    A null or empty ``created_at`` falls back to ``received_at``.
    """
    created_at = when(col("created_at") != "", col("created_at")).otherwise(
        format_timestamp(col("received_at"))
    )
    message = to_json(struct(*CHECKIN_FIELDS), {"ignoreNullFields": "false"})
    timestamped = visits.withColumn("created_at", created_at)
    key = col("partitionkey").alias("msg_key")
    return timestamped.select(
        key, *INTEGER_FIELDS, "created_at", message.alias("msg_value")
    )


def decode_pairs(messages: DataFrame) -> DataFrame:
    """Add ``userid, increment_by, friendid`` and a ``reason``: malformed (all three are null) or self_pair."""
    text = col("msg_value")
    schema = {"userid": "bigint", "increment_by": "int", "friendid": "bigint"}
    split = messages.withColumn(
        "_fields",
        explode(array(when(text.rlike(PAIR_MESSAGE_PATTERN), F.split(text, ",", 4)))),
    )
    values = {
        name: get("_fields", i).try_cast(data_type)
        for i, (name, data_type) in enumerate(schema.items())
    }
    all_parsed = _all_not_null(list(values.values()))
    decoded = split.withColumns(
        {name: when(all_parsed, value) for name, value in values.items()}
    )
    reason = when(col("userid").isNull(), "malformed").when(
        col("userid") == col("friendid"), "self_pair"
    )
    return decoded.withColumn("reason", reason).drop("_fields")


def encode_pairs(events: DataFrame, *extra_cols: Column) -> DataFrame:
    """Encode pair events (``userid, increment_by, friendid``) as messages with a null key."""
    text = concat_ws(",", "userid", "increment_by", "friendid")
    return events.select(
        lit(None).cast("string").alias("msg_key"), text.alias("msg_value"), *extra_cols
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("reason").isNull())


def filter_rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("reason").isNotNull())


def clear_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Drop ``msg_key`` and keep ``msg_value`` only for quarantined messages, to reduce write cost."""
    return decoded.withColumn(
        "msg_value", when(col("reason").isNotNull(), col("msg_value"))
    ).drop("msg_key")


@cache
def _parse_checkin(text: str) -> Column:
    return coalesce(
        _parse_canonical(col("_pieces")),
        _parse_strict(col(text)),
        _parse_permissive(col(text)),
    )


def _parse_canonical(tokens: Column) -> Column:
    """Extract fields by position from a canonical check-in split on double quotes. This is the fast path."""

    def parse_number(index: int, name: str) -> Column:
        return btrim(tokens[index], lit(":, }")).cast(INTEGER_FIELDS[name]).alias(name)

    integer_cols = [
        parse_number(6, "userid"),
        parse_number(8, "venueid"),
        parse_number(14, "rating"),
    ]
    text_cols = [tokens[11].alias("created_at"), tokens[3].alias("partitionkey")]
    return when(
        tokens.isNotNull(),
        struct(*integer_cols, *text_cols, lit(True).alias("is_complete")),
    )


def _parse_strict(text: Column) -> Column:
    """Parse a check-in with any JSON formatting, returning null if any field has the wrong type."""

    def build_checkin(fields: Column) -> Column:
        return fields.withField(
            "is_complete", _all_not_null([fields[name] for name in CHECKIN_FIELDS])
        )

    return parse_object(text, _struct_ddl(CHECKIN_FIELDS), build_checkin)


def _parse_permissive(text: Column) -> Column:
    """Parse a check-in, accepting any value in the integer fields and validating each one separately."""

    def parse_remaining_fields(text_fields: Column) -> Column:
        def build_checkin(raw: Column) -> Column:
            return struct(
                *[
                    parse_integer(raw[STRING_MARKER + name], dtype).alias(name)
                    for name, dtype in INTEGER_FIELDS.items()
                ],
                *[text_fields[name].alias(name) for name in TEXT_FIELDS],
                _all_not_null(
                    [raw[STRING_MARKER + name] for name in CHECKIN_FIELDS]
                ).alias("is_complete"),
            )

        raw_fields = {STRING_MARKER + name: "string" for name in CHECKIN_FIELDS}
        return parse_object(mark_strings(text), _struct_ddl(raw_fields), build_checkin)

    return parse_object(text, _struct_ddl(TEXT_FIELDS), parse_remaining_fields)


def _struct_ddl(fields: dict[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
        + ">"
    )


def _content_rejection_reason() -> Column:
    zero_id = (col("userid") == 0) | (col("venueid") == 0)
    empty_text = (col("created_at") == "") | (col("partitionkey") == "")
    return when(zero_id, "zero_id").when(empty_text, "empty_text")


def _all_not_null(values: list[Column]) -> Column:
    return reduce(operator.and_, (value.isNotNull() for value in values))
