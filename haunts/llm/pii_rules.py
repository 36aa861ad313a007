"""Finds personal data by its form alone, and other tokens that look like identifiers, with built-in functions.

The expressions use possessive quantifiers and look-behinds. They match what the plain forms would, but in linear
time and constant stack, even on a text that is one endless word or number.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    forall,
    inline_outer,
    left,
    length,
    lit,
    reduce,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    when,
)

from haunts.llm.corpus import ROW_KEY, let, row_key, sanitized_text

# The kind of a token that has the look of an identifier, whether or not it is one.
CANDIDATE = "candidate"

# So many characters on each side of a match are its context.
CONTEXT_CHARS = 48


class PiiRule(NamedTuple):
    """Matches of ``pattern`` that pass ``check``. A text without a match of ``hint`` need not be searched."""

    hint: str
    pattern: str
    check: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (place % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    luhn_sum = reduce(
        transform(split(reverse(_extract_digits(value)), ""), weighted),
        lit(0),
        lambda a, b: a + b,
    )
    return when(
        length(_extract_digits(value)).between(14, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_identifier(value: Column) -> Column:
    return length(value).between(6, 200) & (
        value.contains("@") | (length(_extract_digits(value)) >= 3)
    )


RULES = {
    "email": PiiRule(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": PiiRule(
        r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip
    ),
    "card": PiiRule("[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": PiiRule(
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
}

# Groups of digits with their separators, or letters and digits that are held together by single marks.
_CANDIDATE_RULE = PiiRule(
    "[0-9@]",
    r"(?<![\p{L}0-9])(?:[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++)++(?![\p{L}@])"
    r"|(?=[A-Za-z._+/-]{0,40}+[0-9@])[A-Za-z0-9]++(?:[._%+@/-][A-Za-z0-9]++)*+)",
    _is_identifier,
)


def find_mentions(docs: DataFrame) -> DataFrame:
    """``ROW_KEY, kind, start, end, value, before, after`` for each match that passes its check.

    Each kind is searched on its own, leftmost first and without overlaps. Positions count code points from 0, with
    the end excluded. Candidates that overlap a match of another kind are left out.
    """
    text = col("text")
    texts = docs.select(*row_key(), sanitized_text().alias("text")).filter(
        text.rlike("[0-9@]")
    )
    rules = RULES | {CANDIDATE: _CANDIDATE_RULE}
    matches = concat(*[_find_matches(text, kind, rule) for kind, rule in rules.items()])
    # The outer form keeps the optimizer from searching the text a second time, just to test for an empty list.
    found = (
        texts.select(*ROW_KEY, inline_outer(matches))
        .dropna(subset="kind")
        .distinct()
        .repartition(*ROW_KEY)
    )

    so_far = Window.partitionBy(*ROW_KEY, "kind").orderBy("ordinal")
    placed = found.withColumn("end", F.sum("advance").over(so_far).cast("int")).filter(
        "passes"
    )
    placed = placed.withColumn("start", col("end") - length("value"))

    certain = col("kind") != CANDIDATE
    document = Window.partitionBy(*ROW_KEY)
    last_end = F.max(when(certain, col("end"))).over(document.orderBy("start"))
    next_start = F.min(when(certain, col("start"))).over(
        document.orderBy(desc("start"))
    )
    overlaps = coalesce(
        (last_end > col("start")) | (next_start < col("end")), lit(False)
    )
    mentions = placed.withColumn("stays", certain | ~overlaps).filter("stays")
    return mentions.select(*ROW_KEY, "kind", "start", "end", "value", "before", "after")


def find_assigned_secrets(mentions: DataFrame) -> DataFrame:
    """``value, kind`` of the long candidates that are assigned as credentials are in source code."""
    assigned = col("before").rlike(r"""(?:token|secret|key|password) ?= ?["']\z""") & (
        length("value") >= 20
    )
    return mentions.filter(assigned & (col("kind") == CANDIDATE)).select(
        "value", lit("secret").alias("kind")
    )


def _find_matches(text: Column, kind: str, rule: PiiRule) -> Column:
    """All matches of a rule. No function gives their positions, so each tells how far it ends after the one before."""

    def described(gaps: Column, value: Column, ordinal: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            ordinal.alias("ordinal"),
            (length(gaps[ordinal]) + length(value)).alias("advance"),
            rule.check(value).alias("passes"),
            value.alias("value"),
            right(gaps[ordinal], lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[ordinal + 1], lit(CONTEXT_CHARS)).alias("after"),
        )

    def between(gaps: Column) -> Column:
        values = regexp_extract_all(text, lit(rule.pattern), 0)
        return transform(values, lambda value, ordinal: described(gaps, value, ordinal))

    return when(
        text.rlike(rule.hint), let(split(text, rule.pattern), between)
    ).otherwise(array())
