"""Helpers for building small synthetic corpora."""

import random

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ter",
    "shu",
    "ban",
    "vé",
    "or",
    "ñu",
    "dis",
    "po",
    "rei",
]

# Null, blank and unusual texts, null ids, a duplicate row and an id with two texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r "),
    (9004, "one"),
    (None, "a row without an id"),
    (None, None),
    (9005, "the same row twice"),
    (9005, "the same row twice"),
    (9006, "one id with this text"),
    (9006, "and with another 😀 日本語 \x00 text"),
    (-(2**63), "the smallest id"),
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: random.Random, count: int) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=count)
    return "".join(
        word + separator for word, separator in zip(words(rng, count), separators)
    ).strip()


def make_documents_df(spark, records, partitions=3):
    return make_df(spark, records, DOCS_SCHEMA).repartition(partitions)


def with_clashing_columns(docs):
    """Add columns whose names collide with the operators' internal columns."""
    names = "id_key text_key position positions line lines salt start end runs words kind value label row size home"
    return docs.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in [*names.split(), "a.b"]]
    )
