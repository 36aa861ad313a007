"""Test that spaced seeds find exactly the same overlaps as a brute-force comparison of all alignments."""

import random
from collections import Counter
from itertools import combinations

import pytest

from haunts.llm import corpus, decontamination
from haunts.llm.decontamination import OverlapRule, drop_contaminated, flag_contaminated
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    with_clashing_columns,
)
from tests.support import make_df, rows

ITEM = [f"w{index}" for index in range(13)]


def make_benchmark_df(spark, *texts):
    return make_df(spark, list(enumerate(texts)), "item_id bigint, text string")


def overlaps(spark, records, *items):
    flagged = flag_contaminated(
        make_documents_df(spark, records), make_benchmark_df(spark, *items)
    )
    return {
        row.doc_id: [tuple(overlap) for overlap in row.overlaps]
        for row in flagged.collect()
        if row.contaminated
    }


def brute_force(text, items):
    matches = []
    for item_id, item in enumerate(items):
        for shift in range(-len(item), len(text)):
            starts = [
                start
                for start in range(
                    max(shift, 0), min(len(text), len(item) + shift) - 12
                )
                if sum(
                    text[pos] == item[pos - shift] for pos in range(start, start + 13)
                )
                >= 10
            ]
            matches += [(item_id, starts[0], starts[-1] + 13)] if starts else []
    return sorted(matches)


@pytest.mark.overlapping
def test_overlap_allows_three_but_not_four_substitutions_in_thirteen_words(standard):
    substitutions = [*combinations(range(13), 3), *combinations(range(13), 4)]
    texts = [
        " ".join("other" if pos in positions else word for pos, word in enumerate(ITEM))
        for positions in substitutions
    ]
    actual = overlaps(standard, list(enumerate(texts)), " ".join(ITEM))
    assert actual == {
        doc_id: [(0, 0, 13)]
        for doc_id, positions in enumerate(substitutions)
        if len(positions) == 3
    }


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_overlaps_equal_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", broadcast_limit)
    monkeypatch.setattr(corpus, "BROADCAST_IDS", broadcast_limit)
    rng = random.Random(0)
    items, texts = (
        [rng.choices("abc", k=rng.randint(13, 30)) for _ in range(count)]
        for count in (4, 40)
    )
    expected = {
        doc_id: matches
        for doc_id, text in enumerate(texts)
        if (matches := brute_force(text, items))
    }
    assert 5 < len(expected) < 35
    assert (
        overlaps(spark, list(enumerate(map(" ".join, texts))), *map(" ".join, items))
        == expected
    )


@pytest.mark.overlapping
def test_ignores_case_and_punctuation_and_requires_full_match_for_short_items(spark):
    question = "what is the capital city of the moon"
    records = [
        (1, "Well: WHAT is the capital-city\nof the Moon?"),
        (2, question.replace("moon", "sun")),
        (3, "yes no"),
    ]
    assert overlaps(spark, records, "yes no", question, question.upper(), None, "") == {
        1: [(1, 1, 9)]
    }


@pytest.mark.overlapping
def test_preserves_edge_case_rows_and_detects_overlap_at_end_of_long_text(standard):
    item = " ".join(ITEM)
    contaminated_rows = [
        (1, f"{random_prose(random.Random(0), 200_000)} {item}"),
        (None, item),
        (9006, item),
        (2, item),
        (2, item),
    ]
    docs = with_clashing_columns(
        make_documents_df(standard, EDGE_CASE_ROWS + contaminated_rows)
    ).selectExpr("*", "'mine' AS contaminated")
    filtered = drop_contaminated(docs, make_benchmark_df(standard, item))
    assert filtered.columns == docs.columns
    assert rows(filtered, "doc_id", "text", "contaminated") == Counter(
        (*row, "mine") for row in EDGE_CASE_ROWS
    )


@pytest.mark.overlapping
def test_empty_tables(spark):
    assert overlaps(spark, [], " ".join(ITEM)) == overlaps(spark, EDGE_CASE_ROWS) == {}


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        OverlapRule(masks=("11111",))
