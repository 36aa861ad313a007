"""Tests for suffix sorting and substring deduplication against a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haunts.llm.substring_dedup import remove_repeated_substrings
from haunts.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, suffix_array
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    with_clashing_columns,
)

REPETITIVE_BYTES = st.lists(
    st.tuples(st.binary(max_size=4) | st.just(b"\0"), st.integers(1, 70)), max_size=6
).map(lambda runs: b"".join(fragment * count for fragment, count in runs) * 2)


def brute_force(records, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in records]
    substring_counts = Counter(
        data[start : start + length]
        for _, data in encoded_docs
        for start in range(len(data) - length + 1)
    )
    results = Counter()
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if substring_counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        results[
            doc_id,
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        ] += 1
    return results


def run_substring_dedup(docs_df, *args):
    result = (
        remove_repeated_substrings(docs_df, *args)
        .select("doc_id", "removed", "kept")
        .collect()
    )
    return Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in result
    )


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 3), st.integers(1, 200))
def test_suffix_array_is_sorted_lexicographically(text, step, bucket_suffixes):
    positions = np.arange(0, len(text), step)
    order = suffix_array(np.frombuffer(text, np.uint8), positions, bucket_suffixes)
    assert order.tolist() == sorted(positions, key=lambda position: text[position:])


def test_suffix_array_is_sorted_for_large_block():
    text = random_prose(random.Random(2), 15_000).encode()
    order = suffix_array(np.frombuffer(text, np.uint8), np.arange(len(text)))
    assert np.array_equal(
        order,
        sorted(range(len(text)), key=lambda position: text[position : position + 200]),
    )


@pytest.mark.overlapping
@pytest.mark.parametrize(
    ("length", "block_bytes"), [(200, 2**20), (200, 3000), (30, 500), (2, 10_000)]
)
def test_dedup_matches_brute_force(spark, length, block_bytes):
    rng = random.Random(length)
    passage = random_prose(rng, 60)
    long_text = random_prose(rng, 400)
    texts = [
        f"{random_prose(rng, 30)} {passage[rng.randint(0, 150) :]} {random_prose(rng, 30)}"
        for _ in range(40)
    ]
    texts += [
        long_text,
        long_text,
        long_text.replace("ka", "ko", 9),
        "a" * 2000,
        "abc" * 67,
        random_prose(rng, 50) * 3,
        random_prose(rng, 99),
    ]
    records = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (0, texts[0]),
        (1, random_prose(rng, 80)),
        (None, passage),
    ]
    assert run_substring_dedup(
        make_documents_df(spark, records), length, block_bytes
    ) == brute_force(records, length)


@pytest.mark.overlapping
def test_length_threshold_is_exact_and_matches_never_span_documents(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=600))
    at_threshold = letters[:200]
    below_threshold = letters[200:399]
    split_text = letters[400:]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        split_text[:99],
        split_text[99:],
        split_text,
    ]
    result = run_substring_dedup(
        make_documents_df(spark, list(enumerate(texts)), partitions=1)
    )
    assert sorted(result)[:2] == [(0, ((1, 201),), b"12"), (1, ((1, 201),), b"34")]
    assert not any(spans for _, spans, _ in sorted(result)[2:])


@pytest.mark.overlapping
def test_dedup_handles_long_text_column_name_collisions_and_empty_input(spark):
    rng = random.Random(1)
    long_text = random_prose(rng, 40_000)
    records = [
        (1, long_text + long_text[65_000:66_000]),
        (2, long_text[130_000:140_000] + "é" * 40_000),
    ]
    assert run_substring_dedup(
        with_clashing_columns(make_documents_df(spark, records))
    ) == brute_force(records, 200)
    assert not run_substring_dedup(make_documents_df(spark, []))
