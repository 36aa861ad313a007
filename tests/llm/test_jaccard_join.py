"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter

import pytest

from haunts.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    with_clashing_columns,
    words,
)
from tests.support import rows

pytestmark = pytest.mark.overlapping


def shingles(text, width):
    tokens = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + bool(tokens))
    }


def brute_force(records, similarity):
    shingle_sets = [shingles(text, similarity.words) for _, text in records]
    ids = [doc_id for doc_id, _ in records]
    candidates = [
        i for i in range(len(records)) if shingle_sets[i] and ids[i] is not None
    ]
    edges = [
        (i, j)
        for i in candidates
        for j in candidates
        if i != j
        and 100 * len(shingle_sets[i] & shingle_sets[j])
        >= similarity.percent * len(shingle_sets[i] | shingle_sets[j])
    ]
    roots = dict(zip(ids, ids))
    while updates := [
        (ids[i], roots[ids[j]]) for i, j in edges if roots[ids[j]] < roots[ids[i]]
    ]:
        roots.update(updates)
    degrees = Counter(i for i, _ in edges)
    return Counter(
        (ids[i], len(shingle_sets[i]), roots[ids[i]], degrees[i])
        for i in range(len(records))
    )


def make_near_duplicate_texts(rng):
    """Generate near-duplicates through small edits to a few originals, plus unrelated texts that share a passage."""
    texts = [words(rng, size) for size in (2, 9, 30, 60, 150)]
    for _ in range(150):
        edited = rng.choice(texts).copy()
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
        texts.append(edited)
    passage = words(rng, 40)
    return [
        " ".join(text)
        for text in texts
        + [passage + words(rng, rng.randint(1, 30)) for _ in range(30)]
    ]


@pytest.mark.parametrize(
    ("similarity", "fragments", "home_shingles"),
    [
        (SimilarityConfig(3, 90), 4, 400_000),
        (SimilarityConfig(5, 80), 3, 500),
        (SimilarityConfig(1, 40), 7, 900),
    ],
)
def test_groups_and_link_counts_equal_brute_force(
    spark, similarity, fragments, home_shingles
):
    rng = random.Random(fragments)
    texts = make_near_duplicate_texts(rng)
    records = [
        *zip(rng.sample(range(1000), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (9006, texts[4]),
        (None, texts[4]),
    ]
    result = jaccard_join(
        make_documents_df(spark, records), similarity, fragments, home_shingles
    )
    assert rows(near_duplicate_groups(result)) == brute_force(records, similarity)


def test_threshold_is_inclusive_and_overlaps_are_reported(spark):
    records = [
        (1, "a b c d e f g h i j"),
        (2, "A\tb  c d e f g h i"),
        (3, "a b c d e f g h x"),
        (4, "É"),
        (5, "é"),
    ]
    result = jaccard_join(make_documents_df(spark, records), SimilarityConfig(1, 90))
    assert rows(result.links, "overlap", "union_size") == {(9, 10): 1}


def test_near_duplicate_clique_is_not_expanded_into_pairs(spark):
    original = random_prose(random.Random(0), 200)
    records = [(doc_id, f"{original} ending{doc_id}") for doc_id in range(300)]
    result = jaccard_join(make_documents_df(spark, records))
    assert result.neighbours.count() == len(records) - 1
    assert rows(near_duplicate_groups(result), "component_id", "n_links") == {
        (0, len(records) - 1): len(records)
    }


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(0)
    long_text = random_prose(rng, 120_000)
    short_text = random_prose(rng, 50)
    records = [
        (4, long_text),
        (2, f"{long_text} the end"),
        (3, long_text),
        (7, short_text),
        (7, short_text),
        (8, ""),
        (9, ""),
        (None, long_text),
    ]
    docs = with_clashing_columns(make_documents_df(spark, records))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "row") == Counter(
        (doc_id, "mine") for doc_id in (2, 7, 8, 9, None)
    )


def test_empty_table(spark):
    assert not rows(near_duplicate_groups(jaccard_join(make_documents_df(spark, []))))
