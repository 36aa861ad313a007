"""Tests for sketch merging, downsampling and containment estimates between texts of very different sizes."""

import random

import pytest
from pyspark.sql.functions import col, lit

from haunts.llm import fingerprints as prints
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    with_clashing_columns,
)
from tests.support import make_df, rows

pytestmark = pytest.mark.overlapping


def evaluate(spark, first, second, *measures):
    pair_df = make_df(spark, [(first, second)], "first string, second string")
    return tuple(
        pair_df.select(
            *[measure(col("first"), col("second")) for measure in measures]
        ).first()
    )


def make_sketch_measure(measure, scale=prints.SCALE):
    return lambda first, second: measure(
        prints.sketch(first, scale), prints.sketch(second, scale)
    )


def test_measures_are_exact_at_scale_one(spark):
    measures = make_sketch_measure(prints.containment, 1), make_sketch_measure(
        prints.resemblance, 1
    )
    assert evaluate(spark, "a b c d e f g h", "X  A b c d e F\ng y z", *measures) == (
        3 / 4,
        3 / 7,
    )


def test_estimates_containment_of_short_text_in_long_text(spark):
    rng = random.Random(0)
    short_text = random_prose(rng, 2000)
    long_text = random_prose(rng, 200_000)
    measures = make_sketch_measure(prints.containment), make_sketch_measure(
        prints.resemblance
    )
    assert evaluate(spark, short_text, f"{long_text} {short_text}", *measures) == (
        1,
        pytest.approx(0.01, abs=0.003),
    )
    assert evaluate(
        spark,
        f"{short_text} {random_prose(rng, 2000)}",
        long_text + short_text,
        *measures,
    )[0] == pytest.approx(0.5, abs=0.07)


def test_merge_and_downsample_commute_and_hex_round_trip_is_lossless(spark):
    def merge_then_downsample(first, second):
        return prints.downsample_sketch(
            prints.merge(prints.sketch(first, 2), prints.sketch(second, 2)), 8
        )

    def round_trip_hex(first, second):
        return prints.sketch_from_hex(
            prints.sketch_to_hex(make_sketch_measure(prints.merge)(first, second))
        )

    rng = random.Random(1)
    texts = random_prose(rng, 900), random_prose(rng, 700)
    sketches = evaluate(
        spark,
        *texts,
        make_sketch_measure(prints.merge),
        merge_then_downsample,
        round_trip_hex,
    )
    assert sketches[0] == sketches[1] == sketches[2]
    assert len(sketches[0]) == pytest.approx(1600 / 8, rel=0.2)


def test_containment_in_merged_corpus_sketch(spark):
    corpus = prints.with_sketches(
        make_documents_df(
            spark, [(1, "a b c d e"), (2, "b c d e f"), (3, "b c d e f")]
        ),
        scale=1,
    )
    docs = prints.with_sketches(
        make_documents_df(spark, [(1, "a b c d e f g h"), (2, "other"), (3, None)]),
        scale=1,
    )
    assert dict(rows(prints.containment_in_corpus(docs, corpus)).keys()) == {
        1: 0.5,
        2: 0.0,
        3: None,
    }


def test_handles_edge_case_rows_column_collisions_and_empty_table(spark):
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)).withColumn(
        "sketch", lit("old")
    )
    result = prints.with_sketches(docs, scale=1).collect()
    assert len(result) == len(EDGE_CASE_ROWS)
    assert all(bool(row.sketch) == bool((row.text or "").strip()) for row in result)
    assert evaluate(
        spark,
        "",
        None,
        make_sketch_measure(prints.containment),
        make_sketch_measure(prints.resemblance),
    ) == (1, 1)
    assert evaluate(
        spark,
        "",
        "word",
        make_sketch_measure(prints.containment, 1),
        make_sketch_measure(prints.resemblance, 1),
    ) == (0, 0)
    assert not prints.with_sketches(make_documents_df(spark, [])).collect()
