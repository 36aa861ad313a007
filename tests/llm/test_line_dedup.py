"""Tests for line deduplication, which keeps a common line only in the last document that contains it."""

from collections import Counter

import pytest

from haunts.llm.line_dedup import drop_common_lines
from tests.llm.support import make_documents_df, with_clashing_columns
from tests.support import rows

pytestmark = pytest.mark.overlapping

FOOTER = "All rights reserved, 2024"


def run_line_dedup(spark, records, **options):
    return rows(drop_common_lines(make_documents_df(spark, records), **options))


def test_ignores_case_and_surrounding_whitespace_and_preserves_line_order(spark):
    records = [
        (1, f"a\n{FOOTER}\nb\n{FOOTER}\n"),
        (2, f"\t{FOOTER.upper()}\r"),
        (3, f"{FOOTER}\nc\n {FOOTER}"),
    ]
    assert run_line_dedup(spark, records) == Counter(
        [(1, "a\nb\n", 5, 2), (2, "", 1, 1), (*records[2], 3, 0)]
    )


def test_keeps_short_lines_and_lines_in_only_two_documents(spark):
    short, long = "é" * 19, "é" * 20
    records = [
        (1, f"{short}\n{long}\n{FOOTER}\n{FOOTER}"),
        (2, f"{short}\n{long}\n{FOOTER}"),
        (3, f"{short}\n{long}"),
    ]
    expected = [
        (1, f"{short}\n{FOOTER}\n{FOOTER}", 4, 1),
        (2, f"{short}\n{FOOTER}", 3, 1),
        (*records[2], 2, 0),
    ]
    assert run_line_dedup(spark, records) == Counter(expected)


def test_only_ascii_letters_and_spaces_are_normalised(spark):
    records = [
        (1, f"É{FOOTER}"),
        (2, f"é{FOOTER} "),
        (3, f"é{FOOTER.upper()}"),
        (4, f"é{FOOTER}"),
    ]
    assert {row[0] for row in run_line_dedup(spark, records, min_docs=2) if row[3]} == {
        3
    }


def test_rows_with_same_id_count_as_one_document_and_null_id_sorts_first(spark):
    records = [
        (1, FOOTER),
        (1, FOOTER),
        (1, f"x\n{FOOTER}"),
        (None, FOOTER),
        (None, f"{FOOTER}\ny"),
        (5, None),
    ]
    assert not any(n_dropped for *_, n_dropped in run_line_dedup(spark, records))
    expected = [(1, "", 1, 1)] * 2 + [
        (1, "x", 2, 1),
        (None, "", 1, 1),
        (None, "y", 2, 1),
        (5, "", 1, 0),
    ]
    assert run_line_dedup(spark, [*records, (2, FOOTER)]) == Counter(
        [*expected, (2, FOOTER, 1, 0)]
    )


def test_drops_common_lines_from_very_long_text(standard):
    unique_lines = [f"line {number} of a very long text" for number in range(30_000)]
    records = [(1, f"\n{FOOTER}\n".join(unique_lines)), (2, FOOTER), (3, FOOTER)]
    assert (1, "\n".join(unique_lines), 59_999, 29_999) in run_line_dedup(
        standard, records
    )


def test_preserves_other_columns_and_handles_empty_table(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, [(doc_id, FOOTER) for doc_id in range(3)])
    )
    result = drop_common_lines(docs.selectExpr("*", "'old' AS n_lines"))
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert rows(result, "positions", "n_lines", "n_dropped") == {
        ("mine", 1, 1): 2,
        ("mine", 1, 0): 1,
    }
    assert not run_line_dedup(spark, [])
