"""Tests for PII rules against reference regexes, and for bootstrapping on injected identifiers.

All addresses, numbers, tokens and account names here are synthetic test data.
"""

import random
import re
from collections import Counter

import pytest

from haunts.llm.pii import find_pii, redact, with_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    with_clashing_columns,
)
from tests.support import make_df, rows

pytestmark = pytest.mark.overlapping

CARD = "4111 1111 1111 1111"


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    checksum = sum(
        sum(divmod(digit * (i % 2 + 1), 10))
        for i, digit in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def collect_spans(docs_df, learned, findings=None):
    annotated_rows = with_spans(docs_df, findings or find_pii(docs_df)).collect()
    return [
        (
            row.doc_id,
            row.text,
            tuple(span[:3] for span in row.spans if span.learned == learned),
        )
        for row in annotated_rows
    ]


def learned_values(docs_df, findings):
    return {
        (kind, text[start:end])
        for _, text, spans in collect_spans(docs_df, True, findings)
        for kind, start, end in spans
    }


def test_rule_spans_match_reference_regexes(standard):
    rng = random.Random(0)
    fragments = [
        *"@.+- ()\n😀é_07",
        "ab",
        "x@y.z",
        "1.2.3",
        "255",
        "256",
        "0009",
        "+1 555",
        "123-4567",
        CARD,
        " ; ",
    ]
    records = [
        *((i, "".join(rng.choices(fragments, k=40))) for i in range(400)),
        *EDGE_CASE_ROWS,
    ]
    records += [records[0], (1, records[2][1]), (None, records[3][1])]
    expected = [(doc_id, text, brute_force(text)) for doc_id, text in records]
    assert {span[0] for *_, spans in expected for span in spans} == set(REFERENCE_RULES)
    assert Counter(
        collect_spans(
            with_clashing_columns(make_documents_df(standard, records)), False
        )
    ) == Counter(expected)


def test_very_long_words_and_numbers_scan_in_linear_time(standard):
    texts = [
        f"{fragment * 200_000} ; me@example.org"
        for fragment in ("a", "1", "1 ", "a.", "a-1", "+1")
    ]
    texts.append("me@example.org " * 20_000)
    spans_by_doc = {
        doc_id: spans
        for doc_id, _, spans in collect_spans(
            make_documents_df(standard, list(enumerate(texts))), False
        )
    }
    assert [len(spans_by_doc[doc_id]) for doc_id in range(len(texts))] == [1] * 6 + [
        20_000
    ]


def test_bootstrapping_iteratively_learns_new_formats_and_patterns(spark):
    rng = random.Random(1)
    local_numbers = [f"555-01{i:02}" for i in range(9)]
    lines = [f"ring me on +1 202 555 01{i:02}" for i in range(30)]
    lines += [
        f"{prefix} {number}"
        for number in local_numbers[:8]
        for prefix in ("ring me on", "our hotline:")
    ]
    lines += [
        f"our hotline: {local_numbers[8]}",
        f"without any cue {local_numbers[0]}",
        "built in 1999-2004",
        "order AB-12345",
    ]
    # A word that precedes identifiers, but far more often precedes other words, is not a reliable pattern.
    lines += [f"the user{i}@example.org" for i in range(9)] + [
        "the X-99999",
        *["the weather"] * 30,
    ]
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"{random_prose(rng, 9)} {line} {random_prose(rng, 9)}")
            for doc_id, line in enumerate(lines)
        ],
    )
    findings = find_pii(docs_df)
    assert learned_values(docs_df, findings) == {
        ("phone", number) for number in local_numbers
    }
    assert {("me on _", "phone"), ("our hotline _", "phone")} <= set(
        rows(findings.patterns, "pattern", "kind")
    )


def test_seeds_can_define_custom_pii_kind(spark):
    accounts = [f"QX-{i:05}" for i in range(8)]
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"Customer number: {account}.")
            for doc_id, account in enumerate(accounts)
        ],
    )
    seeds_df = make_df(
        spark,
        [*(("account", seed) for seed in accounts[:4]), (None, "x")],
        "kind string, value string",
    )
    assert learned_values(docs_df, find_pii(docs_df, seeds_df)) == {
        ("account", account) for account in accounts
    }


def test_rule_matched_secrets_bootstrap_other_secret_formats(spark):
    texts = [f'token = "{"0a" * 15}{i}"' for i in range(5)] + ["TOKEN: Zq-77419"]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    assert ("secret", "Zq-77419") in learned_values(docs_df, find_pii(docs_df))


def test_redaction_covers_overlapping_spans_and_preserves_other_rows(spark):
    docs_df = make_documents_df(
        spark, [(1, f"😀 me@10.0.0.1, {CARD}!"), *EDGE_CASE_ROWS]
    )
    assert rows(redact(docs_df, find_pii(docs_df))) == Counter(
        [(1, "😀 [email], [card]!"), *EDGE_CASE_ROWS]
    )


def test_empty_input_returns_no_spans(spark):
    assert not collect_spans(make_documents_df(spark, []), False)
