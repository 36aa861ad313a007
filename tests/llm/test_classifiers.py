"""Test the quality and toxicity classifiers on held-out documents, and the label model on votes of known accuracy.

The low-quality and toxic examples are synthetic.
"""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from haunts.llm.label_model import fit_label_model
from haunts.llm.quality import drop_low_quality, fit_quality, score_quality
from haunts.llm.text_statistics import STATISTICS, text_statistics
from haunts.llm.toxicity import fit_toxicity, score_toxicity
from haunts.llm.toxicity_voters import Terms, Voters
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    with_clashing_columns,
    words,
)
from tests.support import make_df, rows

ENGLISH_INSULTS = [
    "idiot",
    "moron",
    "loser",
    "pathetic",
    "scum",
    "trash",
    "clown",
    "jerk",
]
INVENTED_INSULTS = ["zwirg", "quaxel", "fnurp", "glubz", "wozzik"]


def make_labels_df(spark, pairs):
    return make_df(spark, list(pairs), "doc_id bigint, label int")


def make_quality_examples(rng, count):
    def make_low_quality_text(size):
        tokens = words(rng, size)
        return rng.choice(
            [
                "### ".join(tokens),
                "!! ".join(tokens).upper(),
                " | ".join(tokens),
                " ".join(tokens[:3] * size),
            ]
        )

    labels = [int(rng.random() < 0.7) for _ in range(count)]
    return [
        (random_prose(rng, size) if label else make_low_quality_text(size), label)
        for label in labels
        for size in [rng.randint(30, 300)]
    ]


def make_toxicity_examples(rng, count, insults):
    def make_text(is_toxic):
        tokens = words(rng, rng.randint(30, 150)) + rng.choices(insults, k=4 * is_toxic)
        return " ".join(rng.sample(tokens, len(tokens)))

    return [
        (make_text(is_toxic), is_toxic)
        for is_toxic in (int(rng.random() < 0.15) for _ in range(count))
    ]


def to_dataframes(spark, examples):
    texts, labels = zip(*examples)
    return make_documents_df(spark, list(enumerate(texts))), make_labels_df(
        spark, enumerate(labels)
    )


def accuracy(spark, score_fn, model, examples):
    scores = dict(
        score_fn(to_dataframes(spark, examples)[0], model)
        .select("doc_id", "score")
        .collect()
    )
    return np.mean(
        [(scores[doc_id] >= 0.7) == label for doc_id, (_, label) in enumerate(examples)]
    )


def test_text_statistics_on_short_text():
    stats = dict(zip(STATISTICS, text_statistics(pa.array(["Go go go go ##\n1"]))[0]))
    expected_ratios = {
        "upper_case": 1 / 16,
        "symbols": 2 / 16,
        "repeated_words": 2 / 6,
        "words_without_letters": 2 / 6,
    }
    assert {name: stats[name] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios
    )
    assert stats["log_words"] == pytest.approx(np.log(7))
    assert not text_statistics(pa.array([""])).any()


@pytest.mark.overlapping
def test_quality_model_matches_closed_form_ridge_regression(spark):
    rng = random.Random(0)
    examples = make_quality_examples(rng, 300)
    model = fit_quality(*to_dataframes(spark, examples), ridge=0.1)
    features = model.features(text_statistics(pa.array([text for text, _ in examples])))
    gram = features.T @ features + 0.1 * np.eye(features.shape[1])
    target = features.T @ [label for _, label in examples]
    assert model.weights == pytest.approx(np.linalg.solve(gram, target), abs=1e-8)
    assert (np.diff(model.probabilities) >= 0).all()
    assert accuracy(spark, score_quality, model, make_quality_examples(rng, 300)) > 0.97


@pytest.mark.overlapping
@pytest.mark.parametrize(
    "labels", [[], [(9004, 1), (9005, 1), (9006, None), (None, 0), (77, 0)]]
)
def test_drops_only_blank_texts_without_negative_examples(spark, labels):
    records = [*EDGE_CASE_ROWS, (1, random_prose(random.Random(0), 500_000))]
    docs = with_clashing_columns(make_documents_df(spark, records))
    filtered = drop_low_quality(docs, fit_quality(docs, make_labels_df(spark, labels)))
    assert filtered.columns == docs.columns
    assert rows(filtered, "doc_id", "text") == Counter(
        row for row in records if (row[1] or "").strip()
    )


def test_label_model_estimates_accuracies_and_detects_correlated_voter_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    firing_rates = np.array(
        [[0.01, 0.05, 0.02, 0.10, 0.30], [0.70, 0.60, 0.50, 0.80, 0.30]]
    )
    votes = rng.random((len(true_labels), 5)) < firing_rates[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(true_labels)) < 0.02)]
    )
    combinations, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(combinations, counts, np.full(len(counts), np.nan))
    assert model.firing[:, :5] == pytest.approx(firing_rates, abs=0.03)
    assert model.accuracies == pytest.approx(
        [true_labels[fired].mean() for fired in votes.T], abs=0.03
    )
    assert model.correlations[3, 5] > 0.85
    assert abs(model.correlations[0, 1]) < 0.03
    single_posterior, correlated_posterior = model.posterior(
        np.array([[0, 0, 0, 1, 0, 0], [0, 0, 0, 1, 0, 1]])
    )
    assert correlated_posterior == pytest.approx(single_posterior, abs=0.05)


def test_voters_match_words_stems_and_phrases():
    texts = [
        "You are such an IDIOT!",
        "“Trash”,shitty",
        "an idiotic classic",
        "idiot " + "word " * 2000,
        "",
    ]
    fired = [
        set(np.compress(votes, Voters().names))
        for votes in Voters().vote(Terms(pa.array(texts)))
    ]
    assert fired == [
        {"stupidity", "name_calling"},
        {"disgust", "profanity", "density"},
        set(),
        set(),
        set(),
    ]


@pytest.mark.overlapping
def test_toxicity_model_generalises_beyond_lexicons_without_labels(spark):
    rng = random.Random(1)
    insults = [*ENGLISH_INSULTS, *INVENTED_INSULTS[:2]]
    model = fit_toxicity(
        to_dataframes(spark, make_toxicity_examples(rng, 600, insults))[0]
    )
    assert (
        accuracy(
            spark, score_toxicity, model, make_toxicity_examples(rng, 300, insults)
        )
        > 0.98
    )
    assert set(INVENTED_INSULTS[:2]) <= set(model.features.terms) - set(
        model.features.voters.terms
    )


@pytest.mark.overlapping
def test_toxicity_model_learns_non_english_insults_from_partial_labels(spark):
    rng = random.Random(2)
    docs, labels = to_dataframes(
        spark, make_toxicity_examples(rng, 600, INVENTED_INSULTS)
    )
    model = fit_toxicity(docs, labels.filter("doc_id < 200"), max_training_docs=400)
    assert (
        accuracy(
            spark,
            score_toxicity,
            model,
            make_toxicity_examples(rng, 300, INVENTED_INSULTS),
        )
        > 0.98
    )


@pytest.mark.overlapping
def test_edge_case_rows_have_low_toxicity_scores(spark):
    records = [*EDGE_CASE_ROWS, (1, random_prose(random.Random(0), 500_000))]
    docs = with_clashing_columns(make_documents_df(spark, records))
    scored = score_toxicity(
        docs,
        fit_toxicity(
            docs, make_labels_df(spark, [(9001, 0), (9005, 0), (9005, None), (None, 1)])
        ),
    )
    assert rows(scored.filter("score BETWEEN 0 AND 0.3"), "doc_id", "text") == Counter(
        records
    )


@pytest.mark.overlapping
def test_empty_tables(spark):
    docs = make_documents_df(spark, [])
    labels = make_labels_df(spark, [])
    assert not rows(score_toxicity(docs, fit_toxicity(docs, labels)))
    assert not rows(score_quality(docs, fit_quality(docs, labels)))
