"""A toxicity classifier trained by weak supervision (Ratner et al., "Data programming", 2016).

1. Lexicon and regex labeling functions (voters) vote on every document. If labels are available, terms associated
   with toxic documents form additional lexicons, which extends coverage to other languages.
2. A generative label model estimates the voters' accuracies and dependencies from the votes on the whole corpus,
   and assigns each document a posterior probability.
3. A logistic regression is trained on these soft labels. Its features also include terms that no voter covers.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    log,
    pmod,
    stack,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from haunts.llm.arrays import (
    limit_arrow_batch_bytes,
    unflatten_lists,
    run_start_mask,
    slice_batches,
    make_text_udf,
)
from haunts.llm.corpus import (
    aggregate_labels,
    labelled_texts,
    row_key,
    materialize_and_free_shuffle,
    sanitized_text,
)
from haunts.llm.fingerprints import shingle_hashes
from haunts.llm.label_model import LabelModel, fit_label_model
from haunts.llm.toxicity_voters import Terms, Voters

THRESHOLD = 0.7
MAX_TRAINING_DOCS = 40_000
MAX_TERMS = 4000

# Vote combinations are collected to the driver, and there can be up to 2 ** MAX_VOTERS of them.
MAX_VOTERS = 20

_LEARNED_LEXICONS = 6

# A toxic term must meet a minimum toxic document frequency and log-likelihood ratio against the base rate, and occur
# mostly in toxic documents. Term frequency is capped per document so that no single document can dominate.
_MIN_TOXIC_DOCS = 2.5
_MIN_EVIDENCE = 11.0
_COUNTED_USES = 3

# Smoothing constant added to the word count in densities, since one match is weak evidence in a very short text.
_EXTRA_WORDS = 100


class ToxicityFeatures(NamedTuple):
    """Feature extractor for the classifier: votes, overall term density and per-term densities."""

    voters: Voters
    terms: list[str]

    @property
    def size(self) -> int:
        return len(self.voters.names) + 1 + len(self.terms)

    def extract(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return the votes and the sparse features as COO ``(rows, columns, values)``, sorted by row and column."""
        terms = Terms(texts)
        votes, (text_indices, term_indices) = self.voters.vote(terms), terms.matches(
            self.terms
        )
        n_voters = votes.shape[1]
        vote_rows, vote_columns = np.nonzero(votes)
        flat_indices = [
            vote_rows * self.size + vote_columns,
            text_indices * self.size + n_voters,
        ]
        flat_indices, counts = np.unique(
            np.concatenate([*flat_indices, flat_indices[1] + 1 + term_indices]),
            return_counts=True,
        )
        rows, columns = np.divmod(flat_indices, self.size)
        densities = np.log1p(
            counts * _EXTRA_WORDS / (terms.words.counts[rows] + _EXTRA_WORDS)
        )
        return votes, (rows, columns, np.where(columns < n_voters, 1.0, densities))


class ToxicityModel(NamedTuple):
    """A linear classifier and the label model used to train it, whose voters are ``features.voters.names``."""

    features: ToxicityFeatures
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self) -> Column:
        """Return the probability that a row's ``text`` is toxic. Null or empty text has all-zero features."""

        def predict_proba(texts: pa.Array) -> np.ndarray:
            _, (rows, columns, values) = self.features.extract(texts)
            margins = (
                np.bincount(rows, self.weights[columns] * values, len(texts))
                + self.intercept
            )
            return 0.5 + 0.5 * np.tanh(margins / 2)

        return make_text_udf(predict_proba, "double")(sanitized_text())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters = Voters(),
    max_training_docs: int = MAX_TRAINING_DOCS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train on ``docs``, with optional ``labels(doc_id, label)`` marking some as toxic (1) or non-toxic (0).

    The lexicons are learned from all labelled documents and the label model from all documents. The classifier is
    fitted on a sample of about ``max_training_docs``, using the voters' terms and up to ``max_terms`` more. Null labels
    are ignored and conflicting labels are averaged. A model fitted on empty input scores every document 0.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    known_labels = aggregate_labels(
        docs.select("doc_id", lit(None).alias("label")) if labels is None else labels
    )
    if labels is not None and (
        toxic_terms := _select_toxic_terms(
            _deduplicate_by_min_hash(labelled_texts(docs, labels)), max_terms
        )
    ):
        learned_lexicons = {
            f"learned_{i}": toxic_terms[i::_LEARNED_LEXICONS]
            for i in range(_LEARNED_LEXICONS)
        }
        voters = voters._replace(lexicons={**voters.lexicons, **learned_lexicons})
    label_model, n_docs = _fit_vote_model(docs, known_labels, voters)

    texts = docs.select(row_key()[0], sanitized_text().alias("text"))
    sample = texts.where(
        pmod(xxhash64("id_key"), lit(max(n_docs, 1))) < max_training_docs
    )
    posterior_udf = make_text_udf(
        lambda batch: label_model.posterior(voters.vote(Terms(batch))), "double"
    )
    label = coalesce("label", posterior_udf("text")).alias("label")
    examples = _deduplicate_by_min_hash(
        sample.join(known_labels, "id_key", "left").select("text", label)
    )
    features = ToxicityFeatures(
        voters, sorted({*voters.terms, *_select_toxic_terms(examples, max_terms)})
    )
    return ToxicityModel(features, label_model, *_fit_classifier(examples, features))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` column with values from 0 to 1."""
    return docs.withColumn("score", model.score())


def _deduplicate_by_min_hash(examples: DataFrame) -> DataFrame:
    """Keep one example per minimum shingle hash.

    Otherwise every word of a heavily duplicated toxic text would appear toxic.
    """
    min_hash = array_min(shingle_hashes(col("text"), 4)).alias("family")
    deduplicated = examples.groupBy(min_hash).agg(
        F.min(struct("text", "label")).alias("example")
    )
    return materialize_and_free_shuffle(deduplicated.select("example.*"))


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return terms significantly overrepresented in toxic examples, by descending log-likelihood ratio."""
    toxic_chars, total_chars = examples.agg(
        F.sum(col("label") * length("text")), F.sum(length("text"))
    ).first()
    if not toxic_chars or toxic_chars >= total_chars:
        return []
    base_rate = toxic_chars / total_chars
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, uses double, toxic_uses double, toxic_docs double"
    )
    totals = partial_counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in partial_counts.columns[1:]]
    )
    rate = col("toxic_uses") / col("uses")
    divergence = rate * log(rate / base_rate) + coalesce(
        (1 - rate) * log((1 - rate) / (1 - base_rate)), lit(0)
    )
    toxic_terms = totals.withColumn(
        "evidence", F.round(col("uses") * divergence, 6)
    ).where(
        (col("toxic_docs") >= _MIN_TOXIC_DOCS)
        & (rate > (1.2 + base_rate) / 2.2)
        & (col("evidence") >= _MIN_EVIDENCE)
    )
    return [
        row["term"]
        for row in toxic_terms.orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .collect()
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        terms = Terms(batch["text"])
        labels = batch["label"].to_numpy()
        for form in map(pc.dictionary_encode, terms.forms):
            pairs = np.sort(
                terms.words.owners << 32 | form.indices.to_numpy()[terms.words.codes]
            )
            starts = np.flatnonzero(run_start_mask(pairs))
            codes, toxic_probs = pairs[starts] & 0xFFFFFFFF, labels[pairs[starts] >> 32]
            term_freqs = np.minimum(np.diff(starts, append=len(pairs)), _COUNTED_USES)
            weights = {
                "uses": term_freqs,
                "toxic_uses": term_freqs * toxic_probs,
                "toxic_docs": toxic_probs,
            }
            sums = {
                name: np.bincount(codes, weight, len(form.dictionary)) * 1.0
                for name, weight in weights.items()
            }
            partial_counts = pa.record_batch(
                {"term": form.dictionary.cast(pa.string())} | sums
            )
            yield partial_counts.filter(sums["uses"] > 0)


def _fit_vote_model(
    docs: DataFrame, known_labels: DataFrame, voters: Voters
) -> tuple[LabelModel, int]:
    """Fit the label model on the counts of each vote combination. Return the model and the document count."""
    if len(voters.names) > MAX_VOTERS:
        raise ValueError(
            f"there can be at most {MAX_VOTERS} voters, the learned ones included"
        )
    voter_bits = 1 << np.arange(len(voters.names))
    bitmask_udf = make_text_udf(
        lambda texts: voters.vote(Terms(texts)) @ voter_bits, "bigint"
    )
    bitmasks = docs.select(
        row_key()[0], bitmask_udf(sanitized_text()).alias("ballot")
    ).join(known_labels, "id_key", "left")
    combinations = bitmasks.groupBy("ballot", col("label").isNull())
    vote_stats = combinations.agg(
        count("*").alias("n_docs"), avg("label").alias("label")
    ).toArrow()
    vote_stats = vote_stats.sort_by([("ballot", "ascending"), ("label", "ascending")])
    bitmasks, counts, labels = (
        vote_stats[name].to_numpy() for name in ("ballot", "n_docs", "label")
    )
    return fit_label_model(bitmasks[:, None] & voter_bits > 0, counts, labels), int(
        counts.sum()
    )


def _fit_classifier(
    examples: DataFrame, features: ToxicityFeatures
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels and return its weights and intercept.

    An example with label ``p`` becomes a positive row with weight ``p`` and a negative row with weight ``1 - p``.
    """
    vector_type = to_arrow_type(VectorUDT())

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            _, (rows, columns, values) = features.extract(batch["text"])
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            sparse_tags = np.zeros(len(batch), np.int8)
            sizes = np.full(len(batch), features.size, np.int32)
            fields = [
                sparse_tags,
                sizes,
                unflatten_lists(columns.astype(np.int32), offsets),
                unflatten_lists(values, offsets),
            ]
            vectors = pa.StructArray.from_arrays(fields, vector_type.names).cast(
                vector_type
            )
            yield pa.record_batch({"features": vectors, "toxic": batch["label"]})

    if not (n_examples := examples.count()):
        return np.zeros(features.size), -np.inf
    vectorized = examples.mapInArrow(
        vectorize, StructType().add("features", VectorUDT()).add("toxic", "double")
    )
    weighted_labels = stack(
        lit(2), lit(1.0), col("toxic"), lit(0.0), 1 - col("toxic")
    ).alias("label", "weight")
    training = materialize_and_free_shuffle(
        vectorized.select("features", weighted_labels)
        .where("weight > 0")
        .repartition(1 + n_examples // 20_000)
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.3 / n_examples, standardization=False, tol=1e-5
    )
    model = estimator.setFamily("binomial").fit(training)
    return model.coefficients.toArray(), model.intercept
