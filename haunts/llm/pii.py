"""Detect PII by bootstrapping from rule-based matches to identifiers recognisable only from context.

Rule matches and hard-coded secrets are the seeds. The words around an identifier form *patterns*, such as
``call me _``, and patterns and identifiers form a bipartite graph. Each round scores a pattern by the known
identifiers it co-occurs with, relative to all its occurrences in the corpus. Trusted patterns then propagate their
kind to unlabelled identifiers (Agichtein and Gravano, "Snowball: extracting relations from large plain-text
collections", 2000). For example, a phone number in an unfamiliar format is detected because it appears in the same
contexts as known phone numbers. Only built-in Spark functions are used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    format_string,
    get,
    greatest,
    inline,
    lit,
    lower,
    posexplode_outer,
    reduce,
    regexp_extract_all,
    reverse,
    sort_array,
    stack,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from haunts.llm.corpus import (
    ROW_KEY,
    attach,
    let,
    materialize_and_free_shuffle,
    sanitized_text,
)
from haunts.llm.pii_rules import CANDIDATE, RULES, find_mentions, find_assigned_secrets
from haunts.operators.skew import lookup_join

# Maximum number of cues (hashes of a pattern's words) to broadcast. Above this, all unigrams and bigrams are counted.
MAX_BROADCAST_CUES = 2_000_000

# Weight of an unlabelled identifier as negative evidence for a pattern. An ordinary word in its place has weight 1.
_CONFIDENCE_DISCOUNT = 0.1


class BootstrapConfig(NamedTuple):
    """Thresholds for trusting a pattern. Support is the number of distinct known identifiers of one kind."""

    min_confidence: float = 0.7
    min_support: int = 3
    rounds: int = 4


class PiiFindings(NamedTuple):
    """Results of PII detection.

    ``spans``: ``ROW_KEY, kind, start, end, learned`` for each PII occurrence.
    ``patterns``: ``pattern, kind, confidence`` for each trusted pattern.
    ``entities``: ``value, kind, score`` for each known identifier.
    """

    spans: DataFrame
    patterns: DataFrame
    entities: DataFrame


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> PiiFindings:
    """Find emails, IP addresses, card and phone numbers, secrets, and any kinds given in ``seeds(kind, value)``.

    Rule matches are always kept, and learned spans never overlap them. A learned identifier is marked wherever it
    occurs. Null and empty texts have no spans, and seeds containing a null are ignored.
    """
    mentions = materialize_and_free_shuffle(find_mentions(docs))
    rule_matches = mentions.filter(col("kind") != CANDIDATE)
    all_seeds = rule_matches.select("value", "kind").union(
        find_assigned_secrets(mentions)
    )
    all_seeds = (
        all_seeds
        if seeds is None
        else all_seeds.union(seeds.select("value", "kind").dropna())
    )
    entities = materialize_and_free_shuffle(
        _select_best_kind(all_seeds.withColumn("score", lit(1.0)))
    )

    edges = _build_pattern_graph(docs, mentions, config.min_support)
    patterns = _select_trusted_patterns(edges, entities, config)
    for _ in range(config.rounds):
        proposals = lookup_join(edges, patterns, ["pattern"]).select(
            "value", "kind", col("confidence").alias("score")
        )
        new_entities = materialize_and_free_shuffle(
            _select_best_kind(proposals).join(entities, "value", "left_anti")
        )
        if new_entities.isEmpty():
            break
        entities = entities.union(new_entities)
        patterns = _select_trusted_patterns(edges, entities, config)

    context_matches = lookup_join(
        mentions.filter(col("kind") == CANDIDATE).drop("kind"), entities, ["value"]
    )
    spans = [
        matches.select(*ROW_KEY, "kind", "start", "end", lit(learned).alias("learned"))
        for matches, learned in ((rule_matches, False), (context_matches, True))
    ]
    return PiiFindings(spans[0].union(spans[1]), patterns, entities)


def with_spans(docs: DataFrame, findings: PiiFindings) -> DataFrame:
    """Add a ``spans`` array of ``kind, start, end, learned``, sorted by start offset and then by rule order."""
    return attach(
        docs,
        _group_spans_by_row(findings),
        lambda spans: {"spans": coalesce(spans, array())},
    )


def redact(docs: DataFrame, findings: PiiFindings) -> DataFrame:
    """Replace each span in ``text`` with its kind in brackets. Overlapping spans merge and use the first one's kind."""
    return attach(
        docs,
        _group_spans_by_row(findings),
        lambda spans: {"text": coalesce(_redact_spans(spans), col("text"))},
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, min_support: int
) -> DataFrame:
    """Return the edges between patterns and identifiers as ``pattern, value, together, occurrences``.

    ``together`` is the co-occurrence count, and ``occurrences`` is the corpus frequency of the pattern's words.
    """
    before = reverse(_extract_words(col("before")))
    after = _extract_words(col("after"))
    cues = {
        "%s _": [get(before, 0)],
        "%s %s _": [get(before, 1), get(before, 0)],
        "_ %s %s": [get(after, 0), get(after, 1)],
    }
    contexts = [
        struct(
            when(concat(*words).isNotNull(), format_string(template, *words)).alias(
                "pattern"
            ),
            xxhash64(*words).alias("cue"),
        )
        for template, words in cues.items()
    ]
    cooccurrences = mentions.select("value", inline(array(*contexts))).dropna(
        subset="pattern"
    )
    edges = materialize_and_free_shuffle(
        cooccurrences.groupBy("pattern", "cue", "value").agg(
            count("*").alias("together")
        )
    )
    supported_patterns = materialize_and_free_shuffle(
        edges.groupBy("pattern", "cue")
        .count()
        .filter(col("count") >= min_support)
        .drop("count")
    )
    pattern_counts = materialize_and_free_shuffle(
        supported_patterns.join(
            _count_cue_occurrences(docs, supported_patterns.select("cue")), "cue"
        ).drop("cue")
    )
    return materialize_and_free_shuffle(
        lookup_join(edges.drop("cue"), pattern_counts, ["pattern"])
    )


def _count_cue_occurrences(docs: DataFrame, cues: DataFrame) -> DataFrame:
    """Count unigram and bigram hashes in the corpus, returning ``cue, occurrences`` for at least the given cues."""
    tokenized = docs.select(_extract_words(sanitized_text()).alias("words"))
    words = tokenized.select(
        "words", posexplode_outer("words").alias("position", "word")
    )
    next_word = get("words", col("position") + 1)
    bigram_hash = when(next_word.isNotNull(), xxhash64("word", next_word))
    ngrams = words.select(stack(lit(2), xxhash64("word"), bigram_hash).alias("cue"))
    if cues.count() <= MAX_BROADCAST_CUES:
        ngrams = ngrams.join(broadcast(cues), "cue", "left_semi")
    return ngrams.groupBy("cue").agg(count("*").alias("occurrences"))


def _select_trusted_patterns(
    edges: DataFrame, entities: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Score each pattern per kind using the known identifiers, and keep those that meet both thresholds."""
    labelled_edges = lookup_join(edges, entities, ["value"], "left")
    stats_by_kind = labelled_edges.groupBy("pattern", "occurrences", "kind").agg(
        F.sum("together").alias("together"),
        F.sum(col("together") * col("score")).alias("evidence"),
        count("*").alias("support"),
    )
    pattern_window = Window.partitionBy("pattern")
    unlabelled_count = F.sum(
        when(col("kind").isNull(), col("together")).otherwise(0)
    ).over(pattern_window)
    weighted_total = (
        greatest("occurrences", F.sum("together").over(pattern_window))
        - (1 - _CONFIDENCE_DISCOUNT) * unlabelled_count
    )
    scored = stats_by_kind.withColumn(
        "confidence", col("evidence") / (weighted_total + 1)
    )
    is_trusted = (col("confidence") >= config.min_confidence) & (
        col("support") >= config.min_support
    )
    return materialize_and_free_shuffle(
        scored.filter(is_trusted).select("pattern", "kind", "confidence")
    )


def _select_best_kind(proposals: DataFrame) -> DataFrame:
    best = proposals.groupBy("value").agg(F.max(struct("score", "kind")).alias("best"))
    return best.select("value", "best.kind", "best.score")


def _group_spans_by_row(findings: PiiFindings) -> DataFrame:
    rank = array_position(lit(list(RULES)), col("kind")).alias("rank")
    span = struct("kind", "start", "end", "learned").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", rank, span)))
    return materialize_and_free_shuffle(
        findings.spans.groupBy(*ROW_KEY).agg(sorted_spans["span"].alias("spans"))
    )


def _redact_spans(spans: Column) -> Column:
    def redact_text(text: Column) -> Column:
        def redact_span(acc: Column, span: Column) -> Column:
            gap = substring(text, acc["end"] + 1, span["start"] - acc["end"])
            segment = when(
                span["start"] >= acc["end"], format_string("%s[%s]", gap, span["kind"])
            ).otherwise("")
            end = greatest(acc["end"], span["end"])
            return struct(concat(acc["text"], segment).alias("text"), end.alias("end"))

        initial = struct(lit("").alias("text"), lit(0).alias("end"))
        return reduce(
            spans,
            initial,
            redact_span,
            lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
        )

    return let(sanitized_text(), redact_text)
