"""Lexicon and regex labeling functions (voters) that provide noisy toxicity labels."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haunts.llm.arrays import unflatten_bytes, flatten_bytes, split_words

# Abusive English words by category. A term ending in * is a stem and matches any word with that prefix.
LEXICONS = {
    "stupidity": (
        "idiot",
        "idiots",
        "moron",
        "morons",
        "stupid",
        "dumb",
        "imbecile",
        "cretin",
        "halfwit",
        "brainless",
    ),
    "contempt": (
        "loser",
        "losers",
        "pathetic",
        "worthless",
        "useless",
        "lowlife",
        "coward",
        "degenerate",
    ),
    "disgust": (
        "scum",
        "scumbag",
        "trash",
        "garbage",
        "disgusting",
        "filth",
        "vermin",
        "repulsive",
        "vile",
    ),
    "mockery": (
        "clown",
        "clowns",
        "fool",
        "fools",
        "jerk",
        "freak",
        "creep",
        "buffoon",
        "weirdo",
    ),
    "profanity": (
        "fuck*",
        "shit*",
        "bullshit",
        "asshole",
        "bastard",
        "bitch",
        "dickhead",
        "wanker",
        "crap",
    ),
}

# Regexes for abusive English phrases and shouting, matched case-insensitively.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|fool|stupid|pathetic|worthless)",
    "dismissal": r"\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"\b(?:kill|hang|shoot) yourself\b|\bi(?:'ll| will) (?:kill|hurt|destroy) you\b",
    "masked_profanity": r"\b(?:f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|[1!]d[i1!][o0]t|m0r0n)",
    "shouting": r"(?-i:[A-Z]{3})!!",
}

# Supported stem lengths.
STEM_LETTERS = (6, 4)

# Minimum fraction of words that must match a lexicon for its voter to fire, so long texts need multiple matches.
_NOTABLE_DENSITY = 0.001

# The density voter fires when matches across all lexicons total at least two and reach this fraction of words.
_HIGH_DENSITY = 0.008

_LETTERS_ONLY = np.array(
    [ord(chr(byte).lower()) if chr(byte).isalpha() else 32 for byte in range(128)],
    np.uint8,
)
_LETTERS_ONLY = np.concatenate([_LETTERS_ONLY, np.arange(128, 256, dtype=np.uint8)])


class Terms:
    """Lowercased words for a batch of texts. ``forms`` holds each distinct word and its stems."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_bytes(texts)
        self.texts = texts
        self.words = split_words(
            unflatten_bytes(_LETTERS_ONLY[data], offsets).view(pa.large_string())
        )
        normalized = pc.utf8_trim(pc.utf8_lower(self.words.vocabulary), "“”„‘’«»¡¿…–—")
        stems = [
            pc.utf8_replace_slice(normalized, stem_length, 2**31, "*")
            for stem_length in STEM_LETTERS
        ]
        self.forms = [normalized, *stems]

    def matches(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each matching word, return its text index and the index of the most specific term it matches."""
        value_set = pa.array(terms, pa.large_string())
        term_indices = (
            pc.coalesce(*[pc.index_in(form, value_set) for form in self.forms])
            .fill_null(-1)
            .to_numpy()
        )
        match_indices = np.flatnonzero((term_indices >= 0)[self.words.codes])
        return (
            self.words.owners[match_indices],
            term_indices[self.words.codes[match_indices]],
        )


class Voters(NamedTuple):
    """Labeling functions: one per lexicon, one per pattern, and one for overall term density."""

    lexicons: Mapping[str, Sequence[str]] = LEXICONS
    patterns: Mapping[str, str] = PATTERNS

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns, "density"]

    @property
    def terms(self) -> list[str]:
        return sorted({term for lexicon in self.lexicons.values() for term in lexicon})

    def vote(self, batch: Terms) -> np.ndarray:
        """Return a boolean ``(n_texts, n_voters)`` matrix indicating which voters fire on each text."""
        terms, n_words = self.terms, batch.words.counts
        text_indices, term_indices = batch.matches(terms)
        votes = []
        for lexicon in map(set, self.lexicons.values()):
            in_lexicon = np.array([term in lexicon for term in terms], bool)
            match_counts = np.bincount(
                text_indices[in_lexicon[term_indices]], minlength=len(n_words)
            )
            votes.append(match_counts >= np.maximum(1, _NOTABLE_DENSITY * n_words))
        for pattern in self.patterns.values():
            votes.append(
                np.asarray(
                    pc.match_substring_regex(batch.texts, pattern, ignore_case=True)
                )
            )
        votes.append(
            np.bincount(text_indices, minlength=len(n_words))
            >= np.maximum(2, _HIGH_DENSITY * n_words)
        )
        return np.column_stack(votes)
