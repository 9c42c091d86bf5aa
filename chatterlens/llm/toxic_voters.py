"""Lexicon and regex voters (labelling functions) for toxicity, and their shared word features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from chatterlens.llm.arrays import row_numbers, run_offsets
from chatterlens.llm.words import NON_ALPHANUMERIC, find_words, hash_ranges

# A text's features are its words and their stems (prefixes of 3 to 10 bytes). Stems generalize
# across inflections of a word. Each feature stores a hash in the low bits and the stem length, or
# 0 for a whole word, in the bits above.
FEATURE_BITS = 32
STEM_BYTES = range(3, 11)
_ROW_SHIFT = FEATURE_BITS + 4

# Common abusive words by category and language. Each lexicon votes toxic.
ABUSIVE_LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin loser losers clown jerk dumbass halfwit",
    "belittling": "stupid dumb pathetic worthless useless brainless ignorant spineless",
    "disgust": "disgusting scum scumbag trash garbage filth vermin vile repulsive",
    "profanity": "fuck fucking fucker shit bullshit asshole bitch bastard dickhead prick",
    "german insults": "arschloch vollidiot trottel dummkopf abschaum mistkerl wichser",
    "french insults": "connard connasse salaud salope abruti imbécile crétin ordure",
    "spanish insults": "idiota imbécil estúpido gilipollas cabrón pendejo escoria",
}
# Polite words. This lexicon votes non-toxic.
COURTESY = "thanks thank please appreciate welcome sorry danke bitte merci gracias"
# Regexes for hostile phrases and typing styles. Each pattern votes toxic.
HOSTILE_PATTERNS = {
    "personal attack": r"(?i)\byou(?:'re| are)? (?:such an? |an? |so )?(?:idiot|moron|stupid|joke)",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy|punch) you\b|\bkill yourself\b|\bdrop dead\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|piss off|screw you|nobody likes you)\b",
    "masked profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2})",
    "shouting": r"[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}!",
    "angry punctuation": r"![!?]{2}",
}


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(rows, features)`` for all occurrences of whole words, then of each stem length."""
    words = find_words(texts, NON_ALPHANUMERIC)
    rows = row_numbers(words.offsets)
    starts = words.starts
    lengths = words.ends - words.starts
    yield rows, (words.hashes() >> (64 - FEATURE_BITS)).view(np.int64)
    for stem_length in STEM_BYTES:
        eligible = np.flatnonzero(lengths >= stem_length)
        rows = rows[eligible]
        starts = starts[eligible]
        lengths = lengths[eligible]
        hashes = hash_ranges(words.data, starts, np.full(len(starts), stem_length))
        yield rows, stem_length << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(
            np.int64
        )


def text_features(
    texts: pa.Array, vocab: pd.Index | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, feature) pairs as two arrays.

    If ``vocab`` is given, keep only the features it contains and return their indices in it.
    """
    pairs = []
    for rows, features in _features(texts):
        if vocab is not None:
            indices = vocab.get_indexer(features)
            rows = rows[indices >= 0]
            features = indices[indices >= 0]
        pairs.append(rows << _ROW_SHIFT | features)
    sorted_pairs = np.sort(np.concatenate(pairs))
    return np.divmod(sorted_pairs[run_offsets(sorted_pairs)[:-1]], 1 << _ROW_SHIFT)


@dataclass(frozen=True)
class Lexicon:
    """Votes for ``label`` if a text has at least ``min_hits`` of the ``features``."""

    name: str
    features: np.ndarray
    label: int = 1
    min_hits: int = 1

    @classmethod
    def of_words(cls, name: str, words: str, label: int = 1) -> Lexicon:
        """Build a lexicon that matches the given whole words."""
        return cls(name, next(_features(pa.array([words])))[1], label)


class VoterEnsemble:
    """The built-in voters plus any extra lexicons.

    ``names`` and ``labels`` are in voter order; ``abusive`` holds all features that vote toxic.
    """

    def __init__(self, extra_lexicons: Sequence[Lexicon] = ()) -> None:
        toxic = [
            Lexicon.of_words(name, words) for name, words in ABUSIVE_LEXICONS.items()
        ]
        self._lexicons = [
            *toxic,
            Lexicon.of_words("courtesy", COURTESY, label=0),
            *extra_lexicons,
        ]
        self._features = pd.Index(
            np.unique(np.concatenate([x.features for x in self._lexicons]))
        )
        self.abusive = np.concatenate(
            [x.features for x in self._lexicons if x.label == 1]
        )
        self.names = [lexicon.name for lexicon in self._lexicons] + list(
            HOSTILE_PATTERNS
        )
        self.labels = np.array(
            [x.label for x in self._lexicons] + [1] * len(HOSTILE_PATTERNS)
        )

    def ballots(self, texts: pa.Array) -> pa.Array:
        """Return each text's votes as a bitmask with one bit per voter."""
        rows, indices = text_features(texts, self._features)
        matched = self._features.to_numpy()[indices]
        votes = []
        for lexicon in self._lexicons:
            hits = np.bincount(
                rows[np.isin(matched, lexicon.features)], minlength=len(texts)
            )
            votes.append(hits >= lexicon.min_hits)
        # Prefilter with one combined regex so that each pattern only scans a few candidates.
        text_bytes = pc.fill_null(texts.cast(pa.binary()), b"")
        combined_pattern = "|".join(
            f"(?:{pattern})" for pattern in HOSTILE_PATTERNS.values()
        )
        candidates = np.flatnonzero(
            pc.match_substring_regex(text_bytes, combined_pattern)
        )
        for pattern in HOSTILE_PATTERNS.values():
            votes.append(np.zeros(len(texts), bool))
            votes[-1][candidates] = pc.match_substring_regex(
                text_bytes.take(candidates), pattern
            )
        return pa.array(np.column_stack(votes) @ (1 << np.arange(len(votes))))

    def votes(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary matrix with one column per voter."""
        return vote_masks[:, None] >> np.arange(len(self.names)) & 1
