"""Heuristic labelling functions that vote on whether a text is prose suitable for training.

No heuristic is reliable on its own, and they overlap: most low-quality text fails several. A label
model estimates the accuracy of each.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from squadledger.llm.words import Words, run_starts

BAD, ABSTAIN, GOOD = -1, 0, 1

# Very common function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on that the this to was with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au dans de du en est et la le les pour que qui sur un une "
    "con del el es las los no para por se una y"
).split()


@dataclass(frozen=True)
class Labeller:
    """A labelling function that applies thresholds to a text metric.

    Votes ``GOOD`` if the metric is within ``good`` and ``BAD`` if it is outside ``tolerated``.
    Abstains in between, and on texts with fewer than ``min_words`` words.
    """

    name: str
    measure: Callable[[Words], np.ndarray]
    good: tuple[float, float]
    tolerated: tuple[float, float]
    min_words: int = 1

    def vote(self, words: Words) -> np.ndarray:
        """Return one vote per text."""
        values = self.measure(words)
        is_good = (self.good[0] <= values) & (values <= self.good[1])
        is_bad = (values < self.tolerated[0]) | (self.tolerated[1] < values)
        conditions = [words.counts < self.min_words, is_bad, is_good]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)


def word_match_ratio(pattern: str) -> Callable[[Words], np.ndarray]:
    """Build a metric that returns the fraction of each text's words containing a regex match."""

    def compute_ratio(words: Words) -> np.ndarray:
        matches = pc.match_substring_regex(words.vocabulary, pattern)
        return words.means(matches.to_numpy(zero_copy_only=False)[words.codes])

    return compute_ratio


def repeats_previous(words: Words) -> np.ndarray:
    """Return a mask of the words that equal the previous word in the same text."""
    is_repeat = np.ones(len(words.codes), bool)
    is_repeat[run_starts(words.owners, words.codes)] = False
    return is_repeat


def _stop_word_ratio(words: Words) -> np.ndarray:
    trimmed = pc.utf8_rtrim(words.vocabulary, ",.")
    is_stop_word = pc.is_in(trimmed, pa.array(STOP_WORDS)).to_numpy(
        zero_copy_only=False
    )
    return words.means(is_stop_word[words.codes] & ~repeats_previous(words))


def _consecutive_repeat_ratio(words: Words) -> np.ndarray:
    return words.means(repeats_previous(words))


def _word_collision_probability(words: Words) -> np.ndarray:
    """Return the probability that two words drawn from a text without replacement are equal."""
    text_word_keys = np.sort(words.owners * len(words.vocabulary) + words.codes)
    counts = np.diff(run_starts(text_word_keys), append=len(text_word_keys))
    return words.means(np.repeat(counts - 1, counts)) / np.maximum(words.counts - 1, 1)


def _symbol_ratio(words: Words) -> np.ndarray:
    """Return the fraction of characters in each text's words that are not alphanumeric."""
    symbols = pc.count_substring_regex(words.vocabulary, r"[^\pL\pM\pN]").to_numpy()
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    return words.means(symbols[words.codes]) / np.maximum(
        words.means(lengths[words.codes]), 1
    )


_PLAIN_WORD = r"^\pP?\pL[\pL\pM'’-]*\pP?$"
_SENTENCE_END = r"[\pL\pN][.!?]$"
_ALL_CAPS_WORD = r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$"

PROSE_LABELLERS = (
    Labeller(
        "plain_words",
        word_match_ratio(_PLAIN_WORD),
        good=(0.85, 1),
        tolerated=(0.65, 1),
    ),
    Labeller("symbols", _symbol_ratio, good=(0, 0.08), tolerated=(0, 0.2), min_words=3),
    Labeller(
        "capitals", word_match_ratio(_ALL_CAPS_WORD), good=(0, 0.05), tolerated=(0, 0.3)
    ),
    Labeller(
        "stop_words",
        _stop_word_ratio,
        good=(0.15, 0.6),
        tolerated=(0.07, 0.8),
        min_words=20,
    ),
    Labeller(
        "sentences",
        word_match_ratio(_SENTENCE_END),
        good=(0.03, 0.25),
        tolerated=(0.015, 0.5),
        min_words=20,
    ),
    Labeller(
        "stutter",
        _consecutive_repeat_ratio,
        good=(0, 0.05),
        tolerated=(0, 0.25),
        min_words=3,
    ),
    Labeller(
        "monotony",
        _word_collision_probability,
        good=(0, 0.03),
        tolerated=(0, 0.08),
        min_words=8,
    ),
)


def apply_labellers(texts: pa.Array, labellers: Sequence[Labeller]) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per labeller."""
    words = Words.of(texts)
    return np.column_stack([labeller.vote(words) for labeller in labellers]).astype(
        np.int8
    )
