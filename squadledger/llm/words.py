"""Dictionary-encoded words for a batch of texts, so each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A batch of texts as dictionary-encoded words.

    Text ``i`` consists of the ``vocabulary`` entries ``codes[offsets[i]:offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )
        return words._without_empty()

    def respelled(self, replacements: pa.Array) -> "Words":
        """Map each vocabulary entry to its replacement, dropping words that become empty."""
        encoded = replacements.dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes]
        return Words(encoded.dictionary, codes, self.offsets)._without_empty()

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average per-word ``values`` within each text, returning 0 for texts with no words."""
        counts = self.counts
        means = np.zeros(len(counts))
        has_words = counts > 0
        sums = np.add.reduceat(values, self.offsets[:-1][has_words], dtype=np.float64)
        means[has_words] = sums / counts[has_words]
        return means

    def _without_empty(self) -> "Words":
        empty_indices = np.flatnonzero(self.codes == self.vocabulary.index("").as_py())
        offsets = self.offsets - np.searchsorted(empty_indices, self.offsets)
        return Words(self.vocabulary, np.delete(self.codes, empty_indices), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, byte_strings), np.uint64, len(strings))


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated hash of each sequence after appending one value."""
    mixed = (hashes + values) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed * _HASH_MULTIPLIER


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across equal-length columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)
