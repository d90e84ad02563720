"""Word shingle (n-gram) sets for measuring document similarity."""

import struct
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from squadledger.llm.words import Words, extend_hashes, hash_strings, run_starts


class ShingleSet(NamedTuple):
    """Sorted 64-bit hashes of a text's distinct shingles. ``key`` is a hash of the whole set."""

    key: int
    shingles: np.ndarray


def set_id(key: int, size: int) -> bytes:
    """Return the binary id that identifies a set in tables. Ids sort by set size."""
    return struct.pack(">IQ", size, key)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[ShingleSet]:
    """Yield each text's set of ``width``-word shingles after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    ngrams = _ngram_hashes(word_hashes, width)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            shingles = np.sort(ngrams[start : end - width + 1])
            shingles = shingles[run_starts(shingles)]
        else:
            shingles = _ngram_hashes(word_hashes[start:end], max(end - start, 1))
        yield ShingleSet(xxh3_64_intdigest(shingles.tobytes()), shingles)


def _ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(word_hashes) - width + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for offset in range(width):
        ngrams = extend_hashes(ngrams, word_hashes[offset : offset + count])
    return ngrams
