"""Tokenize documents and split them into chunks that fit a training sequence.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, which Spark
transfers as a single block and a trainer can memory-map directly.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from squadledger.functions.columns import column
from squadledger.llm.tasks import SLICE_BYTES, make_text_udf
from squadledger.llm.words import Words, counts_to_offsets

ID_BYTES = 4

_CACHE_BYTES = 48 * 1024 * 1024
_WORDS_PER_CALL = 1_000


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` file, needed only on the driver, and its end-of-text token id.

    Set ``drops_spaces`` for a tokenizer that ignores whitespace between words. Each distinct word
    is then encoded once and cached, which produces the same ids several times faster.
    """

    path: str
    end_id: int
    drops_spaces: bool = False


def word_bpe(directory: str | None = None) -> TokenizerFile:
    """Return the lowercase word BPE tokenizer in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return TokenizerFile(path, end_id=0, drops_spaces=True)


def tokenize_documents(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    max_length: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per token chunk: document id, ``piece``, ``start``, ``length`` and ``ids``.

    The end-of-text token is appended to each full text, so null or empty text yields one token.
    Only documents longer than ``max_length`` are split, and only their last chunk can be shorter.
    Duplicate rows and rows with a null id are processed normally. Other columns are not read.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer.path).read_text(encoding="utf-8")
    )

    def encode(texts: pa.Array) -> pa.Array:
        encoder = _get_encoder(definition.value)
        ids, offsets = (
            encoder.by_word(texts) if tokenizer.drops_spaces else encoder.whole(texts)
        )
        terminated_ids = np.insert(ids, offsets[1:], tokenizer.end_id).astype(
            "<u4", copy=False
        )
        byte_offsets = ((offsets + np.arange(len(offsets))) * ID_BYTES).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(terminated_ids)]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)

    ids = make_text_udf(spark, encode, "binary", 2 * SLICE_BYTES)(column(text_column))
    encoded_df = documents.select(column(id_column).alias("id"), ids.alias("ids"))
    n_tokens = (F.length("ids") / ID_BYTES).cast("bigint")
    start = F.col("start")
    chunk_starts = F.posexplode(F.sequence(F.lit(0), n_tokens - 1, F.lit(max_length)))
    return encoded_df.select("*", chunk_starts.alias("piece", "start")).select(
        F.col("id").alias(id_column),
        "piece",
        start,
        F.least(n_tokens - start, F.lit(max_length)).alias("length"),
        F.substring(
            "ids", (start * ID_BYTES + 1).cast("int"), max_length * ID_BYTES
        ).alias("ids"),
    )


class _Encoder:
    """Encodes a batch of texts as a flat array of token ids and per-text offsets."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), counts_to_offsets([len(ids) for ids in encoded])

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        ids_per_word = self._ids_of(words.vocabulary.cast(pa.string())).take(
            words.codes
        )
        return (
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy()[words.offsets],
        )

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding only the cache misses.

        Frequent words appear early, so a full cache stops growing instead of evicting entries.
        """
        indices = (
            pc.index_in(vocabulary, self._known_words).fill_null(-1).to_numpy().copy()
        )
        new_words = vocabulary.filter(indices < 0)
        indices[indices < 0] = len(self._known_words) + np.arange(len(new_words))
        batches = batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        all_ids = pa.concat_arrays([self._known_ids, *map(self._encode_words, batches)])
        if self._known_words.nbytes + new_words.nbytes + all_ids.nbytes <= _CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = all_ids
        return all_ids.take(indices)

    def _encode_words(self, words: tuple[str, ...]) -> pa.Array:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts), np.array(encoded.ids, np.uint32)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    return _Encoder(definition)
