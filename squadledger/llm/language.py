"""Word-level language identification with support for code-switched text.

A linear-chain conditional random field (CRF) scores each word by its affixes, character n-grams and
rank in each language's lexicon, and learns transition weights between languages. Training only
needs document-level labels: short spans from labelled documents are concatenated into synthetic
code-switched sequences with known word labels.
"""

import random
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadledger.functions.columns import column
from squadledger.llm.crf import ChainModel, SequenceBatch
from squadledger.llm.documents import sample_texts, unpack_row_struct, row_struct
from squadledger.llm.tasks import make_text_udf
from squadledger.llm.words import Words, extend_hashes, run_starts
from squadledger.runtime.scratch import released_afterwards

UNDETERMINED = "und"
MAX_LANGUAGES = 200

_NUM_FEATURES = 2**17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_RANK_BANDS = 32

# Matches up to twelve words of up to 64 characters each, starting at a letter.
_SPAN_PATTERN = r"\p{L}\S{0,63}(?:\s{1,4}\S{1,64}){0,11}"
_SPANS_PER_SEQUENCE = 4
_SEQUENCES_PER_BATCH = 32
_SWITCH_PROBABILITY = 0.4


@dataclass(frozen=True)
class LanguageTrainingSettings:
    """Training settings, including per-language limits on sampled documents and spans."""

    documents_per_language: int = 500
    spans_per_language: int = 4_000
    lexicon_words: int = 1_000
    steps: int = 250
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identifier: its languages, their most frequent words, and the CRF."""

    languages: tuple[str, ...]
    lexicons: tuple[pa.Array, ...]
    field: ChainModel

    def label(self, texts: pa.Array) -> pa.Array:
        """Predict ``lang_pred``, ``score`` and ``spans`` for each text."""
        words = _extract_alphabetic_words(texts)
        names = pa.array([*self.languages, UNDETERMINED])
        if self.languages:
            marginals = self.field.marginals(
                _build_sequence_batch(words, self.lexicons)
            )
        else:
            marginals = np.zeros((len(words.codes), 1))
        mean_probs = np.column_stack([words.means(probs) for probs in marginals.T])
        text_labels = np.where(
            words.counts > 0, mean_probs.argmax(axis=1), len(self.languages)
        )

        word_labels = marginals.argmax(axis=1)
        text_indices = words.owners
        starts = run_starts(text_indices, word_labels)
        spans = pa.StructArray.from_arrays(
            [
                names.take(word_labels[starts]),
                starts - words.offsets[text_indices[starts]],
                np.diff(starts, append=len(word_labels)),
            ],
            ["lang", "first_word", "words"],
        )
        span_lists = pa.ListArray.from_arrays(
            np.searchsorted(starts, words.offsets), spans
        )
        scores = mean_probs.max(axis=1).clip(0, 1).round(4)
        return pa.StructArray.from_arrays(
            [names.take(text_labels), scores, span_lists],
            ["lang_pred", "score", "spans"],
        )


def train_language_model(
    documents: DataFrame,
    settings: LanguageTrainingSettings = LanguageTrainingSettings(),
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model to a bounded sample of the rows that contain letters and have a language label.

    Texts and spans are deduplicated. If no rows qualify, the model has no languages. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = documents.select(
        column(language_column).cast("string").alias("stratum"),
        column(text_column).cast("string").alias("text"),
    )
    with released_afterwards():
        spans = _sample_spans(labelled, settings)
    lexicons = tuple(
        _build_lexicon(texts, settings.lexicon_words) for texts in spans.values()
    )
    interleaved = _interleave_spans(list(spans.values()), random.Random(settings.seed))
    batches = [
        _build_training_batch(batch, lexicons)
        for batch in batched(interleaved, _SPANS_PER_SEQUENCE * _SEQUENCES_PER_BATCH)
    ]
    crf = ChainModel.fit(
        batches, len(spans), _NUM_FEATURES, max(settings.steps, len(batches))
    )
    return LanguageModel(tuple(spans), lexicons, crf)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to each row, based only on its full text.

    ``lang_pred`` is the language with the highest expected fraction of words, with ties broken by
    name, and ``score`` is that fraction. ``spans`` lists single-language runs as ``lang``,
    ``first_word`` and ``words``, counting only words that contain a letter. Text that is null or
    has no letters gets ``und`` with score 0, as does all text if the model has no languages. Rows,
    including duplicates, are labelled independently without a shuffle. Existing columns with the
    same names are overwritten.
    """
    prediction = _predict_language(documents, model, text_column)
    labelled = documents.select(
        row_struct(documents).alias("row"), prediction.alias("verdict")
    )
    return unpack_row_struct(
        labelled.select("row", "verdict.*"), "lang_pred", "score", "spans"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Rows are returned unchanged.
    """
    allowed = pa.array(
        list(model.languages if languages is None else languages), pa.string()
    )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def matches_language(texts: pa.Array) -> pa.Array:
        language, score, _ = broadcast_model.value.label(texts).flatten()
        return pc.and_(pc.is_in(language, allowed), pc.greater_equal(score, min_score))

    filter_udf = make_text_udf(documents.sparkSession, matches_language, "boolean")
    return documents.filter(filter_udf(column(text_column)))


def _predict_language(
    documents: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = (
        "lang_pred string, score double, "
        "spans array<struct<lang: string, first_word: bigint, words: bigint>>"
    )
    predict_udf = make_text_udf(
        spark, lambda texts: broadcast_model.value.label(texts), schema
    )
    return predict_udf(column(text_column))


def _sample_spans(
    labelled: DataFrame, settings: LanguageTrainingSettings
) -> dict[str, list[str]]:
    """Sample spans from any position in the sampled documents, keyed and sorted by language."""
    spans = sample_texts(labelled, settings.documents_per_language).select(
        "stratum",
        F.explode(F.regexp_extract_all("text", F.lit(_SPAN_PATTERN), 0)).alias("span"),
    )
    rank = F.row_number().over(
        Window.partitionBy("stratum").orderBy(F.xxhash64("span"), "span")
    )
    ranked = spans.distinct().withColumn("place", rank)
    sampled = ranked.filter(F.col("place") <= settings.spans_per_language).groupBy(
        "stratum"
    )
    span_lists = sampled.agg(F.sort_array(F.collect_list("span"))).orderBy("stratum")
    by_language = dict(span_lists.take(MAX_LANGUAGES + 1))
    if len(by_language) > MAX_LANGUAGES:
        raise ValueError(
            f"the documents are labelled with over {MAX_LANGUAGES} languages"
        )
    return by_language


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    """Extract the words that contain a letter, lowercased and stripped of non-letters."""
    words = Words.of(texts)
    letters = pc.replace_substring_regex(words.vocabulary, r"^\PL+|[^\pL\pM]+", "")
    return words.respelled(pc.utf8_lower(letters))


def _build_lexicon(spans: list[str], size: int) -> pa.Array:
    """Return the top words by descending frequency, excluding rare words to avoid label leakage."""
    words = _extract_alphabetic_words(pa.array(spans))
    counts = Counter(words.codes.tolist()).most_common(size)
    return words.vocabulary.take(
        pa.array([code for code, n in counts if n > 2], pa.int64())
    )


def _interleave_spans(
    spans: list[list[str]], rng: random.Random
) -> list[tuple[int, str]]:
    """Return all (language index, span) pairs, shuffled in same-language runs of random length."""
    runs: list[list[tuple[int, str]]] = []
    for language, texts in enumerate(spans):
        runs.append([])
        for text in rng.sample(texts, len(texts)):
            runs[-1].append((language, text))
            if rng.random() < _SWITCH_PROBABILITY:
                runs.append([])
    rng.shuffle(runs)
    return [span for run in runs for span in run]


def _build_training_batch(
    spans: tuple[tuple[int, str], ...], lexicons: tuple[pa.Array, ...]
) -> tuple[SequenceBatch, np.ndarray]:
    languages, texts = zip(*spans)
    words = _extract_alphabetic_words(pa.array(texts))
    offsets = np.append(words.offsets[:-1:_SPANS_PER_SEQUENCE], words.offsets[-1])
    sequences = Words(words.vocabulary, words.codes, offsets)
    return _build_sequence_batch(sequences, lexicons), np.repeat(
        languages, words.counts
    )


def _build_sequence_batch(
    words: Words, lexicons: tuple[pa.Array, ...]
) -> SequenceBatch:
    pairs = [
        *_spelling_features(words.vocabulary),
        *_lexicon_features(words.vocabulary, lexicons),
    ]
    word_ids, feature_ids = map(np.concatenate, zip(*pairs))
    return SequenceBatch(words, word_ids, feature_ids)


def _spelling_features(vocabulary: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Extract hashed character n-gram and affix features as (word ids, feature ids) pairs.

    An affix is an n-gram that includes the space before or after the word.
    """
    padded_text = " ".join(["", *vocabulary.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    is_space = code_points == ord(" ")
    word_ids = np.cumsum(is_space, dtype=np.int32) - 1
    pairs = []
    hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, min(_MAX_AFFIX_LENGTH + 1, len(code_points)) + 1):
        count = len(code_points) - length + 1
        hashes = extend_hashes(hashes[:count], code_points[-count:])
        space_counts = word_ids[-count:] - word_ids[:count] + is_space[:count]
        is_ngram = (space_counts == 0) & (length <= _MAX_NGRAM_LENGTH)
        is_affix = (space_counts == 1) & (is_space[:count] != is_space[-count:])
        positions = np.flatnonzero(is_ngram | is_affix)
        feature_ids = (hashes[positions] >> np.uint64(32)) % np.uint64(_NUM_FEATURES)
        pairs.append((word_ids[positions], feature_ids.astype(np.int32)))
    return pairs


def _lexicon_features(
    vocabulary: pa.Array, lexicons: tuple[pa.Array, ...]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Extract each word's log2 rank bucket as a feature for every lexicon that contains it."""
    pairs = []
    for language, lexicon in enumerate(lexicons):
        ranks = pc.index_in(vocabulary, lexicon).fill_null(-1).to_numpy()
        word_ids = np.flatnonzero(ranks >= 0).astype(np.int32)
        rank_buckets = np.log2(ranks[word_ids] + 1).astype(np.int32)
        pairs.append((word_ids, language * _RANK_BANDS + rank_buckets))
    return pairs
