"""Inverted index that prunes and compresses shingle sets for the similarity join.

A shingle that occurs in only one set cannot contribute to an overlap, so it is only counted.
Shingles that occur in exactly the same sets, such as those of a shared passage, are merged into one
weighted *token*. Sets with too few shared shingles to reach the threshold (most sets) are pruned.

A corpus has roughly one posting per word, so postings are shuffled in packed blocks
(:mod:`block_shuffle`). The shard count scales with the corpus to bound shard size. Shards are
indexed in several passes, so only a fraction of the postings is on executor disks at a time.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from squadledger.llm.block_shuffle import BLOCKS, BlockShuffle
from squadledger.llm.overlap_join import SIGNATURE_WORDS, SUBSET_SIZE
from squadledger.llm.passes import split_into_ranges, run_in_passes
from squadledger.llm.shingles import ShingleSet, set_id, shingle_sets
from squadledger.llm.tasks import ship_library, make_text_udf, iter_text_slices
from squadledger.llm.words import extend_hashes, counts_to_offsets, run_starts
from squadledger.runtime.scratch import ScratchTable, materialize
from squadledger.runtime.session import get_shuffle_partitions

_POSTINGS_PER_SHARD = 1_500_000
_HOT_SAMPLE_COUNT = 16
# Maximum number of shingles to salt (8 MB). Hot shingles beyond this limit are indexed unsalted.
_MAX_HOT_SHINGLES = 2**20
_HOT_HOLDERS = 2**40

_REDUCED_SETS_SCHEMA = pa.schema(
    {
        "set": pa.binary(),
        "size": pa.int64(),
        "unshared": pa.int64(),
        "centrality": pa.float64(),
        "signature": pa.list_(pa.int64()),
        "prefix_keys": pa.list_(pa.int64()),
        "prefix_reaches": pa.list_(pa.int64()),
        "tokens": pa.list_(pa.int64()),
        "weights": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class ShingleIndex:
    """Index of ``width``-word shingles. Those in about ``hot_holders`` or more sets are salted."""

    width: int
    threshold: Fraction
    hot_holders: int
    passes: int
    fan_out: int

    def members(self, df: DataFrame) -> ScratchTable:
        """Replace ``text`` with its shingle ``set`` id, set ``size`` and a shingle ``sample``."""
        modulus = np.uint64(max(self.hot_holders // _HOT_SAMPLE_COUNT, 1))

        def summarize_sets(texts: pa.Array) -> pa.Array:
            sets = list(shingle_sets(texts, self.width))
            samples = [
                hashes[(hashes ^ np.uint64(key)) % modulus == 0] for key, hashes in sets
            ]
            fields = {
                "set": pa.array(
                    [set_id(key, len(hashes)) for key, hashes in sets], pa.binary()
                ),
                "size": pa.array([len(hashes) for _, hashes in sets], pa.int64()),
                "sample": pa.array(
                    [s.view(np.int64) for s in samples], pa.list_(pa.int64())
                ),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return_type = "set binary, size bigint, sample array<bigint>"
        summary = make_text_udf(df.sparkSession, summarize_sets, return_type)(
            F.col("text")
        )
        members_df = df.withColumn("text", summary).select("*", "text.*").drop("text")
        return materialize(members_df, postings=F.zeroifnull(F.sum("size")))

    def reduced_sets(self, df: DataFrame, members: ScratchTable) -> ScratchTable:
        """Build the similarity join input, with one row per distinct candidate set."""
        spark = df.sparkSession
        ship_library(spark)
        hot_shingles = spark.sparkContext.broadcast(_find_hot_shingles(members.rows))
        min_shards = members.measures["postings"] // _POSTINGS_PER_SHARD
        n_shards = max(self.passes * get_shuffle_partitions(spark), min_shards)
        by_set = BlockShuffle(
            5, lambda tokens: tokens[0] % n_shards, range(n_shards), self.fan_out
        )
        run_pass = partial(self._tokens, df, hot_shingles, by_set)
        tokens = run_in_passes(
            spark, split_into_ranges(n_shards, self.passes), run_pass
        )

        def reduce_shard(records: np.ndarray, shard: int) -> pa.Table:
            candidates = _iter_candidate_sets(
                _sum_token_weights(records), self.threshold
            )
            return pa.Table.from_pylist(list(candidates), _REDUCED_SETS_SCHEMA)

        return materialize(
            by_set.receive(
                tokens, reduce_shard, from_arrow_schema(_REDUCED_SETS_SCHEMA)
            )
        )

    def _tokens(
        self,
        df: DataFrame,
        hot_shingles: Broadcast,
        by_set: BlockShuffle,
        shard_range: range,
    ) -> DataFrame:
        """Index ``shard_range`` in one pass and return shared-token blocks partitioned by set."""

        def assign_shards(postings: np.ndarray) -> np.ndarray:
            return _salt_hot_shingles(postings, hot_shingles.value) % len(by_set.shards)

        by_shingle = BlockShuffle(3, assign_shards, shard_range, self.fan_out)

        def emit_postings(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            seen_keys: set[int] = set()
            partition_id = TaskContext.get().partitionId()
            for batch in batches:
                for texts in iter_text_slices(batch["text"]):
                    sets_by_key = {s.key: s for s in shingle_sets(texts, self.width)}
                    if new_sets := [
                        s for key, s in sets_by_key.items() if key not in seen_keys
                    ]:
                        yield from by_shingle.send(
                            _build_postings(new_sets), partition_id
                        ).to_batches()
                    seen_keys.update(sets_by_key)

        def index_shard(postings: np.ndarray, shard: int) -> pa.Table:
            return by_set.send(
                _shared_tokens(postings, hot_shingles.value), shard_range[shard]
            )

        return by_shingle.receive(
            df.select("text").mapInArrow(emit_postings, BLOCKS), index_shard, BLOCKS
        )


def _find_hot_shingles(members_df: DataFrame) -> np.ndarray:
    sampled_df = members_df.select(
        "set", F.explode("sample").alias("shingle")
    ).distinct()
    counts_df = (
        sampled_df.groupBy("shingle").count().where(F.col("count") >= _HOT_SAMPLE_COUNT)
    )
    top_df = counts_df.orderBy(F.desc("count"), "shingle").limit(_MAX_HOT_SHINGLES)
    return np.array([row.shingle for row in top_df.collect()], np.int64).view(np.uint64)


def _build_postings(sets: list[ShingleSet]) -> np.ndarray:
    """Build a (set key, set size, shingle) record for each shingle in each set."""
    sizes = [len(s.shingles) for s in sets]
    set_records = np.array([[s.key for s in sets], sizes, [0] * len(sets)], np.uint64)
    postings = set_records.repeat(sizes, axis=1)
    np.concatenate([s.shingles for s in sets], out=postings[2])
    return postings


def _salt_hot_shingles(postings: np.ndarray, hot_shingles: np.ndarray) -> np.ndarray:
    """Return each posting's partition key: its shingle, salted with the set key if hot."""
    keys, _, shingles = postings
    salted = shingles.copy()
    is_hot = np.isin(shingles, hot_shingles)
    salted[is_hot] = extend_hashes(shingles[is_hot], keys[is_hot])
    return salted


def _shared_tokens(postings: np.ndarray, hot_shingles: np.ndarray) -> np.ndarray:
    """Return (set key, set size, set frequency, token, weight) records for one shard.

    A token's id is the sum of the keys of the sets containing it. A hot shingle's postings span
    many shards, so it becomes its own token and is ranked as more frequent than any non-hot token.
    """
    order = np.argsort(postings[2])
    shingles = postings[2, order]
    counts = np.diff(run_starts(shingles), append=len(shingles))
    postings = postings[
        :, order[np.repeat(counts > 1, counts) | np.isin(shingles, hot_shingles)]
    ]
    postings = postings[:, np.lexsort(postings[[0, 2]])]
    keys, sizes, shingles = postings[:, run_starts(*postings)]

    starts = run_starts(shingles)
    lengths = np.diff(starts, append=len(shingles))
    is_hot = np.isin(shingles[starts], hot_shingles)
    tokens = np.where(is_hot, shingles[starts], np.add.reduceat(keys, starts)).repeat(
        lengths
    )
    freqs = np.where(is_hot, _HOT_HOLDERS, lengths).astype(np.uint64).repeat(lengths)
    return _sum_token_weights(
        np.vstack([keys, sizes, freqs, tokens, np.ones_like(keys)])[:, freqs > 1]
    )


def _sum_token_weights(records: np.ndarray) -> np.ndarray:
    """Sum weights per set and token. The result is sorted by set, then by ascending frequency."""
    records = records[:, np.lexsort(records[3::-1])]
    starts = run_starts(*records[:4])
    return np.vstack([records[:4, starts], np.add.reduceat(records[4], starts)])


def _iter_candidate_sets(records: np.ndarray, threshold: Fraction) -> Iterator[dict]:
    keys, (sizes, freqs, tokens, weights) = records[0], records[1:].view(np.int64)
    for start, end in pairwise([*run_starts(keys, sizes), len(keys)]):
        span, size = slice(start, end), int(sizes[start])
        n_shared = int(weights[span].sum())
        min_overlap = -(-size * threshold.numerator // threshold.denominator)
        if n_shared < min_overlap:
            continue
        prefix_keys, overlap_bounds = _compute_prefix(
            tokens[span], weights[span], min_overlap
        )
        yield {
            "set": set_id(int(keys[start]), size),
            "size": size,
            "unshared": size - n_shared,
            "centrality": float(weights[span] @ np.log(freqs[span])) / size,
            "signature": _parity_signature(tokens[span]),
            "prefix_keys": prefix_keys,
            "prefix_reaches": overlap_bounds,
            "tokens": tokens[span],
            "weights": weights[span],
        }


def _compute_prefix(
    tokens: np.ndarray, weights: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's prefix-filter elements and their overlap upper bounds.

    The prefix contains the elements that can be among the first few shared with a similar set.
    Each bound (``prefix_reaches``) is the maximum overlap in that case. A token expands to at most
    ``SUBSET_SIZE`` elements. All sets end in the same padding, so that sets with a very small
    minimum overlap can still form complete subsets.
    """
    tokens = np.append(tokens, 0)
    weights = np.append(weights, SUBSET_SIZE - 1)
    copy_indices = np.arange(SUBSET_SIZE)
    overlap_bounds = (
        weights.sum() - counts_to_offsets(weights)[:-1, None] - copy_indices
    )
    in_prefix = (copy_indices < weights[:, None]) & (overlap_bounds >= min_overlap)
    return (tokens[:, None] + copy_indices)[in_prefix], overlap_bounds[in_prefix]


def _parity_signature(tokens: np.ndarray) -> np.ndarray:
    n_bits = 64 * SIGNATURE_WORDS
    return np.packbits(np.bincount(tokens % n_bits, minlength=n_bits) % 2).view(
        np.int64
    )
