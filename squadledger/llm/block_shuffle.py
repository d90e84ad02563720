"""Shuffle large numbers of small records as a few large, compressed blocks.

With a million shards, one block per sender and shard would hold only a record or two, so each
sender emits at most ``fan_out`` blocks. When there are more shards than that, each block targets
a run (a contiguous range of shards). Relays merge blocks from many senders and repartition their
records into shorter runs. Each run has one relay per shard, so a relay holds about as much data
as a shard.

Routing is deterministic: it depends only on a record's shard and sender, never on row order. A
task retried after executor loss therefore sends every record to the same destination.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from squadledger.llm.words import run_starts

BLOCKS = "shard bigint, relay bigint, block binary"


@dataclass(frozen=True)
class BlockShuffle:
    """Partitions records into ``shards``, using ``n`` shuffles for up to ``fan_out**n`` shards.

    Records are the columns of a uint64 matrix with ``fields`` rows, and ``route`` maps them to
    shard IDs. Records routed outside ``shards`` are skipped and left for another pass.
    """

    fields: int
    route: Callable[[np.ndarray], np.ndarray]
    shards: range
    fan_out: int

    def send(self, records: np.ndarray, sender: int) -> pa.Table:
        """Pack records into a ``BLOCKS`` table. Use consecutive sender IDs to avoid relay skew."""
        return self._pack(records, sender, self._run_lengths[0])

    def receive(
        self,
        blocks: DataFrame,
        process_shard: Callable[[np.ndarray, int], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Shuffle blocks and call ``process_shard`` with each shard's records and ``shards`` index."""
        for run_length in self._run_lengths[1:]:
            repack = partial(self._pack, run_length=run_length)
            blocks = self._per_group(blocks, ["shard", "relay"], repack, BLOCKS)
        return self._per_group(blocks.drop("relay"), ["shard"], process_shard, schema)

    @property
    def _run_lengths(self) -> list[int]:
        """Number of shards a block targets at each shuffle stage. All stages use the same fan-out."""
        num_stages = next(n for n in count(1) if self.fan_out**n >= len(self.shards))
        stage_fan_out = next(n for n in count(1) if n**num_stages >= len(self.shards))
        return [stage_fan_out**exponent for exponent in reversed(range(num_stages))]

    def _per_group(
        self,
        blocks: DataFrame,
        group_keys: list[str],
        process_group: Callable[[np.ndarray, int], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        def unpack_and_process(group: pa.Table) -> pa.Table:
            return process_group(
                self._unpack(group["block"]), group[group_keys[-1]][0].as_py()
            )

        return blocks.groupBy(*group_keys).applyInArrow(unpack_and_process, schema)

    def _pack(self, records: np.ndarray, sender: int, run_length: int) -> pa.Table:
        shard_ids = self.route(records)
        in_range_indices = np.flatnonzero(
            (self.shards.start <= shard_ids) & (shard_ids < self.shards.stop)
        )
        run_ids = (shard_ids[in_range_indices] - self.shards.start) // run_length
        sort_order = np.argsort(
            run_ids.astype(np.min_scalar_type(len(self.shards))), kind="stable"
        )
        records, run_ids = (
            records.take(in_range_indices[sort_order], axis=1),
            run_ids[sort_order],
        )
        block_offsets = run_starts(run_ids)
        compressor = zstandard.ZstdCompressor(level=1)
        blocks = [
            compressor.compress(records[:, start:end].tobytes())
            for start, end in pairwise([*block_offsets, len(run_ids)])
        ]
        return pa.table(
            {
                "shard": run_ids[block_offsets].astype(np.int64),
                "relay": np.full(len(block_offsets), sender % run_length, np.int64),
                "block": pa.array(blocks, pa.binary()),
            }
        )

    def _unpack(self, blocks: pa.ChunkedArray) -> np.ndarray:
        decompressor = zstandard.ZstdDecompressor()
        buffers = (decompressor.decompress(block.as_py()) for block in blocks)
        return np.hstack(
            [
                np.frombuffer(buffer, np.uint64).reshape(self.fields, -1)
                for buffer in buffers
            ]
        )
