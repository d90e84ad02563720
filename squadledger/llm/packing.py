"""Best-fit bin packing of token pieces into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing can run on the piece count per
length, filling whole blocks of equivalent sequences at once. The histogram and plan sizes are
bounded by the sequence length, regardless of corpus size. Each piece is then assigned a slot by its
rank among pieces of the same length. The result is equivalent to a single global best-fit pass.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import column, columns
from squadledger.llm.documents import unpack_row_struct
from squadledger.llm.prefix_sums import PrefixSums
from squadledger.operators.joins import broadcast_if_small
from squadledger.runtime.scratch import materialize
from squadledger.runtime.sizes import SizedTable


class SlotRun(NamedTuple):
    """An assignment of a rank interval of equal-length pieces to consecutive sequences."""

    slot_length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenBlock(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Plan a best-fit decreasing packing from the number of pieces of each length."""
    runs: list[SlotRun] = []
    blocks: list[_OpenBlock] = []
    sequence_count = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit_index = bisect_left(blocks, (length,))
            if best_fit_index < len(blocks):
                free_space, start, size = blocks.pop(best_fit_index)
            else:
                free_space = capacity
                start = sequence_count
                size = -(-remaining // (capacity // length))
                sequence_count += size
            per_sequence = min(free_space // length, remaining)
            filled = min(size, remaining // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    rank + filled * per_sequence,
                    start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            insort(
                blocks, _OpenBlock(free_space - per_sequence * length, start, filled)
            )
            if filled < size:
                insort(blocks, _OpenBlock(free_space, start + filled, size - filled))
            rank += filled * per_sequence
    return runs


def pack_best_fit(
    pieces: DataFrame, capacity: int, key_columns: tuple[str, ...] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``pieces`` must have a ``length`` column. Pieces of equal length are ordered by the hash of
    ``key_columns``; duplicate rows each get their own slot. Pieces whose length is null,
    non-positive or above ``capacity`` are not packed and get nulls. The added columns overwrite
    existing ones of the same name, other columns pass through, and empty input returns no rows.
    """
    length = column("length").cast("bigint")
    ranks = PrefixSums.of(
        materialize(pieces).rows,
        group=F.when(length.between(1, capacity), length).otherwise(0),
        key_hash=F.xxhash64(*columns(key_columns)),
        amount=F.lit(1),
    )
    histogram = dict(ranks.totals().filter(F.col("group") > 0).collect())
    plan = pa.Table.from_pylist(
        [run._asdict() for run in plan_slots(histogram, capacity)],
        pa.schema((name, pa.int64()) for name in SlotRun._fields),
    )
    slots = broadcast_if_small(
        SizedTable(pieces.sparkSession.createDataFrame(plan), plan.nbytes)
    )

    def attach_slot_runs(ranges: DataFrame) -> DataFrame:
        start = F.col("range_start")
        end = F.col("range_start") + F.col("total")
        overlaps = (F.col("first_rank") < end) & (start < F.col("end_rank"))
        joined = ranges.join(
            slots, (F.col("group") == F.col("slot_length")) & overlaps, "left"
        )
        runs = F.collect_list(F.struct(*SlotRun._fields))
        return joined.groupBy(*ranges.columns).agg(runs.alias("runs"))

    rank, run = F.col("before"), F.col("run")
    matching_runs = F.filter(
        "runs", lambda x: rank.between(x["first_rank"], x["end_rank"] - 1)
    )
    slot_index = rank - run["first_rank"]
    per_sequence = run["per_sequence"]
    slot_columns = {
        "sequence_id": run["first_sequence"]
        + F.call_function("div", slot_index, per_sequence),
        "offset": run["first_offset"] + slot_index % per_sequence * run["slot_length"],
    }
    ranked = ranks.running(attach_slot_runs).withColumn("run", F.get(matching_runs, 0))
    return unpack_row_struct(ranked.withColumns(slot_columns), *slot_columns)


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark where a trainer resets attention. Each group holds at most one sequence of tokens.
    """
    piece = F.struct("offset", column(id_column).alias("id"), "ids")
    sequences = packed.filter(F.col("sequence_id").isNotNull()).groupBy("sequence_id")
    return sequences.agg(F.sort_array(F.collect_list(piece)).alias("pieces")).select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
