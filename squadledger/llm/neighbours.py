"""Approximate nearest neighbour search by Euclidean distance, using cross-polytope LSH.

Each row is hashed to one cell per hash table. A query probes its nearest cells, and the candidates
in them are reranked by exact distance. The number of probes needed depends on the data, so it is
tuned by measuring recall against a brute-force search on a bounded sample of the queries.

Rows and probes are co-located by sharding on the cell. A shard with too many of either is split
into a grid of tiles, which bounds the number of vectors per task. Each row is shuffled once per
hash table, so the tables are probed a few at a time.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadledger.functions.columns import column
from squadledger.llm.cross_polytope import CrossPolytopeTables
from squadledger.llm.passes import split_into_ranges, run_in_passes
from squadledger.llm.tasks import ship_library
from squadledger.llm.words import run_starts
from squadledger.operators.joins import join_many_to_one
from squadledger.runtime.scratch import ScratchTable, materialize, materialize_steps

logger = logging.getLogger(__name__)

# Hashing batch size, measured as vectors times probes.
_PROBES_PER_SLICE = 2_048
_MATCH_SCHEMA = "query_id bigint, id bigint, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Search configuration: ``tables`` hash tables with about ``rows_per_cell`` rows per cell.

    The probe count is tuned to reach the target ``recall`` on ``sample_queries`` sampled queries,
    unless ``probes`` sets the count per table explicitly. A tile holds up to about ``tile_rows``
    rows and the same number of queries. Increasing ``passes`` reduces disk usage without changing
    the result.
    """

    tables: int = 8
    rows_per_cell: int = 16
    recall: float = 0.96
    sample_queries: int = 256
    probes: int | None = None
    tile_rows: int = 16_384
    passes: int = 4
    seed: int = 0

    def __post_init__(self):
        if min(self.tables, self.rows_per_cell, self.tile_rows, self.passes) < 1:
            raise ValueError(
                "tables, rows per cell, rows per tile and passes must be positive"
            )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, the id column and ``score``. Both inputs must have
    integer ids, and rows with the query's own id are excluded. ``score`` is the distance in double
    precision, with ties broken by the smaller id. A query returns fewer than ``k`` rows only if
    there are no more candidates.

    Rows are ignored if the id is null, or if the vector is null, is all zeros, has a null or
    non-finite component, or does not have the most common dimension. Duplicate ids count once, at
    their minimum distance. Other columns are not read, and empty input returns no rows.
    """
    ship_library(vectors.sparkSession)
    valid_vectors, valid_queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    matches = materialize_steps(
        lambda: _search(valid_vectors, valid_queries, k, settings)
    ).rows
    return matches.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(column(id_column).cast("bigint"), column(vector_column))
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return vectors.toDF("id", "vector").filter(
        F.col("id").isNotNull() & is_finite & is_nonzero
    )


def _search(
    vectors: DataFrame, queries: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    dimension = (
        vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    )
    has_expected_dimension = F.size("vector") == dimension
    index = _Index.of(vectors.filter(has_expected_dimension), dimension, k, settings)
    pending = materialize(queries.filter(has_expected_dimension))
    probe_count = settings.probes or index.probes_for_recall(pending.rows)
    results = []
    while True:
        matches = materialize(index.probe(pending.rows, probe_count)).rows
        if probe_count >= index.tables.cells_per_table:
            return reduce(DataFrame.union, results, matches)
        # Queries in sparse regions may have fewer than k matches. Retry them with more probes.
        completed_ids = matches.filter(F.col("rank") == k).select("query_id")
        results.append(matches.join(completed_ids, "query_id", "left_semi"))
        pending = materialize(
            pending.rows.join(completed_ids.toDF("id"), "id", "left_anti")
        )
        if pending.row_count == 0:
            return reduce(DataFrame.union, results)
        probe_count *= 4


@dataclass(frozen=True)
class _Index:
    """An LSH index that stores each row with its ``cells``, one per hash table."""

    filed: ScratchTable
    tables: CrossPolytopeTables
    k: int
    settings: SearchSettings

    @classmethod
    def of(
        cls, vectors: DataFrame, dimension: int, k: int, settings: SearchSettings
    ) -> "_Index":
        """Build the index, keeping the ``k + 1`` smallest ids for each distinct vector.

        Any further duplicates can never appear in a query's top ``k``.
        """
        duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
        pruned = vectors.withColumn("copy_no", duplicate_rank).filter(
            F.col("copy_no") <= k + 1
        )
        corpus = materialize(pruned.drop("copy_no").distinct())
        cell_count = corpus.row_count / settings.rows_per_cell
        tables = CrossPolytopeTables.draw(
            dimension, settings.tables, cell_count, settings.seed
        )

        def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches, _PROBES_PER_SLICE):
                cells = tables.nearest_cells(_to_matrix(batch["vector"]), 1).ravel()
                offsets = np.arange(len(batch) + 1) * tables.table_count
                yield batch.append_column(
                    "cells", pa.ListArray.from_arrays(offsets, cells)
                )

        schema = f"{corpus.rows.schema.toDDL()}, cells array<bigint>"
        indexed = materialize(corpus.rows.mapInArrow(assign_cells, schema))
        corpus.release()
        return cls(indexed, tables, k, settings)

    def probes_for_recall(self, queries: DataFrame) -> int:
        """Return the minimum probes per table that reach the target recall on sampled queries."""
        sample = (
            queries.orderBy(F.xxhash64("id"))
            .limit(self.settings.sample_queries)
            .collect()
        )
        if not sample:
            return 1
        vectors = np.array([row.vector for row in sample], np.float64)
        true_cells = self._cells_of_true_neighbours(
            np.array([row.id for row in sample]), vectors
        )
        max_probes = 1
        while true_cells:
            probe_counts = np.concatenate(
                [
                    self._probes_to_find(vectors[i], cells, max_probes)
                    for i, cells in true_cells.items()
                ]
            )
            required_probes = int(
                np.quantile(probe_counts, self.settings.recall, method="higher")
            )
            if required_probes <= max_probes:
                fraction = required_probes / self.tables.cells_per_table
                message = "probing %d cells of each table (%.1f%%) for a measured recall of %.3f"
                logger.info(
                    message,
                    required_probes,
                    100 * fraction,
                    np.mean(probe_counts <= required_probes),
                )
                return required_probes
            max_probes *= 4
        return max_probes

    def probe(self, queries: DataFrame, probe_count: int) -> DataFrame:
        """Return the ``k`` nearest rows in each query's probed cells, with their ``rank``."""
        table_ranges = split_into_ranges(self.tables.table_count, self.settings.passes)
        run_pass = partial(self._probe_tables, queries, probe_count)
        return _distinct_top_k(
            run_in_passes(queries.sparkSession, table_ranges, run_pass), self.k
        )

    def _probe_tables(
        self, queries: DataFrame, probe_count: int, table_range: range
    ) -> DataFrame:
        tables = self.tables.only(table_range)
        k = self.k
        tile_rows = self.settings.tile_rows
        shard_count = 1 + 2 * self.filed.row_count * tables.table_count // tile_rows

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(
                batches, max(_PROBES_PER_SLICE // probe_count, 1)
            ):
                cells = tables.nearest_cells(_to_matrix(batch["vector"]), probe_count)
                yield _route_queries_to_shards(
                    batch, cells.reshape(len(batch), -1), shard_count
                )

        def rerank(tile: pa.Table) -> pa.Table:
            return _top_k_in_tile(tile, k)

        global_cell = F.explode(
            F.slice("cells", table_range.start + 1, len(table_range))
        ).alias("filed_in")
        local_cell = F.col("filed_in") - table_range.start * tables.cells_per_table
        entries = self.filed.rows.select("id", "vector", global_cell).select(
            "id",
            "vector",
            F.array(local_cell).alias("cells"),
            (local_cell % shard_count).alias("shard"),
        )
        routed_queries = queries.mapInArrow(
            route_queries,
            f"{queries.schema.toDDL()}, cells array<bigint>, shard bigint",
        )
        tiles = _assign_tiles(entries, materialize(routed_queries).rows, tile_rows)
        matches = tiles.groupBy("shard", "row_slice", "query_slice").applyInArrow(
            rerank, _MATCH_SCHEMA
        )
        return _distinct_top_k(matches, k)

    def _cells_of_true_neighbours(
        self, query_ids: np.ndarray, query_vectors: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Map each query's index in the sample to the cells of its exact nearest neighbours.

        Compares the sample against all rows by brute force, one batch at a time.
        """
        k = self.k

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _to_matrix(batch["vector"])
                scores = (
                    np.einsum("ij,ij->i", vectors, vectors)
                    - 2 * query_vectors @ vectors.T
                )
                scores[query_ids[:, None] == batch["id"].to_numpy()] = np.inf
                top_k = np.argpartition(scores, min(k, len(batch)) - 1, axis=1)[:, :k]
                query_indices = np.arange(len(query_ids)).repeat(top_k.shape[1])
                row_indices = top_k.ravel()
                matches = batch.select(["id", "cells"]).take(row_indices)
                matches = matches.append_column("query_id", pa.array(query_indices))
                yield matches.append_column(
                    "score", pa.array(scores[query_indices, row_indices])
                )

        schema = "id bigint, cells array<bigint>, query_id bigint, score double"
        candidates = self.filed.rows.mapInArrow(scan, schema).filter(
            F.col("score") < math.inf
        )
        ground_truth = (
            _top_k(candidates, k).groupBy("query_id").agg(F.collect_list("cells"))
        )
        return {i: np.array(cells) for i, cells in ground_truth.collect()}

    def _probes_to_find(
        self, query: np.ndarray, cells: np.ndarray, max_probes: int
    ) -> np.ndarray:
        """Return the probes per table needed for each neighbour, or ``max_probes + 1`` on a miss."""
        probed_cells = self.tables.nearest_cells(query[None], max_probes)
        is_hit = (probed_cells == cells[:, :, None]).any(axis=1)
        return np.where(is_hit.any(axis=1), is_hit.argmax(axis=1), max_probes) + 1


def _top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _distinct_top_k(matches: DataFrame, k: int) -> DataFrame:
    return _top_k(
        matches.groupBy("query_id", "id").agg(F.min("score").alias("score")), k
    )


def _assign_tiles(
    entries: DataFrame, routed_queries: DataFrame, tile_rows: int
) -> DataFrame:
    """Union entries and queries so that each entry-query pair in a shard shares exactly one tile."""
    is_query = F.col("is_query")
    combined = entries.withColumn("is_query", F.lit(False)).union(
        routed_queries.withColumn("is_query", F.lit(True))
    )
    grid_sizes = combined.groupBy("shard").agg(
        F.ceil(F.count_if(~is_query) / tile_rows).alias("row_slices"),
        F.ceil(F.count_if(is_query) / tile_rows).alias("query_slices"),
    )

    def assign_slices(count_column: str, is_partitioned: Column) -> Column:
        hash_slice = F.array(F.pmod(F.xxhash64("id"), F.col(count_column)))
        return F.explode(
            F.when(is_partitioned, hash_slice).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    return (
        join_many_to_one(combined, materialize(grid_sizes), ["shard"])
        .filter(F.least("row_slices", "query_slices") > 0)
        .withColumn("row_slice", assign_slices("row_slices", ~is_query))
        .withColumn("query_slice", assign_slices("query_slices", is_query))
        .drop("row_slices", "query_slices")
    )


def _route_queries_to_shards(
    queries: pa.RecordBatch, cells: np.ndarray, shard_count: int
) -> pa.RecordBatch:
    """Return one row per query and probed shard, with the cells to probe in that shard."""
    cells = np.take_along_axis(cells, np.argsort(cells % shard_count, axis=1), axis=1)
    query_indices = np.arange(len(queries)).repeat(cells.shape[1])
    cells = cells.ravel()
    starts = run_starts(query_indices, cells % shard_count)
    cell_lists = pa.ListArray.from_arrays(np.append(starts, len(cells)), cells)
    routed_queries = queries.take(query_indices[starts]).append_column(
        "cells", cell_lists
    )
    return routed_queries.append_column("shard", pa.array(cells[starts] % shard_count))


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    ids = tile["id"].to_numpy()
    vectors = _to_matrix(tile["vector"].combine_chunks())
    cell_lists = tile["cells"].combine_chunks()
    is_query = tile["is_query"].to_numpy()
    cells = cell_lists.values.to_numpy()
    offsets = cell_lists.offsets.to_numpy()
    rows = np.flatnonzero(~is_query)
    rows = rows[np.argsort(cells[offsets[rows]])]
    row_cells = cells[offsets[rows]]

    query_ids = [ids[:0]]
    neighbour_ids = [ids[:0]]
    scores = [np.empty(0)]
    for query in np.flatnonzero(is_query):
        candidates = rows[
            _find_matching_indices(
                cells[offsets[query] : offsets[query + 1]], row_cells
            )
        ]
        candidates = candidates[ids[candidates] != ids[query]]
        distances = np.sqrt(np.square(vectors[candidates] - vectors[query]).sum(axis=1))
        order = np.lexsort((ids[candidates], distances))
        top_k = order[
            np.sort(np.unique(ids[candidates][order], return_index=True)[1])[:k]
        ]
        query_ids.append(np.full(len(top_k), ids[query]))
        neighbour_ids.append(ids[candidates][top_k])
        scores.append(distances[top_k])
    return pa.table(
        list(map(np.concatenate, (query_ids, neighbour_ids, scores))),
        ["query_id", "id", "score"],
    )


def _find_matching_indices(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    """Return the indices of all elements of ``sorted_array`` that are in ``values``."""
    ends = np.searchsorted(sorted_array, values, "right")
    counts = ends - np.searchsorted(sorted_array, values, "left")
    return np.repeat(ends - np.cumsum(counts), counts) + np.arange(counts.sum())


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)
