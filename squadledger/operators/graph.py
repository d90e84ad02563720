"""Connected components and PageRank over edge tables.

Every iteration is materialized to shared storage, which truncates lineage and means that a lost
executor costs at most one iteration. High-degree nodes are joined as hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.operators.joins import join_many_to_one, repeated_join
from squadledger.runtime.scratch import ScratchTable, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns. Alternates large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), which collapses a chain of n nodes
    in O(log n) iterations and never increases the edge count.
    """
    edge_table = materialize(_orient_edges(edges))
    while True:
        min_neighbours = _find_min_neighbours(edge_table.rows)
        if not min_neighbours.measures["tangled"]:
            min_neighbours.release()
            return edge_table.rows
        large_star_edges = materialize(_large_star(edge_table.rows, min_neighbours))
        next_min_neighbours = _find_min_neighbours(large_star_edges.rows)
        small_star_edges = materialize(
            _small_star(large_star_edges.rows, next_min_neighbours)
        )
        for table in (
            edge_table,
            min_neighbours,
            large_star_edges,
            next_min_neighbours,
        ):
            table.release()
        edge_table = small_star_edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Return distinct edges, from the larger endpoint (``node``) to the smaller (``root``)."""
    pairs = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return (
        pairs.select(F.greatest("a", "b"), F.least("a", "b"))
        .toDF("node", "root")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> ScratchTable:
    """Find the minimum neighbour (``lowest``) of each node (``centre``) that has a smaller one.

    ``tangled`` is true if any such node has another neighbour. Otherwise all components are stars.
    """
    larger_endpoints = edges.select(
        F.col("node").alias("centre"), F.col("root").alias("smaller")
    )
    smaller_endpoints = edges.select(F.col("root").alias("centre"))
    node_stats = (
        larger_endpoints.unionByName(smaller_endpoints, allowMissingColumns=True)
        .groupBy("centre")
        .agg(F.min("smaller").alias("lowest"), (F.count("*") > 1).alias("is_tangled"))
    )
    return materialize(
        node_stats.filter(F.col("lowest").isNotNull()), tangled=F.max("is_tangled")
    )


def _large_star(edges: DataFrame, min_neighbours: ScratchTable) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = join_many_to_one(
        edges.withColumnRenamed("root", "centre"), min_neighbours, ["centre"]
    )
    return _orient_edges(joined.select("node", F.coalesce("lowest", "centre")))


def _small_star(edges: DataFrame, min_neighbours: ScratchTable) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_many_to_one(
        edges.withColumnRenamed("node", "centre"), min_neighbours, ["centre"]
    )
    source = F.when(F.col("root") == F.col("lowest"), F.col("centre")).otherwise(
        F.col("root")
    )
    return _orient_edges(joined.select(source, "lowest"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``rank``, ``weight_in`` and ``weight_out``.

    ``nodes`` has one column, and may contain duplicates or omit edge endpoints. ``edges`` has
    source, target and a positive weight. Ranks start equal and always sum to 1: rank that is not
    propagated along an edge, including that of dangling nodes, is redistributed uniformly.
    """
    edge_table = materialize(edges.toDF("node", "target", "weight"))
    node_table = materialize(_node_weights(nodes.toDF("node"), edge_table.rows))
    probability = (F.col("weight") / F.col("weight_out")).alias("share")
    transitions = materialize(
        join_many_to_one(edge_table.rows, node_table, ["node"]).select(
            "node", "target", probability
        )
    )
    edge_table.release()

    # A node's rank is a uniform base rank plus its inflow.
    node_count = max(node_table.row_count, 1)
    base_rank, inflows = 1 / node_count, None
    inflow_df = node_table.rows.select("node", F.lit(0.0).alias("inflow")).limit(0)
    with repeated_join(transitions.rows, ["node"], node_table) as join_to_transitions:
        for _ in range(iterations):
            contribution = (
                damping * F.col("share") * (base_rank + F.zeroifnull("inflow"))
            )
            by_target = join_to_transitions(inflow_df).groupBy(
                F.col("target").alias("node")
            )
            next_inflows = materialize(
                by_target.agg(F.sum(contribution).alias("inflow")),
                total=F.sum("inflow"),
            )
            if inflows:
                inflows.release()
            inflows, inflow_df = next_inflows, next_inflows.rows
            base_rank = (1 - (next_inflows.measures["total"] or 0)) / node_count
    transitions.release()
    rank = (base_rank + F.zeroifnull("inflow")).alias("rank")
    ranked = node_table.rows.join(inflow_df, "node", "left")
    return ranked.select("node", rank, "weight_in", "weight_out")


def _node_weights(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    outgoing = edges.select("node", F.col("weight").alias("weight_out"))
    incoming = edges.select(
        F.col("target").alias("node"), F.col("weight").alias("weight_in")
    )
    endpoints = outgoing.unionByName(incoming, allowMissingColumns=True)
    return (
        nodes.unionByName(endpoints, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("weight_in", "weight_out")
            )
        )
    )
