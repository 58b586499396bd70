"""Connected components of an undirected graph with 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsift.operators.joins import lookup_join
from chartsift.operators.partitioning import core_count
from chartsift.storage.scratch import checkpoint_and_reset_stats

_ROWS_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each node in the edges (``a``, ``b``) a ``component``, identified by one of its member nodes.

    Self-loops are ignored. Randomized contraction runs until no edges remain: each node is mapped to the node
    with the lowest pseudo-random rank among itself and its neighbours. Each iteration is expected to remove a
    constant fraction of the nodes, even in a long chain, and the edge count never grows (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). The mappings are then composed in reverse order.
    """
    mappings: list[tuple[DataFrame, int]] = []
    edges = checkpoint_and_reset_stats(_normalize_edges(edges))
    while max_nodes := 2 * edges.count():
        mapping = _checkpoint_rows(
            _min_rank_neighbours(edges, seed=len(mappings)), max_nodes
        )
        mappings.append((mapping, max_nodes))
        for endpoint in "ab":
            edges = _relabel_nodes(edges, endpoint, mapping, max_nodes)
        edges = _checkpoint_rows(_normalize_edges(edges), max_nodes)

    components, max_rows = (
        mappings.pop() if mappings else (edges.toDF("node", "component"), 0)
    )
    for mapping, max_nodes in reversed(mappings):
        components = _checkpoint_rows(
            _relabel_nodes(mapping, "component", components, max_rows), max_nodes
        )
        max_rows = max_nodes
    return components


def _checkpoint_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Checkpoint ``df``, coalescing to fewer partitions as the graph shrinks, down to one per core."""
    return checkpoint_and_reset_stats(
        df.coalesce(max(core_count(df.sparkSession), max_rows // _ROWS_PER_TASK))
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("rank"), F.col(endpoint).alias("id")
        )
        for endpoint in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("lowest")
    )
    return candidates.groupBy("node").agg(
        F.min_by("lowest.id", "lowest.rank").alias("component")
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, mapping: DataFrame, max_nodes: int
) -> DataFrame:
    """Replace the ids in ``node_col`` using ``mapping``. High-degree nodes are salted by the other column."""
    joined = lookup_join(
        df,
        mapping.toDF(node_col, "merged"),
        max_nodes,
        node_col,
        df.drop(node_col).columns,
        "left",
    )
    return joined.withColumn(node_col, F.coalesce("merged", node_col)).select(
        df.columns
    )
