"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each pass
draws a new pseudo-random order and merges every node into the minimum of itself and its neighbours.
The graph shrinks by a constant factor per pass in expectation, regardless of its diameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from deedlake import scratch


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Find the connected components of an undirected graph with edge columns `node` and `other`.

    The non-null `scope` columns partition the edges into independent graphs. Returns `scope`,
    `node` and `component` for every non-isolated node. A component's ID is one of its nodes.
    """
    mappings: list[scratch.MaterializedTable] = []
    graph = scratch.materialize_with_metrics(_symmetrize_edges(edges, scope))
    while graph.count or not mappings:
        mapping = scratch.materialize_with_metrics(
            _label_by_min_neighbour(graph.rows, scope, seed=len(mappings))
        )
        mappings.append(mapping)
        contracted = graph.rows
        for endpoint in ("node", "other"):
            contracted = _relabel_nodes(contracted, endpoint, mapping.lookup, scope)
        stale_table = graph
        graph = scratch.materialize_with_metrics(_symmetrize_edges(contracted, scope))
        stale_table.discard()

    # Mappings from later passes are smaller, so compose them in reverse order.
    labels = mappings[-1].rows
    for mapping in reversed(mappings[:-1]):
        labels = _relabel_nodes(mapping.rows, "component", labels, scope)
    labels = scratch.materialize(labels)
    for stale_table in (graph, *mappings):
        stale_table.discard()
    return labels


def _symmetrize_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    forward = struct("node", "other")
    backward = struct(col("other").alias("node"), col("node").alias("other"))
    return (
        edges.filter(col("node") != col("other"))
        .select(*scope, inline(array(forward, backward)))
        .distinct()
    )


def _label_by_min_neighbour(
    graph: DataFrame, scope: Sequence[str], seed: int
) -> DataFrame:
    node_key, neighbour_key = (
        struct(
            xxhash64(lit(str(seed)), endpoint).alias("order"),
            col(endpoint).alias("name"),
        )
        for endpoint in ("node", "other")
    )
    return graph.groupBy(*scope, "node").agg(
        F.min(least(node_key, neighbour_key))["name"].alias("component")
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Replace each node in `column` with its representative from `mapping`, if it has one."""
    lookup_df = mapping.toDF(*scope, column, "_new")
    joined_df = df.join(lookup_df, [*scope, column], "left")
    return joined_df.withColumn(column, coalesce("_new", column)).select(*df.columns)
