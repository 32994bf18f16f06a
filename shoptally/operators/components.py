"""Connected components by randomized contraction.

Each pass merges every node into the neighbour with the lowest hash, itself included. This removes
a constant fraction of the nodes regardless of graph topology, so even a long chain needs only a
logarithmic number of passes (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). Once no scope has more than `max_task_rows` edges, union-find finishes each scope in one task.
"""

from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from shoptally.operators.groups import lookup_join
from shoptally.settings import max_task_rows
from shoptally.sources.scratch import materialize


def connected_components(
    edges: DataFrame, max_task_edges: int | None = None
) -> DataFrame:
    """Return `node` and `component` (a representative node id) for every node with an edge.

    `edges` has bigint columns `a` and `b`, with no self-loops, and a `scope`. Scopes share no nodes.
    If `max_task_edges` is set, contraction also continues until no scope exceeds that many edges.
    """
    limit = max_task_rows(edges.sparkSession)
    if max_task_edges is not None:
        limit = min(limit, max_task_edges)
    edges = materialize(edges)
    mappings = []
    for seed in count():
        if edges.groupBy("scope").count().filter(col("count") > limit).isEmpty():
            break
        mappings.append(materialize(_find_min_rank_neighbours(edges, seed)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    components = _union_find(edges)
    for mapping in reversed(mappings):
        components = materialize(_remap_nodes(mapping, "component", components))
    return components


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(column: str):
        return struct(
            xxhash64(column, lit(seed)).alias("rank"), col(column).alias("node")
        )

    min_endpoint = least(rank_node("a"), rank_node("b")).alias("lower")
    endpoints = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(
        min_by("lower.node", "lower.rank").alias("component")
    )


def _remap_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component in `mapping`, keeping unmapped nodes."""
    targets = mapping.select(
        col("node").alias(column), col("component").alias("_target")
    )
    joined = lookup_join(rows, targets, [column])
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        _remap_nodes(_remap_nodes(edges, "a", mapping), "b", mapping)
        .filter(col("a") != col("b"))
        .select("scope", least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _union_find(edges: DataFrame) -> DataFrame:
    # Nested so that it is serialized with the task and executors don't need this package installed.
    def label_components(batches):
        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        nodes, components = [], []
        for _, scope_edges in groupby(rows, itemgetter(0)):
            parent = {}
            for _, a, b in scope_edges:
                low, high = sorted((find_root(a), find_root(b)))
                parent[high] = low
            nodes.extend(parent)
            components.extend(find_root(node) for node in parent)
        columns = [pa.array(nodes, pa.int64()), pa.array(components, pa.int64())]
        yield pa.record_batch(columns, ["node", "component"])

    edges_by_scope = (
        edges.select("scope", "a", "b")
        .repartition("scope")
        .sortWithinPartitions("scope")
    )
    return edges_by_scope.mapInArrow(label_components, "node bigint, component bigint")
