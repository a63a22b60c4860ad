"""Connected components using the star contraction algorithm of Kiveris et al. (SoCC 2014).

Edges are stored as (node, parent) with parent < node. Each iteration redirects edges to smaller
nodes, roughly halving the longest path, until each component is a star rooted at its smallest node.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dealcast.operators.keyed import salted_lookup_join
from dealcast.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the two-column DataFrame `edges`.

    A component's ID is its smallest node. Nodes that have only self-loops are excluded.
    """
    oriented_edges = edges.toDF("a", "b").filter("a <> b")
    oriented_edges = oriented_edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    parent_edges = materialize(
        oriented_edges.mapInArrow(_contract_batches, oriented_edges.schema)
    )
    while not _is_star_forest(parent_edges):
        contracted = _small_star(_large_star(parent_edges)).distinct()
        parent_edges = materialize(
            contracted.mapInArrow(_contract_batches, contracted.schema)
        )
    roots = parent_edges.selectExpr("parent AS node", "parent").distinct()
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find within each Arrow batch to save iterations and shrink dense components."""
    for batch in batches:
        parents: dict = {}
        for src, dst in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(
                (_find_root(parents, src), _find_root(parents, dst))
            )
            if min_root != max_root:
                parents[max_root] = min_root
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [_find_root(parents, n) for n in nodes]], schema=batch.schema
        )


def _find_root(parents: dict, node):
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    with_grandparents = salted_lookup_join(
        edges, grandparents, ["parent"], salt_by=["node"]
    )
    return with_grandparents.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    with_min_parents = salted_lookup_join(
        edges, _get_min_parents(edges), ["node"], salt_by=["parent"], how="inner"
    )
    return with_min_parents.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (member, is_child)"
    )
    node_status = endpoints.groupBy("member").agg(
        expr("any(is_child) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
