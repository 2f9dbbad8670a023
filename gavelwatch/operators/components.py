"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration rehashes the nodes with a new seed and merges every node into the lowest-hash node
among itself and its neighbours. This removes a constant fraction of the nodes regardless of graph
topology, so even a chain needs only a logarithmic number of iterations. Once the graph is too small
to be worth distributing, the remaining edges are merged with union-find in a single task.
"""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from gavelwatch.config import MIN_TASK_ROWS_CONF
from gavelwatch.functions.sql import to_columns
from gavelwatch.operators.skew import lookup_join, size_in_bytes
from gavelwatch.sources.scratch import materialize, release


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another by the edge columns ``a`` and ``b``.

    Nodes are strings or integers. Each component is identified by one of its nodes.
    """
    max_local_edges = int(raw_edges.sparkSession.conf.get(*MIN_TASK_ROWS_CONF))
    edges = _distinct_edges(raw_edges)
    contractions: list[DataFrame] = []
    while edges.count() > max_local_edges:
        leaders = materialize(_choose_leaders(edges, seed=len(contractions)))
        previous = edges
        edges = _distinct_edges(_contract_edges(edges, leaders))
        release(previous)
        contractions.append(leaders)

    node_type = edges.schema["a"].dataType.simpleString()
    components = materialize(
        edges.coalesce(1).mapInArrow(
            _union_find_components, f"node {node_type}, component {node_type}"
        )
    )
    release(edges)
    for leaders in reversed(contractions):
        joined = lookup_join(
            leaders, components.withColumnRenamed("node", "leader"), ["leader"]
        )
        previous = components
        components = materialize(
            joined.selectExpr("node", "nvl(component, leader) component")
        )
        release(previous, leaders)
    return components


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_key_expr(column: str) -> str:
        return f"named_struct('draw', xxhash64({seed}, {column}), 'id', {column})"

    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(*to_columns(f"min({hash_key_expr('neighbour')}) AS lowest"))
        .selectExpr("node", f"least(lowest, {hash_key_expr('node')}).id AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    leaders_bytes = size_in_bytes(leaders)
    contracted = edges
    for endpoint in ("a", "b"):
        leader_lookup = leaders.selectExpr(
            f"node AS {endpoint}", f"leader AS leader_{endpoint}"
        )
        contracted = lookup_join(
            contracted,
            leader_lookup,
            [endpoint],
            "inner",
            dimension_bytes=leaders_bytes,
            like=edges,
        )
    return contracted.selectExpr("leader_a AS a", "leader_b AS b")


def _union_find_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            parents[find_root(b)] = find_root(a)
    if parents:
        schema = pa.schema({"node": batch["a"].type, "component": batch["a"].type})
        yield pa.record_batch(
            {"node": list(parents), "component": [find_root(node) for node in parents]},
            schema=schema,
        )
