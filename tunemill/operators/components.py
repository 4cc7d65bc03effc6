"""Connected components of a graph of any size and diameter.

The graph is contracted until no edges remain. Each iteration merges every node into the minimum of
itself and its neighbours, and labels are then propagated back through the merges. Natural node
order lets a large cluster absorb all its neighbours at once, but barely shortens a sorted chain.
An iteration that fails to halve the edge count is therefore followed by one in random order, which
removes a constant fraction of the nodes of any graph (Bögeholz, Brand and Todor, ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.joins import LookupTable, lookup, with_group_stats
from tunemill.runtime import materialize, materialize_with_count


def connected_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Group the members that are transitively connected by ``edges``.

    ``members`` has one column of distinct nodes and ``edges`` has two columns. Paths may pass
    through non-member nodes. The result has one row per ``member``, with the smallest member of
    its component as ``group_label`` and the member count as ``group_size``.
    """
    with_roots = members.toDF("node").join(component_roots(edges), "node", "left")
    return _label_components(
        with_roots.selectExpr("node", "coalesce(root, node) AS root")
    )


def components_from_edges(edges: DataFrame) -> DataFrame:
    """Compute ``connected_components`` for all nodes that have an edge to another node."""
    return _label_components(component_roots(edges))


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to a ``root`` node that uniquely identifies its component."""
    edges, edge_count = _build_simple_graph(edges.toDF("a", "b"))
    merges, seed = [], None
    while edge_count or not merges:
        leaders, contracted = _contract_graph(edges, seed)
        merges.append(leaders)
        edges, new_edge_count = _build_simple_graph(contracted)
        seed = None if 2 * new_edge_count <= edge_count or seed else len(merges)
        edge_count = new_edge_count

    roots = merges.pop().toDF("node", "root")
    for leaders in reversed(merges):
        # Each lookup materializes its table, so the query plan does not grow with each iteration.
        with_roots = lookup(leaders, roots.toDF("leader", "root"), ["leader"], ["node"])
        roots = with_roots.selectExpr("node", "coalesce(root, leader) AS root")
    return roots


def _label_components(roots: DataFrame) -> DataFrame:
    members = materialize(roots.toDF("member", "root"))
    labelled = with_group_stats(
        members, ["root"], ["member"], F.min("member").alias("group_label")
    )
    return labelled.select("member", "group_label", "group_size")


def _build_simple_graph(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the distinct undirected edges, excluding self-loops."""
    normalized = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_with_count(normalized.distinct())


def _contract_graph(edges: DataFrame, seed: int | None) -> tuple[DataFrame, DataFrame]:
    """Contract once, returning the ``node`` to ``leader`` mapping and the edges between leaders.

    Nodes are ordered by a hash seeded with ``seed``, or by value if no seed is given.
    """
    endpoints = edges.selectExpr("a", "b", "explode(array(a, b)) AS node")
    ranks = {name: f"xxhash64({seed}, {name})" if seed else "0" for name in "ab"}
    sort_keys = ", ".join(
        f"struct({rank} AS rank, {name} AS name)" for name, rank in ranks.items()
    )
    assignments = endpoints.groupBy("node").agg(
        F.expr(f"min(least({sort_keys})).name AS leader"), F.count("*").alias("degree")
    )
    leaders = LookupTable.of(assignments, ["node"])
    contracted = (
        leaders.attach_to(endpoints, ["a", "b"], base_rows="degree")
        .groupBy("a", "b")
        .agg(F.min("leader").alias("first"), F.max("leader").alias("second"))
        .selectExpr("first AS a", "second AS b")
    )
    return leaders.rows.drop("degree"), contracted
