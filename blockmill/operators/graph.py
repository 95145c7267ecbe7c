"""Graph algorithms implemented as iterative joins.

Edges have the columns `source` and `target`. No step collects a node's neighbours, so hubs cost no
more than their edges. Each iteration is checkpointed, so losing an executor recomputes at most one.
"""

import itertools

from pyspark.sql import DataFrame

from blockmill import scratch
from blockmill.operators.frames import (
    lookup_join,
    prevent_broadcast,
    summarise,
    union_all,
)

_ITERATIONS_BEFORE_SHORTCUTS = 8
_MAX_SHORTCUT_OUT_DEGREE = 4
# Without a cap, shortcut lengths around a cycle would double until they overflow.
_MAX_SHORTCUT_HOPS = 2**32


def find_forest_roots(parents: DataFrame) -> DataFrame:
    """Follow `parent` from every `node` to its root, returning `node`, `root` and `depth`.

    Roots have a null parent. Pointer jumping makes the number of iterations logarithmic in the
    depth. Nodes that never reach a root, because they are on or below a cycle, are dropped.
    """
    state = parents.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "IF(parent IS NULL, 0L, 1L) AS depth",
        "parent IS NULL AS arrived",
    )
    previous_unresolved_count = None
    while True:
        state, unresolved_count = scratch.store_and_observe(
            state, "count_if(NOT arrived)"
        )
        if unresolved_count in (0, previous_unresolved_count):
            return state.filter("arrived").drop("arrived")
        previous_unresolved_count = unresolved_count
        pointers = state.selectExpr(
            "node AS root", "struct(root, depth, arrived) AS jump"
        )
        updated = _jump_pointers(
            _jump_pointers(state.filter("NOT arrived"), pointers), pointers
        )
        state = state.filter("arrived").unionByName(updated)


def _jump_pointers(nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    return lookup_join(
        nodes, prevent_broadcast(pointers), ["root"], "inner"
    ).selectExpr("node", "jump.root", "depth + jump.depth AS depth", "jump.arrived")


def compute_subtree_maxima(nodes: DataFrame) -> DataFrame:
    """Return the maximum of each node's subtree in a forest of `node`, `parent` and `value`.

    Leaves are aggregated into their parents and excluded from the loop. For the remaining nodes,
    each iteration propagates values along an ancestor pointer and then doubles its distance.
    """
    node_and_parent_values = nodes.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)", "value"
    ).filter("node IS NOT NULL")
    initial_maxima, active_count = scratch.store_and_observe(
        summarise(
            node_and_parent_values,
            ["node"],
            parent="max(parent)",
            value="max(value)",
            leaf="count(*) = 1",
        ),
        "count_if(NOT leaf AND parent IS NOT NULL)",
    )
    state = initial_maxima.filter("NOT leaf")
    while active_count:
        active = state.filter("parent IS NOT NULL")
        doubled = lookup_join(
            state, active.selectExpr("node AS parent", "parent AS next"), ["parent"]
        )
        candidates = union_all([doubled, active.selectExpr("parent AS node", "value")])
        state, active_count = scratch.store_and_observe(
            summarise(candidates, ["node"], parent="max(next)", value="max(value)"),
            "count(parent)",
        )
    return union_all([state, initial_maxima.filter("leaf")]).select("node", "value")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its weakly connected `component`.

    Each phase hooks every node to its smallest neighbour and contracts the resulting trees. Two
    phases at least halve the graph, regardless of its diameter.
    """
    roots_by_phase = []
    edge_count = None
    while edge_count != 0:
        neighbours = edges.selectExpr(
            "stack(2, source, target, target, source) AS (node, neighbour)"
        )
        parents = summarise(
            neighbours, ["node"], parent="min(IF(neighbour < node, neighbour, NULL))"
        )
        roots = find_forest_roots(parents).select("node", "root")
        roots_by_phase.append(roots)
        contracted = (
            _replace_by_root(_replace_by_root(edges, "source", roots), "target", roots)
            .filter("source != target")
            .selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
            .distinct()
        )
        edges, edge_count = scratch.store_and_observe(contracted, "count(*)")
    labels = roots_by_phase.pop()
    for roots in reversed(roots_by_phase):
        labels = _replace_by_root(roots, "root", labels)
    return labels.withColumnRenamed("root", "component")


def _replace_by_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, roots.selectExpr(f"node AS {column}", "root AS _root"), [column]
    )
    other_columns = [name for name in df.columns if name != column]
    return joined.selectExpr(*other_columns, f"coalesce(_root, {column}) AS {column}")


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable `node`, its minimum `hops` and the smallest `origin` at that distance.

    `edges` must be distinct. A non-origin node with in-degree 1 is one hop past its predecessor, so
    chains of such nodes are contracted first. The search then visits only junctions, and a long
    chain doesn't cost one iteration per edge.
    """
    incoming = union_all(
        [
            edges.selectExpr("target AS node", "source"),
            origins.selectExpr("node", "true AS is_origin"),
        ]
    )
    sole_predecessor = (
        "IF(count(source) = 1 AND count(is_origin) = 0, min(source), NULL)"
    )
    chains = find_forest_roots(summarise(incoming, ["node"], parent=sole_predecessor))
    junctions = chains.filter("depth = 0").selectExpr("node AS target")
    junction_edges = lookup_join(edges, junctions, ["target"], "left_semi")
    source_roots = chains.withColumnRenamed("node", "source")
    contracted = lookup_join(junction_edges, source_roots, ["source"], "inner")
    links = scratch.store(
        summarise(contracted, ["root", "target"], length="min(depth) + 1")
    )
    paths = _find_shortest_paths(links, origins).selectExpr("node AS root", "route")
    return lookup_join(chains, paths, ["root"], "inner").selectExpr(
        "node", "route.hops + depth AS hops", "route.origin"
    )


def _find_shortest_paths(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Run Bellman-Ford on weighted edges, relaxing only those whose source has just improved.

    Slow convergence indicates a long chain of junctions, such as payments with refunds. From then
    on, each iteration adds shortcuts of twice the length. Shortcuts represent real paths and all
    original edges are kept, so they speed up convergence without changing the result.
    """
    best = origins.distinct().selectExpr(
        "node", "named_struct('hops', 0L, 'origin', node) AS route", "true AS improved"
    )
    shortcuts, shortcut_count = links, 0
    for iteration in itertools.count(1):
        best, improved_count = scratch.store_and_observe(
            _extend(best, links), "count_if(improved)"
        )
        if not improved_count:
            break
        if iteration == _ITERATIONS_BEFORE_SHORTCUTS:
            expanded_nodes = best.filter("NOT improved").selectExpr("node AS root")
            remaining_links = lookup_join(links, expanded_nodes, ["root"], "left_anti")
            shortcuts, shortcut_count = scratch.store_and_observe(
                remaining_links, "count(*)"
            )
        if shortcut_count:
            shortcuts, shortcut_count = scratch.store_and_observe(
                _double_shortcuts(shortcuts), "count(*)"
            )
            links = links.unionByName(shortcuts)
    return best


def _extend(best: DataFrame, links: DataFrame) -> DataFrame:
    frontier = best.filter("improved").selectExpr("node AS root", "route")
    extended_paths = lookup_join(links, frontier, ["root"], "inner").selectExpr(
        "target AS node",
        "named_struct('hops', route.hops + length, 'origin', route.origin) AS route",
    )
    candidates = union_all(
        [best.selectExpr("node", "route", "route AS known"), extended_paths]
    )
    return summarise(
        candidates,
        ["node"],
        route="min(route)",
        improved="NOT min(route) <=> min(known)",
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Compose pairs of shortcuts, using only low out-degree nodes to keep their count linear."""
    low_degree = (
        shortcuts.groupBy("root")
        .count()
        .filter(f"count <= {_MAX_SHORTCUT_OUT_DEGREE}")
        .select("root")
    )
    first_hops = lookup_join(shortcuts, low_degree, ["root"], "left_semi")
    second_hops = first_hops.selectExpr(
        "root AS target", "target AS beyond", "length AS further"
    )
    composed = first_hops.join(second_hops, "target").filter("root != beyond")
    shortest = summarise(composed, ["root", "beyond"], length="min(length + further)")
    return shortest.filter(f"length <= {_MAX_SHORTCUT_HOPS}").withColumnRenamed(
        "beyond", "target"
    )
