"""Graph analytics on payments between addresses."""

from pyspark.sql import DataFrame

from blockmill import scratch
from blockmill.analytics.columns import GENESIS_ADDRESS
from blockmill.operators import graph
from blockmill.operators.frames import deduplicate_by_key, lookup_join, summarise
from blockmill.operators.pagerank import pagerank


def successful_payments(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return successful native coin transfers, excluding self-transfers.

    Each row has a `source` address, a `target` address and a chronological sort key, `place`.
    """
    transfers = deduplicate_by_key(
        transactions.filter("value > 0 AND lower(to_address) != lower(from_address)"),
        "hash",
        "lower(from_address) AS source",
        "lower(to_address) AS target",
        "struct(datetime, block_number, transaction_index, hash) AS place",
    )
    successful_hashes = (
        receipts.filter("status").selectExpr("transaction_hash AS hash").distinct()
    )
    return transfers.join(successful_hashes, "hash")


def clusters(payments: DataFrame) -> DataFrame:
    """Return each address's connected component, with the component's size and payment count.

    A component is identified by its smallest address.
    """
    edges = _build_edges(payments)
    components = scratch.store(graph.connected_components(edges))
    payment_counts = summarise(
        edges.withColumnRenamed("source", "node"), ["node"], paid="sum(weight)"
    )
    component_totals = summarise(
        components.join(payment_counts, "node", "left"),
        ["component"],
        component_size="count(*)",
        component_payments="sum(paid)",
    )
    return lookup_join(components, component_totals, ["component"]).withColumnRenamed(
        "node", "address"
    )


def compute_pagerank(
    payments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each address's PageRank, weighted by payment count, and its number of payers."""
    edges = _build_edges(payments)
    in_degrees = summarise(
        edges.withColumnRenamed("target", "node"), ["node"], payers="count(*)"
    )
    scores = pagerank(edges, iterations, damping).join(in_degrees, "node", "left")
    return scores.selectExpr(
        "node AS address", "score", "coalesce(payers, 0) AS payers"
    )


def distance_from_genesis(genesis: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the shortest path length, in payments, from any genesis account to each address."""
    origins = genesis.selectExpr(f"{GENESIS_ADDRESS} AS node")
    distances = graph.find_nearest_origins(_build_edges(payments), origins)
    return distances.selectExpr("node AS address", "int(hops) AS hops", "origin")


def funding_trees(payments: DataFrame) -> DataFrame:
    """Return each address's first funder and depth, with the root and size of its funding tree.

    An address whose first payment is outgoing has no funder and is a root.
    """
    candidate_funders = payments.selectExpr(
        "place", "stack(2, target, source, source, NULL) AS (node, funder)"
    )
    funders = scratch.store(
        summarise(
            candidate_funders, ["node"], parent="min(struct(place, funder)).funder"
        )
    )
    node_roots = graph.find_forest_roots(funders)
    tree_sizes = summarise(node_roots, ["root"], family_size="count(*)")
    return lookup_join(
        funders.join(node_roots, "node"), tree_sizes, ["root"]
    ).selectExpr(
        "node AS address",
        "parent AS funder",
        "root",
        "int(depth) AS depth",
        "family_size",
    )


def _build_edges(payments: DataFrame) -> DataFrame:
    return scratch.store(summarise(payments, ["source", "target"], weight="count(*)"))
