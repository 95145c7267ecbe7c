"""Weighted PageRank as iterative joins against a link table that is partitioned only once.

Dangling nodes (no outgoing edges) distribute their score evenly to all nodes. They are lumped into
one pool node that links to every node (Ipsen and Selee, 2007), so no iteration waits for a global
sum. Links from the pool and other high-degree nodes are salted into shards of bounded size.
"""

from pyspark.sql import DataFrame

from blockmill import scratch
from blockmill.operators.frames import lookup_join, get_shuffle_partitions, summarise

_POOL_NODE_ID = -1
_SHARD_KEY = ["id", "shard"]
_CHECKPOINT_INTERVAL = 5


def pagerank(
    edges: DataFrame, iterations: int, damping: float, links_per_shard: int = 100_000
) -> DataFrame:
    """Compute a `score` per `node` from distinct, materialised `source`, `target`, `weight` rows."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    degrees = summarise(
        endpoints, ["node"], outgoing="sum(weight)", degree="count(weight)"
    )
    nodes, (node_count, link_count) = scratch.store_and_observe(
        degrees.selectExpr(
            "*", f"IF(degree > 0, monotonically_increasing_id(), {_POOL_NODE_ID}) AS id"
        ),
        "array(count(*), sum(degree + 1))",
    )
    if not node_count:
        return nodes.selectExpr("node", "0D AS score")
    shard_count_sql = (
        f"1 + IF(id = {_POOL_NODE_ID}, {node_count}, degree) div {links_per_shard}"
    )
    links = (
        scratch.store(_build_links(edges, nodes, node_count, damping, shard_count_sql))
        .repartition(
            min(get_shuffle_partitions(edges), 1 + link_count // links_per_shard),
            *_SHARD_KEY,
        )
        .sortWithinPartitions(*_SHARD_KEY)
        .persist()
    )
    try:
        shard_counts = nodes.selectExpr("id", f"{shard_count_sql} AS shards")
        scores = summarise(
            shard_counts, shard_counts.columns, score=f"count(*) / {node_count}"
        )
        for iteration in range(1, iterations):
            scores = _propagate_scores(links, scores, ["to_id", "to_shards"]).toDF(
                *scores.columns
            )
            if iteration % _CHECKPOINT_INTERVAL == 0:
                scores = scratch.store(scores)
        return scratch.store(
            _propagate_scores(links, scores, ["target"]).toDF("node", "score")
        )
    finally:
        links.unpersist()


def _build_links(
    edges: DataFrame,
    nodes: DataFrame,
    node_count: int,
    damping: float,
    shard_count_sql: str,
) -> DataFrame:
    """Build links that each contribute `base` + `share` * the score of `id` to their target."""
    edge_links = lookup_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    ).selectExpr(
        "id",
        "degree",
        "target",
        f"{damping}D * weight / outgoing AS share",
        "0D AS base",
    )
    pool_links = nodes.selectExpr(
        f"{_POOL_NODE_ID}L AS id",
        "degree",
        "node AS target",
        f"{damping / node_count}D AS share",
        f"{(1 - damping) / node_count}D AS base",
    )
    targets = nodes.selectExpr(
        "node AS target", "id AS to_id", f"{shard_count_sql} AS to_shards"
    )
    return lookup_join(
        edge_links.unionByName(pool_links), targets, ["target"]
    ).selectExpr(
        "* EXCEPT (degree)", f"pmod(xxhash64(target), {shard_count_sql}) AS shard"
    )


def _propagate_scores(
    links: DataFrame, scores: DataFrame, target_keys: list[str]
) -> DataFrame:
    shard_scores = scores.selectExpr(
        "id", "explode(sequence(0, shards - 1)) AS shard", "score"
    )
    # Use a left join because the pool node has no score when the graph has no dangling nodes.
    contributions = links.join(shard_scores.hint("merge"), _SHARD_KEY, "left")
    return summarise(
        contributions, target_keys, score="sum(base + share * coalesce(score, 0))"
    )
