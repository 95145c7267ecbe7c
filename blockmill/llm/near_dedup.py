"""Near-duplicate document clustering using banded HyperMinHash sketches (LSH).

1. Documents with identical shingle sets are collapsed into one node. Nodes that match on a band of
   registers share a bucket, and only nodes that share a bucket are compared.
2. Each node is compared with one leader, the most central node in its buckets. This connects a
   group of near duplicates of any size in linear time.
3. Buckets that still contain multiple groups are split into tiles of bounded size. Each tile
   compares all cross-group pairs and emits only edges that join previously unconnected groups.

Every comparison estimates similarity from the sketches, then verifies it on the full shingle sets.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmill.llm import tasks
from blockmill.llm.likeness import SimilarityConfig
from blockmill.operators.frames import lookup_join, summarise
from blockmill.operators.graph import connected_components

_SKETCH_SCHEMA = "n_shingles long, digest binary, registers binary, bands array<long>"
_TILE_KEY = ["bucket", "first_block", "second_block"]
# Added to each member's shingle count so that the number of members per block is also bounded.
_MEMBER_OVERHEAD = 256


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    shingles_per_block: int = 2**18,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    `component_id` is the smallest id in the connected component, and that document is kept. Texts
    that are null or contain no words have no shingles and never match. Rows with a null id never
    match either; they are kept with a null component. Rows that share an id are matched on their
    own texts, and are all kept if that id is their component id. `shingles_per_block` only limits
    task size.
    """
    texts = tasks.with_document_key(docs, doc_id, text).drop("row")
    assign_components = partial(_assign_components, texts, likeness, shingles_per_block)
    return tasks.store_and_clean_up(docs.sparkSession, assign_components)


def _assign_components(
    texts: DataFrame, likeness: SimilarityConfig, shingles_per_block: int
) -> DataFrame:
    sketches = tasks.store(
        tasks.with_computed_columns(
            texts, likeness.sketch, [F.col("text")], _SKETCH_SCHEMA
        ).drop("text")
    )
    is_eligible = "n_shingles > 0 AND doc_id IS NOT NULL"
    nodes = tasks.store(
        summarise(
            sketches.filter(is_eligible),
            ["digest"],
            node="min(doc_id)",
            version="min_by(version, doc_id)",
            **{name: f"first({name})" for name in ("n_shingles", "registers", "bands")},
        )
    )
    candidates = _find_candidates(nodes, texts)
    groups = tasks.store(_assign_leader_groups(candidates, likeness))
    cross_group_edges = _find_cross_group_edges(
        candidates, groups, likeness, shingles_per_block
    )
    leader_edges = groups.filter("node != `group`").selectExpr(
        "node AS source", "`group` AS target"
    )
    components = connected_components(
        tasks.store(leader_edges.unionByName(cross_group_edges))
    )

    labels = lookup_join(nodes.select("digest", "node"), components, ["node"])
    doc_digests = sketches.selectExpr(
        "doc_id", "n_shingles", f"IF({is_eligible}, digest, NULL) AS digest"
    )
    return lookup_join(doc_digests, labels, ["digest"]).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, node, doc_id) AS component_id",
        "doc_id <=> coalesce(component, node, doc_id) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows whose id is kept by `find_near_duplicates`, with their original columns."""
    dedup_results = find_near_duplicates(docs, likeness, doc_id, text)
    dropped_ids = (
        summarise(dedup_results, ["doc_id"], kept="any(kept)")
        .filter("NOT kept")
        .select("doc_id")
    )
    keyed = tasks.with_document_key(docs, doc_id, text)
    deduplicated = lookup_join(
        keyed, tasks.store(dropped_ids).hint("shuffle_hash"), ["doc_id"], "left_anti"
    )
    return tasks.restored(deduplicated, {text: F.col("text")})


def _find_candidates(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return nodes with shared `buckets` and their text. `centrality` sums those buckets' sizes."""
    entries = nodes.selectExpr("node", "explode(bands) AS bucket")
    bucket_sizes = summarise(entries, ["bucket"], size="count(*)").filter("size > 1")
    shared_buckets = summarise(
        lookup_join(entries, bucket_sizes.hint("shuffle_hash"), ["bucket"], "inner"),
        ["node"],
        buckets="collect_set(bucket)",
        centrality="sum(size)",
    )
    sketches = tasks.store(nodes.join(shared_buckets.hint("shuffle_hash"), "node"))
    node_texts = texts.withColumnRenamed("doc_id", "node")
    candidates = lookup_join(
        node_texts, sketches.hint("shuffle_hash"), ["node", "version"], "inner"
    )
    return tasks.store(
        candidates.dropDuplicates(["node", "version"]).drop("digest", "version")
    )


def _assign_leader_groups(
    candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign each `node` a `group`: its leader if the two are near duplicates, otherwise itself."""
    entries = candidates.selectExpr(
        "node", "struct(-centrality, node) AS standing", "explode(buckets) AS bucket"
    )
    bucket_leaders = summarise(entries, ["bucket"], best="min(standing)")
    leader_candidates = lookup_join(
        entries.drop("standing"), bucket_leaders, ["bucket"], "inner"
    )
    leaders = summarise(leader_candidates, ["node"], leader="min(best).node")
    leader_data = candidates.selectExpr(
        "node AS leader", "struct(registers, n_shingles, text) AS other"
    )
    pairs = lookup_join(
        candidates.join(leaders, "node"), leader_data, ["leader"], "inner"
    )
    inputs = [F.col("text"), F.struct("registers", "n_shingles"), F.col("other")]
    compared_pairs = tasks.with_computed_columns(
        pairs, likeness.judge_pairs, inputs, "linked boolean"
    )
    return compared_pairs.selectExpr(
        "node", "IF(linked, leader, node) AS `group`", "n_shingles", "buckets"
    )


def _find_cross_group_edges(
    candidates: DataFrame,
    groups: DataFrame,
    likeness: SimilarityConfig,
    shingles_per_block: int,
) -> DataFrame:
    """Find edges between groups, shuffling text only to tiles where sketches suggest a match."""
    sketches = candidates.select("node", "n_shingles", "registers", "bands")
    members = lookup_join(
        _assign_tiles(groups, shingles_per_block), sketches, ["node"], "inner"
    )
    prefiltered = tasks.map_groups(
        members, _TILE_KEY, likeness.screen_tile, members.schema.toDDL()
    )
    with_texts = lookup_join(
        prefiltered, candidates.select("node", "text"), ["node"], "inner"
    )
    return tasks.map_groups(
        with_texts, _TILE_KEY, likeness.link_tile, "source long, target long"
    )


def _assign_tiles(groups: DataFrame, shingles_per_block: int) -> DataFrame:
    """Return one row per member and tile for every bucket that contains multiple groups.

    A bucket larger than one block is hash-partitioned into blocks, and a tile is a pair of blocks.
    The bucket's largest group gets dedicated blocks, which need not be compared with each other.
    """
    entries = groups.selectExpr(
        "node",
        "`group`",
        f"n_shingles + {_MEMBER_OVERHEAD} AS weight",
        "explode(buckets) AS bucket",
    )
    mixed_buckets = summarise(
        summarise(entries, ["bucket", "group"], weight="sum(weight)"),
        ["bucket"],
        n_groups="count(*)",
        total="sum(weight)",
        main=f"IF(sum(weight) > {shingles_per_block}, max(struct(weight, `group`)), NULL)",
    ).filter("n_groups > 1")
    layout = mixed_buckets.selectExpr(
        "bucket",
        "main.`group` AS main_group",
        f"ceil(coalesce(main.weight, 0) / {shingles_per_block}) AS main_blocks",
        f"ceil((total - coalesce(main.weight, 0)) / {shingles_per_block}) AS mixed_blocks",
    )
    block_sql = (
        "IF(`group` = main_group, mixed_blocks + pmod(xxhash64(node), main_blocks), "
        "pmod(xxhash64(node), mixed_blocks))"
    )
    n_partners_sql = "mixed_blocks + IF(`group` = main_group, 0, main_blocks)"
    return (
        lookup_join(entries, layout, ["bucket"], "inner")
        .selectExpr(
            "*",
            f"{block_sql} AS block",
            f"explode(sequence(0, {n_partners_sql} - 1)) AS partner",
        )
        .selectExpr(
            "bucket",
            "least(block, partner) AS first_block",
            "greatest(block, partner) AS second_block",
            "block",
            "node",
            "`group`",
        )
    )
