"""Fork resolution: identifying the blocks of the canonical chain."""

from pyspark.sql import DataFrame

from blockmill import scratch
from blockmill.operators.frames import (
    deduplicate_by_key,
    lookup_join,
    prevent_broadcast,
    summarise,
)
from blockmill.operators.graph import compute_subtree_maxima

# Segments are split at every multiple of this height, which bounds the window partition size.
_MAX_SEGMENT_LENGTH = 2**18


def with_parent(headers: DataFrame, *columns: str) -> DataFrame:
    """Add a `parent` struct of `columns` from the block at `number - 1` matching `parent_hash`."""
    parents = headers.selectExpr(
        "hash AS parent_hash",
        "try_add(number, 1) AS number",
        f"struct({', '.join(columns)}) AS parent",
    )
    return lookup_join(headers, parents, ["parent_hash", "number"])


def resolve_forks(blocks: DataFrame) -> DataFrame:
    """Return each distinct block with its tip, confirmation count and canonical flag.

    A block's tip is the maximum of itself and its descendants by number, timestamp and hash. At
    each height, the block with the greatest tip is canonical. The chain is almost linear, so
    unforked segments are collapsed to single nodes and only the fork tree is traversed.
    """
    headers = deduplicate_by_key(blocks, "hash", "number", "parent_hash", "datetime")
    segmented_headers = scratch.store(with_chain_segment(headers))
    segments = summarise(
        segmented_headers,
        ["node"],
        value="max(struct(number, datetime, hash))",
        parent_number="min(number) - 1",
        parent_hash="min_by(parent_hash, number)",
    )
    segment_ends = segments.selectExpr(
        "value.number AS parent_number", "value.hash AS parent_hash", "node AS parent"
    )
    tips = compute_subtree_maxima(
        lookup_join(segments, segment_ends, ["parent_number", "parent_hash"])
    )
    headers_with_tip = lookup_join(
        segmented_headers, tips.withColumnRenamed("value", "tip"), ["node"]
    )
    canonical_tips = summarise(
        headers_with_tip.filter("forked"), ["number"], winning_tip="max(tip)"
    )
    return lookup_join(headers_with_tip, canonical_tips, ["number"]).selectExpr(
        "hash",
        "number",
        "tip.hash AS tip_hash",
        "tip.number - number AS confirmations",
        "NOT forked OR tip = winning_tip AS canonical",
    )


def with_chain_segment(headers: DataFrame, block_id_sql: str = "hash") -> DataFrame:
    """Add `node`: the first block of the unforked segment, or the block itself at a forked height.

    `block_id_sql` is a SQL expression over `number` and `hash` that identifies a block.
    """
    heights = summarise(
        headers,
        ["number"],
        forked="count(*) > 1",
        hash="min(hash)",
        parent_hash="min(parent_hash)",
    )
    window_sql = f"OVER (PARTITION BY number div {_MAX_SEGMENT_LENGTH} ORDER BY number)"
    continues_segment = """NOT forked AND NOT below.forked
        AND below.number = number - 1 AND below.hash = parent_hash"""
    segments = heights.selectExpr(
        "*", f"lag(struct(number, hash, forked)) {window_sql} AS below"
    ).selectExpr(
        "number",
        "forked",
        f"last(IF({continues_segment}, NULL, {block_id_sql}), true) {window_sql} AS first",
    )
    return lookup_join(
        headers, prevent_broadcast(segments), ["number"], "inner"
    ).selectExpr(
        *headers.columns, "forked", f"IF(forked, {block_id_sql}, first) AS node"
    )
