"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Duplicates within a sequence teach a model to copy, and single-source sequences reduce batch
diversity. Each bin therefore tracks its duplicate clusters and sources in bitmaps. Bins are sorted
by remaining capacity and scanned from the tightest fit upwards, until one has no conflict with the
piece being placed.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockmill.llm import tasks
from blockmill.llm.words import WORD_PATTERN

_SCHEMA = "doc_id long, piece int, first_token long, n_tokens int, bin_id long, bin_offset int"
_BINS_PER_POOL = 2**24


def pack(
    docs: DataFrame,
    length: Column,
    source: Column,
    cluster: Column,
    capacity: int = 2048,
    max_per_source: int = 2,
    pool_size: int = 4096,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Pack all tokens of all documents into bins of `capacity` tokens.

    Only documents longer than a bin are split, into full-size pieces and a remainder. Each output
    row is a `piece` of `n_tokens` starting at `first_token`, placed at `bin_offset` in `bin_id`.
    A bin holds at most one piece per duplicate cluster and `max_per_source` pieces per source.

    Pieces are hash-partitioned into pools of about `pool_size`, which are packed independently.
    This spreads a hot source or cluster across all pools and makes the result independent of the
    input partitioning.

    A null source or cluster never conflicts. A document with a null or non-positive length yields
    one row with 0 tokens and a null bin. Null ids and duplicate rows are packed like any other row.
    """
    if min(capacity, max_per_source, pool_size) < 1:
        raise ValueError("Capacity, limit per source and pool size must be positive")
    doc_metadata = docs.select(
        tasks.quoted_col(doc_id).cast("long").alias("doc_id"),
        F.greatest(length.cast("long"), F.lit(0)).alias("length"),
        F.when(source.isNotNull(), F.xxhash64(source)).alias("source"),
        F.when(cluster.isNotNull(), F.xxhash64(cluster)).alias("cluster"),
    )
    # Count and then number duplicate rows so that they are also spread across pools.
    row_counts = tasks.store(
        doc_metadata.groupBy(*doc_metadata.columns).agg(F.count("*").alias("copies"))
    )
    numbered_rows = row_counts.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {pool_size})) AS first_copy"
    ).selectExpr(
        "*",
        f"explode(sequence(first_copy, least(first_copy + {pool_size}, copies) - 1)) AS copy",
    )
    pieces = (
        numbered_rows.filter("length > 0")
        .selectExpr(
            "*",
            f"posexplode(sequence(0, length - 1, {capacity})) AS (piece, first_token)",
        )
        .withColumn(
            "n_tokens", F.expr(f"CAST(least(length - first_token, {capacity}) AS INT)")
        )
        .withColumn("lot", F.xxhash64(*doc_metadata.columns, "copy", "piece"))
    )
    n_pools = max(1, -(-pieces.count() // pool_size))
    placements = tasks.map_groups(
        pieces.withColumn("pool", F.pmod("lot", F.lit(n_pools))).drop(
            "copies", "first_copy", "copy"
        ),
        ["pool"],
        partial(_pack_pool, capacity, max_per_source),
        _SCHEMA,
    )
    empty_docs = numbered_rows.filter("length = 0").selectExpr(
        "doc_id", "0 AS piece", "0L AS first_token", "0 AS n_tokens"
    )
    return placements.unionByName(empty_docs, allowMissingColumns=True)


def pack_words(
    docs: DataFrame, capacity: int = 2048, max_per_source: int = 2
) -> DataFrame:
    """Pack (`doc_id`, `text`, `source`) rows, with words as tokens and equal texts as clusters."""
    length = F.regexp_count("text", F.lit(WORD_PATTERN))
    return pack(docs, length, F.col("source"), F.col("text"), capacity, max_per_source)


def build_sequences(
    placements: DataFrame,
    docs: DataFrame,
    tokens: str = "token_ids",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Build one row per `bin_id` from the output of `pack`: `token_ids`, `doc_ids` and `lengths`.

    Tokens are joined by id, so each id must identify one text. Pieces with a null id are dropped.
    """
    doc_tokens = docs.select(
        tasks.quoted_col(doc_id).alias("doc_id"),
        tasks.quoted_col(tokens).alias("tokens"),
    )
    assigned = placements.filter("bin_id IS NOT NULL")
    pieces = assigned.join(doc_tokens.dropDuplicates(["doc_id"]), "doc_id").selectExpr(
        "bin_id",
        "struct(bin_offset, doc_id, n_tokens, "
        "slice(tokens, CAST(first_token + 1 AS INT), n_tokens) AS tokens) AS piece",
    )
    bins = pieces.groupBy("bin_id").agg(
        F.sort_array(F.collect_list("piece")).alias("pieces")
    )
    return bins.selectExpr(
        "bin_id",
        "flatten(pieces.tokens) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.n_tokens AS lengths",
    )


@dataclass
class Bins:
    """State of the open bins. Sources and clusters are single-bit masks, or 0 for no conflicts."""

    capacity: int
    max_per_source: int
    by_room: list[tuple[int, int]] = field(default_factory=list)
    clusters: list[int] = field(default_factory=list)
    # Bitmap k of a bin marks the sources with more than k pieces in that bin.
    sources: list[list[int]] = field(default_factory=list)

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Place a piece in the best-fit compatible bin or a new one; return (bin index, offset)."""
        free_space, bin_index = (
            self._take_tightest(size, source, cluster) or self._open()
        )
        self.clusters[bin_index] |= cluster
        bitmaps = self.sources[bin_index]
        bitmaps[
            next(k for k, bitmap in enumerate(bitmaps) if not bitmap & source)
        ] |= source
        if free_space > size:
            insort(self.by_room, (free_space - size, bin_index))
        return bin_index, self.capacity - free_space

    def _take_tightest(
        self, size: int, source: int, cluster: int
    ) -> tuple[int, int] | None:
        for position in range(bisect_left(self.by_room, (size, 0)), len(self.by_room)):
            candidate = self.by_room[position][1]
            if not (
                self.sources[candidate][-1] & source
                or self.clusters[candidate] & cluster
            ):
                return self.by_room.pop(position)
        return None

    def _open(self) -> tuple[int, int]:
        self.clusters.append(0)
        self.sources.append([0] * self.max_per_source)
        return self.capacity, len(self.clusters) - 1


def _pack_pool(
    capacity: int, max_per_source: int, pool: pa.RecordBatch
) -> tasks.Columns:
    sizes = pool["n_tokens"].to_numpy()
    source_bits, source_counts = _assign_conflict_bits(pool["source"], max_per_source)
    cluster_bits, cluster_counts = _assign_conflict_bits(pool["cluster"], 1)

    # Pack longest first, but prioritise groups that need many bins so other pieces can fill them.
    # If packed last, their short pieces would each open a bin that stays almost empty.
    bins_needed = np.maximum(source_counts / max_per_source, cluster_counts)
    needs_many_bins = bins_needed > max(1, sizes.sum() / capacity / 4)
    order = np.lexsort((pool["lot"].to_numpy(), -sizes, ~needs_many_bins))

    bins = Bins(capacity, max_per_source)
    placements = np.empty((len(sizes), 2), np.int64)
    for piece in order.tolist():
        placements[piece] = bins.place(
            int(sizes[piece]), source_bits[piece], cluster_bits[piece]
        )
    return {
        **{name: pool[name] for name in ("doc_id", "piece", "first_token", "n_tokens")},
        "bin_id": pool["pool"][0].as_py() * _BINS_PER_POOL + placements[:, 0],
        "bin_offset": placements[:, 1].astype(np.int32),
    }


def _assign_conflict_bits(
    groups: pa.Array, max_per_bin: int
) -> tuple[list[int], np.ndarray]:
    """Return each piece's bit mask and group size. Only groups that can conflict need a bit."""
    encoded = groups.dictionary_encode()
    codes = encoded.indices.fill_null(len(encoded.dictionary)).to_numpy()
    counts = np.bincount(codes, minlength=len(encoded.dictionary) + 1)
    counts[-1] = 0
    bits = {
        code: 1 << n
        for n, code in enumerate(np.flatnonzero(counts > max_per_bin).tolist())
    }
    return [bits.get(code, 0) for code in codes.tolist()], counts[codes]
