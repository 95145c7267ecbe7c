"""Exact top-k inner product search using columnar branch and bound.

Candidates are stored by dimension, and scores are accumulated one block of dimensions at a time.
The remaining dimensions contribute at most the product of the two remaining norms (Cauchy-Schwarz),
so candidates that can no longer reach the top k are pruned and skipped in later blocks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockmill import scratch
from blockmill.llm import arrays, tasks

_LONG = np.iinfo(np.int64)
# Bounds are computed in floating point, so widen them by far more than the rounding error.
_TOLERANCE = 1e-9
_SEEDS_PER_RESULT = 8


def quantise(vector: Column, scale: int = 256) -> Column:
    """Return floor(scale * x) per component, or null if the vector or a component is null or infinite.

    NaN is treated as infinite, and out-of-range values are clamped to the range of a long.
    """
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    vec_id: str = "vec_id",
    vector: str = "vector",
    skip_own_id: bool = True,
    queries_per_block: int = 8192,
    candidates_per_block: int = 16384,
    dimensions_per_block: int = 16,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Vectors are integer arrays, as produced by `quantise`. Scores are exact, and ties are broken by
    the smaller id. Both tables are partitioned into blocks, and each pair of query and candidate
    blocks is searched within a task, so neither table has to fit on a single machine.

    Rows with a null id, vector or component are ignored. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded. Out-of-range scores are clamped to the range
    of a long.
    """
    if min(k, queries_per_block, candidates_per_block, dimensions_per_block) < 1:
        raise ValueError("k and the block sizes must be positive")
    blocked_queries, n_query_blocks = _assign_blocks(
        queries, vec_id, vector, queries_per_block
    )
    blocked_candidates, n_candidate_blocks = _assign_blocks(
        candidates, vec_id, vector, candidates_per_block
    )
    cells = blocked_queries.selectExpr(
        "id",
        "vector",
        "true AS is_query",
        "block AS query_block",
        f"explode(sequence(0L, {n_candidate_blocks - 1})) AS candidate_block",
    ).unionByName(
        blocked_candidates.selectExpr(
            "id",
            "vector",
            "false AS is_query",
            f"explode(sequence(0L, {n_query_blocks - 1})) AS query_block",
            "block AS candidate_block",
        )
    )
    cell_top_k = tasks.map_groups(
        cells,
        ["query_block", "candidate_block"],
        partial(_search_cell, k, skip_own_id, dimensions_per_block),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = cell_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _assign_blocks(
    df: DataFrame, vec_id: str, vector: str, rows_per_block: int
) -> tuple[DataFrame, int]:
    valid_rows = df.select(
        tasks.quoted_col(vec_id).cast("long").alias("id"),
        tasks.quoted_col(vector).cast("array<long>").alias("vector"),
    ).filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    deduplicated, n_rows = scratch.store_and_observe(
        valid_rows.groupBy("id").agg(F.max("vector").alias("vector")), "count(*)"
    )
    n_blocks = max(1, -(-n_rows // rows_per_block))
    return (
        deduplicated.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))),
        n_blocks,
    )


def _search_cell(
    k: int, skip_own_id: bool, block_width: int, cell: pa.RecordBatch
) -> tasks.Columns:
    vectors = _to_padded_matrix(cell["vector"])
    ids = cell["id"].to_numpy()
    is_query = cell["is_query"].to_numpy(zero_copy_only=False)
    results = {"query_id": [], "vec_id": [], "score": []}
    if is_query.all():
        return results
    candidate_block = VerticalBlock(ids[~is_query], vectors[~is_query], block_width)
    for query_id, query in zip(ids[is_query].tolist(), vectors[is_query]):
        hits = candidate_block.search(query, k + skip_own_id)
        for vec_id, score in [
            hit for hit in hits if not skip_own_id or hit[0] != query_id
        ][:k]:
            results["query_id"].append(query_id)
            results["vec_id"].append(vec_id)
            results["score"].append(min(max(score, _LONG.min), _LONG.max))
    return results


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors as zero-padded rows, in the fastest dtype that keeps inner products exact."""
    values, offsets = arrays.runs(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    floats = matrix.astype(np.float64)
    max_sq_norm = np.einsum("ij,ij->i", floats, floats).max()
    return (
        floats
        if max_sq_norm < 2**52
        else matrix if max_sq_norm < 2**62 else matrix.astype(object)
    )


class VerticalBlock:
    """Candidates stored by dimension, largest sum of squares first, with remaining norms per block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_width: int):
        self.ids = ids
        self.order = np.argsort(
            -np.square(vectors.astype(np.float64)).sum(axis=0), kind="stable"
        )
        self.columns = np.ascontiguousarray(vectors.T[self.order])
        self.block_starts = np.arange(0, len(self.order), block_width)
        self.block_width = block_width
        self.norms = self._remaining_norms(self.columns)
        self.largest_norm = self.norms[0].max()
        self.components_read = 0

    def _remaining_norms(self, columns: np.ndarray) -> np.ndarray:
        """Return suffix norms: row b is the norm over blocks b onwards, and the last row is zero."""
        sq_norms = np.add.reduceat(
            np.square(columns.astype(np.float64)), self.block_starts
        )
        sq_norms = np.concatenate([sq_norms, np.zeros_like(sq_norms[:1])])
        return np.sqrt(np.cumsum(sq_norms[::-1], axis=0)[::-1])

    def search(self, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Return (id, score) pairs for the top `k` candidates, highest score first."""
        query = query[self.order]
        query_norms = self._remaining_norms(query)
        tolerance = _TOLERANCE * query_norms[0] * self.largest_norm
        active_indices = np.arange(len(self.ids))
        selector = slice(None)
        scores = np.zeros(len(self.ids), self.columns.dtype)
        threshold = -np.inf
        for block, start in enumerate(self.block_starts):
            end = start + self.block_width
            components = self.columns[start:end, selector]
            self.components_read += components.size
            scores = scores + query[start:end] @ components
            if len(scores) <= k:
                continue
            threshold = max(
                threshold, self._reached(query, end, active_indices, scores, k)
            )
            upper_bounds = (
                scores + query_norms[block + 1] * self.norms[block + 1, selector]
            )
            unpruned = np.flatnonzero(upper_bounds >= threshold - tolerance)
            # Gathering columns is slower than a full scan until few candidates remain.
            if len(unpruned) <= len(self.ids) // 4:
                scores = scores[unpruned]
                active_indices = active_indices[unpruned]
                selector = active_indices
        ids = self.ids[active_indices]
        top_indices = np.lexsort((ids, -scores))[:k]
        return list(zip(ids[top_indices].tolist(), map(int, scores[top_indices])))

    def _reached(
        self,
        query: np.ndarray,
        next_dim: int,
        active_indices: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> float:
        """Return a lower bound on the k-th best score by fully scoring the leading candidates."""
        n_seeds = min(_SEEDS_PER_RESULT * k, len(scores))
        seeds = np.argpartition(scores, -n_seeds)[-n_seeds:]
        full_scores = (
            scores[seeds]
            + query[next_dim:] @ self.columns[next_dim:, active_indices[seeds]]
        )
        return float(np.sort(full_scores)[-k])
