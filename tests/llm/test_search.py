import numpy as np
import pytest
from pyspark.sql import functions as F

from blockmill.llm.search import VerticalBlock, quantise, top_k
from tests.llm.support import with_conflicting_columns
from tests.support.comparing import collect_sorted_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            n: sum(map(int.__mul__, vectors[query_id], v)) for n, v in vectors.items()
        }
        top_ids = sorted(set(scores) - {query_id}, key=lambda n: (-scores[n], n))[:k]
        results += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return results


@pytest.mark.parametrize("largest", [1, 200, 2**28])
def test_blockwise_top_k_matches_brute_force(spark, largest):
    matrix = np.random.default_rng(largest).integers(
        -largest, largest + 1, size=(600, 21)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    block_sizes = {
        "queries_per_block": 25,
        "candidates_per_block": 250,
        "dimensions_per_block": 4,
    }
    result = top_k(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, **block_sizes)
    assert collect_sorted_rows(result) == brute_force_top_k(
        vectors, range(0, 600, 10), 5
    )


def test_pruning_skips_most_components_of_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 64)) * 100
    vectors = np.floor(
        centroids[rng.integers(40, size=4000)] + rng.normal(size=(4000, 64)) * 10
    )
    block = VerticalBlock(np.arange(4000), vectors, 8)
    for query in vectors[:50]:
        scores = vectors @ query
        top_ids = np.argsort(-scores, kind="stable")[:5]
        assert block.search(query, 5) == list(zip(top_ids, scores[top_ids]))
    assert block.components_read < 0.3 * 50 * vectors.size


def test_handles_edge_case_rows(spark):
    rows = [
        *[(0, [1.0, -0.001])] * 2,
        (1, [0.5, 0.5, 9.0]),
        (2, [0.5]),
        (3, []),
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("inf"), 1.0]),
        (8, [-1e30, 0.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors_df = with_conflicting_columns(embeddings_df, "score", "rank").withColumn(
        "vector", quantise(F.col("embedding"))
    )
    assert collect_sorted_rows(
        top_k(vectors_df.filter("vec_id IN (0, 4, 6)"), vectors_df)
    ) == [
        (0, 1, 2, 256 * 128),
        (0, 2, 1, 256 * 128 - 128),
        (0, 3, 3, 0),
        (0, 4, 8, -(2**63)),
    ]


def test_empty_tables(spark):
    empty_df, single_row_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in ([], [(1, [1])])
    )
    assert [
        top_k(*pair).count()
        for pair in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]
