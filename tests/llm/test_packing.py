import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blockmill.llm.packing import Bins, pack, pack_words, build_sequences
from tests.llm.support import prose, with_conflicting_columns
from tests.support.comparing import collect_sorted_rows

SCHEMA = "doc_id long, length long, source string, cluster long"


def packed(spark, rows, n_partitions=3, **options):
    docs_df = spark.createDataFrame(rows, SCHEMA).repartition(n_partitions)
    return pack(docs_df, F.col("length"), F.col("source"), F.col("cluster"), **options)


def make_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (
            doc_id,
            rng.randint(1, 260 if doc_id % 20 == 0 else 60),
            "hot" if doc_id % 3 == 0 else f"source {rng.randrange(20)}",
            -1 if doc_id % 7 == 0 else doc_id // 2,
        )
        for doc_id in range(count)
    ]


def test_place_selects_best_fit_compatible_bin():
    rng = random.Random(0)
    bins = Bins(100, max_per_source=2)
    pieces_by_bin = []
    for _ in range(600):
        size, source, cluster = rng.randint(1, 60), rng.randrange(3), rng.randrange(12)
        free_capacities = [
            100 - sum(piece[0] for piece in bin_pieces) for bin_pieces in pieces_by_bin
        ]
        candidates = [
            (free_capacity, bin_id)
            for bin_id, (free_capacity, bin_pieces) in enumerate(
                zip(free_capacities, pieces_by_bin)
            )
            if free_capacity >= size
            and sum(piece[1] == source for piece in bin_pieces) < 2
            and all(piece[2] != cluster for piece in bin_pieces)
        ]
        free_capacity, bin_id = min(candidates, default=(100, len(pieces_by_bin)))
        assert bins.place(size, 1 << source, 1 << cluster) == (
            bin_id,
            100 - free_capacity,
        )
        if bin_id == len(pieces_by_bin):
            pieces_by_bin.append([])
        pieces_by_bin[bin_id].append((size, source, cluster))


def test_packs_each_token_once_and_respects_bin_constraints(spark):
    rows = make_skewed_rows(3000)
    pieces = packed(spark, rows, capacity=100, pool_size=500).collect()
    tokens_by_doc = defaultdict(list)
    pieces_by_bin = defaultdict(list)
    for piece in pieces:
        tokens_by_doc[piece.doc_id] += range(
            piece.first_token, piece.first_token + piece.n_tokens
        )
        pieces_by_bin[piece.bin_id].append(piece)
    assert all(
        sorted(tokens_by_doc[doc_id]) == [*range(length)]
        for doc_id, length, _, _ in rows
    )
    for bin_pieces in pieces_by_bin.values():
        offsets = sorted(
            p.bin_offset + n for p in bin_pieces for n in range(p.n_tokens)
        )
        assert offsets == [*range(len(offsets))] and len(offsets) <= 100
        assert max(Counter(rows[p.doc_id][2] for p in bin_pieces).values()) <= 2
        assert max(Counter(rows[p.doc_id][3] for p in bin_pieces).values()) == 1
    assert sum(row[1] for row in rows) > 0.97 * 100 * len(pieces_by_bin)


def test_packing_is_independent_of_partitioning_and_row_order(spark):
    rows = make_skewed_rows(400)
    options = {"capacity": 100, "pool_size": 50}
    assert collect_sorted_rows(
        packed(spark, rows, 1, **options)
    ) == collect_sorted_rows(packed(spark, rows[::-1], 5, **options))


def test_distributes_duplicate_rows_across_pools(spark):
    pieces = packed(spark, [(1, 10, "same", 1)] * 1000, pool_size=50).collect()
    assert len({piece.bin_id for piece in pieces}) == 1000
    assert max(Counter(piece.bin_id >> 24 for piece in pieces).values()) < 100


def test_build_sequences_concatenates_piece_tokens(spark):
    tokens = {1: [*range(100, 113)], 2: [7, 8], 3: [9] * 5}
    docs_df = spark.createDataFrame(
        list(tokens.items()), "doc_id long, token_ids array<int>"
    )
    placements_df = pack(
        docs_df, F.size("token_ids"), F.lit(None), F.col("doc_id"), capacity=10
    )
    assert collect_sorted_rows(
        build_sequences(placements_df, docs_df), "token_ids", "doc_ids", "lengths"
    ) == [
        ([*range(100, 110)], [1], [10]),
        ([110, 111, 112, 9, 9, 9, 9, 9, 7, 8], [1, 3, 2], [3, 5, 2]),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, "a b", "x")] * 2,
        (2, None, "x"),
        (3, " \n", None),
        (None, "c", None),
        (4, prose(200_000, "long"), "x"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces_df = pack_words(
        with_conflicting_columns(docs_df, "bin_id", "cluster"), capacity=150_000
    )
    assert collect_sorted_rows(
        pieces_df, "doc_id", "piece", "first_token", "n_tokens", "isnull(bin_id)"
    ) == [
        (None, 0, 0, 1, False),
        *[(1, 0, 0, 2, False)] * 2,
        (2, 0, 0, 0, True),
        (3, 0, 0, 0, True),
        (4, 0, 0, 150_000, False),
        (4, 1, 150_000, 50_000, False),
    ]
    assert pieces_df.filter("doc_id = 1").select("bin_id").distinct().count() == 2


def test_empty_table_and_invalid_capacity(spark):
    assert packed(spark, []).collect() == []
    with pytest.raises(ValueError, match="positive"):
        packed(spark, [], capacity=0)
