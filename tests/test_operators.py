"""Test generic operators against brute-force results, forcing groups to span multiple tasks."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from blockmill.operators import graph
from blockmill.operators.frames import get_latest_per_key, lookup_join
from blockmill.operators.pagerank import pagerank
from blockmill.operators.similarity import find_candidate_pairs, find_similar_sets
from tests.support.chain import make_dataframe
from tests.support.comparing import collect_sorted_rows
from tests.support.sessions import get_physical_plan, spread_out


@pytest.fixture(autouse=True)
def _spread_out(spark):
    with spread_out(spark):
        yield


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[tuple[int, int | None]]]:
    """Return (position, value) pairs per key, including a hot key, a null key and null values."""
    rng = random.Random(1)
    sizes = {
        "hot": 300,
        None: 150,
        **{f"key{index}": 1 + index % 3 for index in range(20)},
    }
    return {
        key: [
            (position, rng.choice([None, *range(9)]))
            for position in sorted(rng.sample(range(-size, size), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture
def grouped(spark, groups):
    rows = [(key, *entry) for key, entries in groups.items() for entry in entries]
    return make_dataframe(spark, "key string, position bigint, value bigint", rows)


def test_get_latest_per_key_keeps_whole_rows(spark):
    df = make_dataframe(
        spark, "version int, key string, text string", [(1, "a", "x"), (2, "a", None)]
    )
    assert collect_sorted_rows(get_latest_per_key(df, ["key"], "version")) == [
        (2, "a", None)
    ]


def test_lookup_join_does_not_match_null_keys(spark):
    df = make_dataframe(spark, "key int", [(1,), (2,), (None,)])
    lookup_df = make_dataframe(
        spark, "key int, name string", [(1, "one"), (None, "none")]
    )
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"])) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"], "left_anti")) == [
        (None,),
        (2,),
    ]


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS key", "id"
    )
    lookup_df = skewed_df.groupBy("key").count()
    skew_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with spread_out(spark, skew_conf):
        plain_join_df = skewed_df.join(lookup_df, "key", "left")
        lookup_join_df = lookup_join(skewed_df, lookup_df, ["key"])
        assert sorted(plain_join_df.collect()) == sorted(lookup_join_df.collect())
    assert "skew=true" in get_physical_plan(lookup_join_df)
    assert "skew=true" not in get_physical_plan(plain_join_df)


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Return the parent map of a forest with a path of about 60 nodes, a hub and random branches."""
    rng = random.Random(2)
    forest = {0: None, 1: None, **{node: node - 1 for node in range(2, 60)}}
    forest.update(
        {node: rng.choice([7, rng.randrange(node)]) for node in range(60, 200)}
    )
    return forest


def get_path_to_root(parents: dict, node: int) -> list[int]:
    return (
        [node]
        if parents[node] is None
        else [node, *get_path_to_root(parents, parents[node])]
    )


def test_forest_roots_and_depths_exclude_cycles(spark, parents):
    cycle_edges = [(900, 901), (901, 902), (902, 900), (903, 900)]
    roots_df = graph.find_forest_roots(
        make_dataframe(spark, "node int, parent int", [*parents.items(), *cycle_edges])
    )
    paths = [get_path_to_root(parents, node) for node in sorted(parents)]
    assert collect_sorted_rows(roots_df) == [
        (path[0], path[-1], len(path) - 1) for path in paths
    ]


def test_subtree_maxima(spark, parents):
    values = dict(
        zip(parents, random.Random(3).sample(range(1000), len(parents)), strict=True)
    )
    expected = dict(values)
    for node in parents:
        for ancestor in get_path_to_root(parents, node):
            expected[ancestor] = max(expected[ancestor], values[node])
    rows = [(node, parent, values[node]) for node, parent in parents.items()]
    maxima_df = graph.compute_subtree_maxima(
        make_dataframe(spark, "node int, parent int, value int", rows)
    )
    assert dict(maxima_df.collect()) == expected


@pytest.fixture(scope="module")
def edges() -> list[tuple[int, int]]:
    """Return the edges of a sparse random graph with a hub and a long path of shuffled node IDs."""
    rng = random.Random(4)
    pairs = {(rng.choice([5, *rng.sample(range(150), 3)]), node) for node in range(100)}
    path = [5, *rng.sample(range(200, 260), 60)]
    pairs |= {
        *zip(path, path[1:]),
        (300, 301),
        (301, 300),
        (path[40], 9),
        (path[3], path[20]),
    }
    return sorted(pair for pair in pairs if pair[0] != pair[1])


def test_connected_components(spark, edges):
    labels = {node: node for edge in edges for node in edge}
    for _ in labels:
        for source, target in edges:
            labels[source] = labels[target] = min(labels[source], labels[target])
    components_df = graph.connected_components(
        make_dataframe(spark, "source int, target int", edges)
    )
    assert collect_sorted_rows(components_df, "node", "component") == sorted(
        labels.items()
    )


def test_nearest_origins(spark, edges):
    origins = [5, 5, 17, 120, 999]
    expected = {node: (0, node) for node in origins}
    for _ in edges:
        for source, target in edges:
            if source in expected:
                candidate = (expected[source][0] + 1, expected[source][1])
                expected[target] = min(expected.get(target, candidate), candidate)
    nearest_df = graph.find_nearest_origins(
        make_dataframe(spark, "source int, target int", edges),
        make_dataframe(spark, "node int", [(node,) for node in origins]),
    )
    assert collect_sorted_rows(nearest_df) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_nearest_origins_converges_quickly_on_long_bidirectional_path(
    spark, monkeypatch
):
    path_edges = [
        edge for node in range(500) for edge in ((node, node + 1), (node + 1, node))
    ]
    original_extend, iterations = graph._extend, []
    monkeypatch.setattr(
        graph, "_extend", lambda *args: iterations.append(1) or original_extend(*args)
    )
    nearest_df = graph.find_nearest_origins(
        make_dataframe(spark, "source int, target int", path_edges),
        make_dataframe(spark, "node int", [(0,), (500,)]),
    )
    assert collect_sorted_rows(nearest_df) == [
        (node, *min((node, 0), (500 - node, 500))) for node in range(501)
    ]
    assert len(iterations) < 25


def test_pagerank(spark, edges):
    weighted_edges = [(source, target, 1 + target % 3) for source, target in edges]
    out_weights = defaultdict(int)
    for source, _, weight in weighted_edges:
        out_weights[source] += weight
    nodes = {node for edge in edges for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in weighted_edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    edges_df = make_dataframe(
        spark, "source int, target int, weight bigint", weighted_edges
    )
    ranks_df = pagerank(edges_df, iterations=7, damping=0.85, links_per_shard=4)
    assert dict(collect_sorted_rows(ranks_df, "node", "score")) == pytest.approx(
        scores, rel=1e-9
    )


def test_pagerank_is_uniform_on_a_cycle(spark):
    cycle_df = make_dataframe(
        spark, "source int, target int, weight bigint", [(1, 2, 1), (2, 1, 5)]
    )
    assert dict(pagerank(cycle_df, 2, 0.85).collect()) == pytest.approx(
        {1: 0.5, 2: 0.5}
    )


def test_find_similar_sets_matches_brute_force_jaccard(spark):
    rng = random.Random(5)
    sets = {
        set_id: {
            0,
            *rng.sample(
                range(set_id // 8 * 10, set_id // 8 * 10 + 12), rng.randint(2, 10)
            ),
        }
        for set_id in range(80)
    }
    rows = [
        (set_id, member) for set_id, members in sets.items() for member in members
    ] * 2
    expected = [
        (a, b, len(left), len(right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(sets.items(), 2)
        if min(len(left), len(right)) >= 5
        and 2 * len(left & right) >= len(left | right)
    ]
    assert len(expected) > 50
    assert (
        collect_sorted_rows(
            find_similar_sets(
                make_dataframe(spark, "set_id int, member int", rows), 0.5, 5
            )
        )
        == expected
    )


def test_similarity_estimate_for_large_sets_is_within_tolerance(spark):
    member_ranges = {"a": (0, 30_000), "b": (10_000, 40_000), "c": (28_000, 60_000)}
    rows = [
        (set_id, member)
        for set_id, bounds in member_ranges.items()
        for member in range(*bounds)
    ]
    pairs_df = find_similar_sets(
        make_dataframe(spark, "set_id string, member int", rows), 0.5, 5
    )
    assert collect_sorted_rows(pairs_df) == [
        ("a", "b", 30_000, 30_000, pytest.approx(0.5, abs=0.04))
    ]


def test_low_cardinality_members_produce_few_candidate_pairs(spark):
    rng = random.Random(6)
    rows = [
        (set_id, 8, member)
        for set_id in range(2000)
        for member in rng.sample(range(200), 8)
    ]
    members_df = make_dataframe(spark, "set_id int, size bigint, member bigint", rows)
    assert find_candidate_pairs(members_df, 0.5).count() < 12_000


def test_deduplicating_identical_sets_preserves_all_pairs(spark):
    sets = {set_id: range(6 if set_id < 300 else 9) for set_id in range(303)}
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    pairs_df = find_similar_sets(
        make_dataframe(spark, "set_id int, member int", rows), 0.5, 5
    )
    assert collect_sorted_rows(pairs_df, "id_a", "id_b", "similarity") == [
        (a, b, len(sets[a]) / len(sets[b])) for a, b in combinations(sets, 2)
    ]
