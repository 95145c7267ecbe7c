"""Set similarity search using MinHash LSH to avoid comparing every pair."""

import math

from pyspark.sql import DataFrame

from blockmill import scratch
from blockmill.operators.frames import lookup_join, get_shuffle_partitions, summarise

_ROWS_PER_BAND = 4
_FALSE_NEGATIVE_RATE = 1e-3
_MEMBERS_PER_CHUNK = 1_024
_ROWS_PER_SALT = 256


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Find pairs of sets with a Jaccard similarity of at least `threshold`, which must be positive.

    Takes rows of `set_id` and `member`, and returns `id_a` < `id_b`, `size_a`, `size_b` and the
    exact `similarity`. Identical sets are deduplicated for the search. Candidates must share a
    MinHash band, which gives a false negative rate of 0.1% for pairs at the threshold.
    """
    members = scratch.store(
        memberships.selectExpr("set_id", "xxhash64(member) AS member").distinct()
    )
    fingerprint = "struct(count(*) AS size, bit_xor(member) AS low, bit_xor(xxhash64(member)) AS high)"
    sets = scratch.store(
        summarise(members, ["set_id"], content=fingerprint).filter(
            f"content.size >= {min_size}"
        )
    )
    distinct_sets = summarise(
        sets, ["content"], leader="min(set_id)", twins="count(*) > 1"
    )
    representatives = distinct_sets.selectExpr("leader AS set_id", "content.size")
    members = scratch.store(lookup_join(members, representatives, ["set_id"], "inner"))

    scored_pairs = _compute_exact_similarity(
        find_candidate_pairs(members, threshold), members
    )
    self_pairs = distinct_sets.filter("twins").selectExpr(
        "leader AS leader_a", "leader AS leader_b", "1D"
    )
    pairs = scratch.store(
        scored_pairs.filter(f"similarity >= {threshold}D").union(self_pairs)
    )
    set_mapping = scratch.store(lookup_join(sets, distinct_sets, ["content"], "inner"))
    for side in "ab":
        join_key = f"leader_{side}"
        set_expr = f"struct(set_id, content.size) AS {side}"
        pairs = _salted_join(
            pairs, set_mapping.selectExpr(f"leader AS {join_key}", set_expr), join_key
        )
    return pairs.filter("leader_a != leader_b OR a < b").selectExpr(
        "least(a, b).set_id AS id_a",
        "greatest(a, b).set_id AS id_b",
        "least(a, b).size AS size_a",
        "greatest(a, b).size AS size_b",
        "similarity",
    )


def find_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Find (`small`, `large`) pairs sharing an LSH bucket, given `set_id`, `size` and `member`."""
    band_match_probability = min(threshold**_ROWS_PER_BAND, 1 - _FALSE_NEGATIVE_RATE)
    band_count = math.ceil(
        math.log(_FALSE_NEGATIVE_RATE) / math.log1p(-band_match_probability)
    )
    # Compute MinHash values per chunk first, so a large set is never collected into a single row.
    chunk_expr = f"pmod(member, ceil(size / {_MEMBERS_PER_CHUNK})) AS chunk"
    chunks = summarise(
        members.selectExpr(
            "struct(size, set_id) AS owner", "member", chunk_expr
        ).repartition(get_shuffle_partitions(members), "owner", "chunk"),
        ["owner", "chunk"],
        members="collect_list(member)",
    )
    minhash_sql = ", ".join(
        f"min(array_min(transform(members, member -> xxhash64(member, band, {row}))))"
        for row in range(_ROWS_PER_BAND)
    )
    banded = chunks.selectExpr("*", f"explode(sequence(1, {band_count})) AS band")
    buckets = scratch.store(
        summarise(banded, ["owner", "band"], bucket=f"xxhash64(band, {minhash_sql})")
    )
    small, large = (
        buckets.selectExpr("bucket", f"owner AS {side}") for side in ("small", "large")
    )
    return (
        _salted_join(small, large, "bucket", min_rows=2)
        .filter(f"small < large AND small.size / large.size >= {threshold}D")
        .select("small", "large")
        .distinct()
    )


def _compute_exact_similarity(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Compute exact Jaccard similarity by looking up the smaller set's members in the larger."""
    members = members.select("set_id", "member")
    small_members = _salted_join(
        pairs.selectExpr("*", "small.set_id"), members, "set_id"
    )
    probes = small_members.selectExpr("small", "large", "large.set_id", "member")
    intersection = lookup_join(probes, members, members.columns, "left_semi")
    return summarise(
        intersection,
        ["small", "large"],
        similarity="count(*) / (small.size + large.size - count(*))",
    ).selectExpr("small.set_id AS leader_a", "large.set_id AS leader_b", "similarity")


def _salted_join(
    left: DataFrame, right: DataFrame, key: str, min_rows: int = 1
) -> DataFrame:
    """Join on keys with at least `min_rows` rows in `right`, salting them to spread the load.

    Adaptive query execution detects skew by input size, so it misses small keys with large outputs.
    """
    key_counts = summarise(right, [key], n="count(*)").filter(f"n >= {min_rows}")
    salt_counts = key_counts.selectExpr(key, f"ceil(n / {_ROWS_PER_SALT}) AS salts")
    salted_sides = (
        lookup_join(side, salt_counts, [key], "inner")
        .selectExpr(*side.columns, f"{salt_expr} AS salt")
        .repartition(get_shuffle_partitions(side), key, "salt")
        for side, salt_expr in (
            (left, "explode(sequence(0, salts - 1))"),
            (right, f"pmod(xxhash64({', '.join(right.columns)}), salts)"),
        )
    )
    return next(salted_sides).join(next(salted_sides), [key, "salt"]).drop("salt")
