import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from blockmill.llm import arrays
from blockmill.llm.hyperminhash import ShingleSets, Sketches
from blockmill.llm.likeness import SimilarityConfig
from blockmill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
    generate_words,
)
from tests.support.comparing import collect_sorted_rows


def brute_force_dedup(rows):
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + 5])
            for n in range(max(len(words) - 4, min(len(words), 1)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                n: low if component_id == high else component_id
                for n, component_id in components.items()
            }
    return sorted(
        (n, len(shingles[n]), components[n], components[n] == n) for n in shingles
    )


def mutate_words(words: list[str], n_mutations: int, rng: random.Random) -> list[str]:
    mutated = list(words)
    for _ in range(n_mutations):
        mutated[rng.randrange(len(mutated))] = f"new{rng.random()}"
    return mutated


def make_shuffled_rows(
    texts: list[list[str]], rng: random.Random
) -> list[tuple[int, str]]:
    rng.shuffle(texts)
    return [(n - 7, " ".join(words)) for n, words in enumerate(texts)]


def make_random_sketches(
    count: int, n_shared: int, n_unique: int
) -> tuple[Sketches, Sketches]:
    hashes = np.random.default_rng(n_unique).integers(
        2**64, size=(count, n_shared + 2 * n_unique), dtype="u8"
    )
    offsets = arrays.lengths_to_offsets(np.full(count, n_shared + n_unique))
    sides = (hashes[:, : n_shared + n_unique], hashes[:, n_unique:])
    return tuple(
        Sketches.of(ShingleSets(np.sort(side).ravel(), offsets)) for side in sides
    )


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = 7 << 56 | 0b0001_1010000011 << 42
    shingles = ShingleSets(
        np.array([min_hash, 7 << 56 | 1 << 55], np.uint64), np.array([0, 2])
    )
    registers = Sketches.of(shingles).registers[0]
    assert (
        registers[7] == (3 + 1) << 10 | 0b1010000011
        and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("own", [1, 8, 300])
def test_pairs_at_threshold_pass_lsh_and_similarity_filters(own):
    config, (first, second) = SimilarityConfig(), make_random_sketches(
        1000, 6 * own, own
    )
    assert first.similarity(second)[0].mean() == pytest.approx(0.75, abs=0.005)
    assert config.may_link(first, second).all()
    rows_per_band = config.rows_per_band
    assert (first.bands(rows_per_band) == second.bands(rows_per_band)).any(axis=1).all()


def test_similarity_correction_matches_collision_rate_of_disjoint_sets():
    first, second = make_random_sketches(1500, 0, 3000)
    collision_rate = (first.registers == second.registers).mean()
    assert 1 - first.similarity(first)[0].mean() == pytest.approx(
        collision_rate, rel=0.35
    )


def test_unrelated_short_texts_have_no_band_collisions():
    bands = (
        SimilarityConfig()
        .sketch(pa.array([f"text {n}" for n in range(20)]))["bands"]
        .flatten()
    )
    assert len(bands.unique()) == len(bands)


@pytest.mark.parametrize("shingles_per_block", [2**18, 2500])
def test_components_near_threshold_match_brute_force(spark, shingles_per_block):
    rng, texts = random.Random(shingles_per_block), []
    for group in range(30):
        original = generate_words(rng.randint(3, 150), group)
        texts += [mutate_words(original, rng.randrange(5), rng) for _ in range(4)]
    hot_group_words = generate_words(100, "hot")
    texts += [mutate_words(hot_group_words, rng.randint(1, 3), rng) for _ in range(150)]
    sliding_window_words = generate_words(400, "drifting")
    texts += [sliding_window_words[start : start + 100] for start in range(0, 300, 10)]
    rows = make_shuffled_rows(texts, rng)
    result = find_near_duplicates(
        documents(spark, rows), shingles_per_block=shingles_per_block
    )
    assert collect_sorted_rows(result) == brute_force_dedup(rows)


def test_handles_edge_case_rows(spark):
    long_text = prose(200_000, "long")
    rows = [
        *[(1, "a b c d e f g")] * 2,
        (2, "A\tB c d e f g h"),
        (3, None),
        (4, " \n"),
        (5, ""),
        (6, "two words"),
        (7, "TWO  WORDS"),
        (8, "É"),
        (9, "é"),
        (None, "two words"),
        (10, long_text),
        (11, f"start {long_text}"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept")
    assert collect_sorted_rows(find_near_duplicates(docs_df)) == [
        (None, 1, None, True),
        *[(1, 3, 1, True)] * 2,
        (2, 4, 1, False),
        *[(n, 0, n, True) for n in (3, 4, 5)],
        (6, 1, 6, True),
        (7, 1, 6, False),
        *[(n, 1, n, True) for n in (8, 9)],
        (10, 199_996, 10, True),
        (11, 199_997, 10, False),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_conflicting_columns_preserved(deduplicated_df.collect())
    expected_df = docs_df.filter("doc_id IS NULL OR doc_id NOT IN (2, 7, 11)")
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text"
    ) == collect_sorted_rows(expected_df, "doc_id", "text")


def test_texts_with_same_id_are_matched_independently(spark):
    rows = [
        (1, prose(40, "a")),
        (2, prose(40, "a")),
        (2, prose(40, "b")),
        (3, prose(41, "b")),
    ]
    result = find_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 2),
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
