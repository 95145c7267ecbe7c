import random

import pytest
from pyspark.sql import functions as F

from blockmill.llm import edit_join, tasks
from blockmill.llm.edit_distance import banded_distance, bigram_parity, within_edits
from blockmill.llm.line_dedup import deduplicate_lines
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    split_words,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_rows
from tests.support.sessions import get_physical_plan


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    if abs(len(first) - len(second)) > max_edits:
        return False
    mismatch_index = next(
        (n for n, (a, b) in enumerate(zip(first, second)) if a != b), None
    )
    if mismatch_index is None:
        return True
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return max_edits > 0 and any(
        is_within_edit_distance(
            first[mismatch_index + a :], second[mismatch_index + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def brute_force_dedup(rows, max_edits=2, min_length=30):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            candidates = (
                seen_line
                for seen_line in seen
                if min(len(seen_line), len(line)) >= min_length
            )
            is_duplicate = line in seen or any(
                is_within_edit_distance(line, candidate, max_edits)
                for candidate in candidates
            )
            if not (is_duplicate and split_words(line)):
                retained_lines.append(line)
            if split_words(line):
                seen.add(line)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return results


def apply_random_edits(
    line: str, n_edits: int, rng: random.Random, alphabet: str = "abé 😀"
) -> str:
    for _ in range(n_edits):
        position = rng.randrange(len(line) + 1)
        operation = rng.choice(["insert", "delete", "replace"])
        new_char = "" if operation == "delete" else rng.choice(alphabet)
        line = line[:position] + new_char + line[position + (operation != "insert") :]
    return line


def group_lines_into_documents(
    lines: list[str], rng: random.Random
) -> list[tuple[int, str]]:
    rng.shuffle(lines)
    return [(n - 20, "\n".join(lines[n : n + 5])) for n in range(0, len(lines), 5)]


@pytest.mark.parametrize("bound", [0, 1, 2, 5])
def test_bit_parallel_distance_matches_levenshtein(spark, bound):
    rng = random.Random(bound)
    originals = ["".join(rng.choices("ab😀", k=rng.randrange(14))) for _ in range(1500)]
    originals += [prose(60, n) for n in range(50)]
    pairs = [
        (text, apply_random_edits(text, rng.randrange(bound + 3), rng))
        for text in originals
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string").withColumn(
        "truth", F.levenshtein("a", "b")
    )
    chars_df = pairs_df.selectExpr(
        "*", *(f"regexp_extract_all({s}, '.', 0) AS {s}s_" for s in "ab")
    )
    distance_mismatch = (
        f"{banded_distance('as_', 'bs_', bound)} != least(truth, {bound + 1})"
    )
    exceeds_parity_bound = (
        f"bit_count({bigram_parity('a')} ^ {bigram_parity('b')}) > 4 * truth"
    )
    assert (
        chars_df.where(f"{distance_mismatch} OR {exceeds_parity_bound}").collect() == []
    )
    expected_df = pairs_df.where(f"truth <= {bound}")
    assert collect_sorted_rows(
        within_edits(pairs_df, "a", "b", bound)
    ) == collect_sorted_rows(expected_df, "truth")


@pytest.mark.parametrize("edits, min_length", [(0, 30), (1, 10), (2, 30), (3, 1)])
def test_matches_brute_force_on_random_lines(spark, edits, min_length):
    rng = random.Random(edits)
    originals = [prose(rng.randint(1, 14), n) for n in range(150)]
    lines = [
        apply_random_edits(line, rng.randrange(edits + 3), rng)
        for line in originals * 4
    ]
    rows = group_lines_into_documents(lines, rng)
    result = deduplicate_lines(documents(spark, rows), edits, min_length)
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_removed"
    ) == brute_force_dedup(rows, edits, min_length)


def test_repartitions_templated_lines_without_missing_matches(spark, monkeypatch):
    rng = random.Random(1)
    template = prose(25, "template")
    lines = [f"{template} page {rng.randrange(10**7)}" for _ in range(300)]
    lines += [
        f"user {rng.randrange(999)} {template[:40]} {rng.randrange(999)}"
        for _ in range(200)
    ]
    lines += [
        apply_random_edits(template[::-1], rng.randrange(1, 5), rng) for _ in range(300)
    ]
    rows = group_lines_into_documents(lines, rng)

    candidate_counts = []

    def within_edits_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return within_edits(pairs, *args)

    monkeypatch.setattr(edit_join, "within_edits", within_edits_spy)
    result = deduplicate_lines(documents(spark, rows), pairs_per_entry=8)
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_removed"
    ) == brute_force_dedup(rows)
    assert len(candidate_counts) > 2 and sum(candidate_counts) < 10 * len(lines)


def test_handles_edge_case_rows(spark):
    line = prose(12, "line")
    long_line = prose(40_000, "long")
    rows = [
        *[(1, f"{line}\n\n \nshort\nshort\nshorts")] * 2,
        (2, None),
        (3, ""),
        (4, f"{line}!\n\n"),
        (5, line),
        (None, line),
        (6, long_line),
        (7, f"x{long_line}y\nend"),
    ]
    result = deduplicate_lines(
        with_conflicting_columns(documents(spark, rows), "n_removed")
    )
    assert_conflicting_columns_preserved(result.collect())
    assert collect_sorted_rows(result, "doc_id", "text", "n_lines", "n_removed") == [
        (None, line, 1, 0),
        *[(1, f"{line}\n\n \nshort\nshorts", 6, 1)] * 2,
        (2, None, 0, 0),
        (3, "", 1, 0),
        (4, "\n", 3, 1),
        (5, "", 1, 1),
        (6, long_line, 1, 0),
        (7, "end", 2, 1),
    ]


def test_deduplicates_lines_across_texts_with_same_id(spark):
    result = deduplicate_lines(documents(spark, [(1, "a\nshared"), (1, "shared\nb")]))
    assert sorted("\n".join(row.text for row in result.collect()).split()) == [
        "a",
        "b",
        "shared",
    ]


def test_empty_table(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_physical_plans_have_no_python_operators(spark, monkeypatch):
    plans, original_store = [], tasks.store
    monkeypatch.setattr(
        tasks,
        "store",
        lambda df: plans.append(get_physical_plan(df)) or original_store(df),
    )
    docs_df = spark.range(40).selectExpr(
        "id AS doc_id", "repeat('same ', 9) || id * 7919 AS text"
    )
    plans.append(get_physical_plan(deduplicate_lines(docs_df, pairs_per_entry=8)))
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
