import random

import pytest

from blockmill.llm import tasks
from blockmill.llm.substring_dedup import deduplicate_passages
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    split_words,
    with_conflicting_columns,
    generate_words,
)
from tests.support.comparing import collect_sorted_rows
from tests.support.sessions import bytes_moved, get_physical_plan


def brute_force_dedup(rows, width):
    tokenised_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(tokenised_docs):
        for start in range(len(words) - width + 1):
            first_doc_by_window.setdefault(tuple(words[start : start + width]), doc_id)
    results = []
    for doc_id, words in tokenised_docs:
        removed_positions = set()
        for start in range(len(words) - width + 1):
            if first_doc_by_window[tuple(words[start : start + width])] < doc_id:
                removed_positions.update(range(start, start + width))
        retained_words = [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), retained_words))
    return sorted(results)


def assert_equals_brute_force(spark, rows, width, **options):
    result = deduplicate_passages(documents(spark, rows), width, **options).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert sorted(actual) == brute_force_dedup(rows, width)
    return result


@pytest.mark.parametrize(("width", "passes"), [(1, 2), (6, 3), (9, 1)])
def test_matches_brute_force_on_small_vocabulary(spark, width, passes):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    rows = [(rng.randrange(-20, 30), text) for text in texts]
    assert_equals_brute_force(spark, rows, width, probe_passes=passes)


def test_boilerplate_produces_few_matches_per_document(spark):
    rng = random.Random(0)
    boilerplate = generate_words(90, "notice")
    suffixes = [generate_words(30, f"ending {n}") for n in range(5)]
    texts = [
        [
            *generate_words(rng.randrange(60), n),
            *boilerplate[rng.randrange(70) :],
            *rng.choice(suffixes),
        ]
        for n in range(300)
    ]
    texts += [["again", "and"] * 400] * 3
    result = assert_equals_brute_force(
        spark, [(n, " ".join(t)) for n, t in enumerate(texts)], 50
    )
    for row in result:
        assert row.doc_id >= 300 or len(row.repeats) < 12
        for start, length, source_id, source_start in row.repeats:
            assert source_id < row.doc_id and length >= 50
            assert (
                texts[row.doc_id][start:][:length]
                == texts[source_id][source_start:][:length]
            )


def test_repeats_are_maximal_at_every_alignment(spark):
    source = generate_words(200, "source")
    rows = [(0, " ".join(source))]
    rows += [
        (1 + n, " ".join([f"own{n}", *source[n : n + 50 + 3 * n], "end"]))
        for n in range(26)
    ]
    rows += [
        (100 + n, " ".join([f"new{n}", *source[n : n + 49], f"last{n}"]))
        for n in range(26)
    ]
    results_by_id = {
        row.doc_id: row for row in assert_equals_brute_force(spark, rows, 50)
    }
    for n in range(26):
        assert (1, 50 + 3 * n, 0, n) in [
            tuple(repeat) for repeat in results_by_id[1 + n].repeats
        ]
        assert results_by_id[100 + n].n_removed == 0


def test_handles_edge_case_rows(spark):
    passage = prose(50, "passage")
    long_text = prose(200_000, "long")
    whitespace_variant = passage.replace(" ", "\t \n")
    rows = [
        *[(1, passage)] * 2,
        *[(2, f" Before,\n\n{whitespace_variant}  after  it ")] * 2,
        (3, None),
        (4, ""),
        (5, passage.upper()),
        (None, passage),
        (6, long_text),
        (7, f"{long_text} end"),
    ]
    result = deduplicate_passages(
        with_conflicting_columns(documents(spark, rows), "n_words")
    )
    assert_conflicting_columns_preserved(result.collect())
    assert collect_sorted_rows(result, "doc_id", "text", "n_words", "n_removed") == [
        (None, passage, 50, 0),
        *[(1, passage, 50, 0)] * 2,
        *[(2, " Before,\n\nafter  it ", 53, 50)] * 2,
        (3, None, 0, 0),
        (4, "", 0, 0),
        (5, passage.upper(), 50, 0),
        (6, long_text, 200_000, 0),
        (7, "end", 200_001, 200_000),
    ]


def test_rows_with_same_id_are_deduplicated_independently(spark):
    first, second, third = (prose(80, seed) for seed in ("first", "second", "third"))
    rows = [(1, first), (1, first), (1, second), (1, None), (1, f"{third} {first}")]
    rows += [
        (2, f"own {second}"),
        (2, prose(80, "other")),
        (2, ""),
        (3, third),
        (3, third),
    ]
    result = assert_equals_brute_force(spark, rows, 50)
    assert sum(row.n_removed for row in result) == 3 * 80


def test_non_matching_windows_are_pruned_before_shuffle(spark):
    n_docs, n_words = 100, 2_000
    rows = [(n, prose(n_words, n)) for n in range(n_docs)] + [
        (n_docs, prose(n_words, 0))
    ]
    docs_df = tasks.store(documents(spark, rows))
    with bytes_moved(spark) as baseline_metrics:
        tasks.store(docs_df.repartition("doc_id"))
    with bytes_moved(spark) as dedup_metrics:
        result = deduplicate_passages(docs_df)
    assert collect_sorted_rows(
        result.filter("n_removed > 0"), "doc_id", "n_removed"
    ) == [(n_docs, n_words)]
    total_hash_bytes = 8 * n_docs * n_words
    assert (
        0 < dedup_metrics["shuffled"] < baseline_metrics["shuffled"] + total_hash_bytes
    )


def test_bucketed_table_preserves_null_and_duplicate_keys_and_is_not_reshuffled_on_join(
    spark,
):
    docs_df = documents(spark, [(None, "a"), (1, None), (2, "b"), (2, "b"), (3, "")])
    tables_before = spark.catalog.listTables()
    bucketed_df = tasks.store_bucketed(docs_df, "doc_id")
    assert spark.catalog.listTables() == tables_before
    assert collect_sorted_rows(bucketed_df) == collect_sorted_rows(docs_df)
    joined_df = bucketed_df.join(
        spark.range(3).toDF("doc_id").hint("shuffle_hash"), "doc_id"
    )
    assert sorted(row.doc_id for row in joined_df.collect()) == [1, 2, 2]
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 1


def test_empty_table(spark):
    assert deduplicate_passages(documents(spark, [])).collect() == []
