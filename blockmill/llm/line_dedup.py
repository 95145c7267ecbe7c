"""Exact and fuzzy (edit distance) line-level deduplication across a corpus.

Uses only DataFrame and SQL operations, so no Python runs on executors. Exact duplicates are
reduced to their first occurrence before `edit_join` compares the lines.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmill.llm import edit_join, tasks
from blockmill.llm.edit_distance import MAX_EDITS
from blockmill.llm.words import WORD_PATTERN
from blockmill.operators.frames import compute_once, lookup_join, summarise, union_all

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_LINES = r"split(text, '\n')"


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 30,
    doc_id: str = "doc_id",
    text: str = "text",
    pairs_per_entry: int = 64,
) -> DataFrame:
    """Remove duplicate lines from each text and add `n_lines` and `n_removed` columns.

    Lines are split on line feeds and ordered by document id, then line number. A line is removed if
    it equals an earlier line in the input, or if both have at least `min_length` characters and are
    within `max_edits` insertions, deletions or substitutions. Lines with no words are always kept.
    `pairs_per_entry` only affects how the work is partitioned.

    Null text stays null and has no lines; a text with all lines removed becomes empty. Rows with a
    null id are excluded from matching and pass through unchanged. Duplicate rows are treated as one
    document and get the same result; different texts with the same id are ordered by hash.
    """
    if not 0 <= max_edits <= MAX_EDITS or pairs_per_entry < 1:
        raise ValueError(
            f"Edits must number 0 to {MAX_EDITS}, and pairs per entry at least 1"
        )
    keyed = tasks.with_document_key(docs, doc_id, text)
    find_removals = partial(
        _find_lines_to_remove, keyed, max_edits, min_length, pairs_per_entry
    )
    removals = tasks.store_and_clean_up(docs.sparkSession, find_removals)
    return _remove_lines(tasks.join_document_results(keyed, removals, "left"), text)


def _find_lines_to_remove(
    keyed: DataFrame, max_edits: int, min_length: int, pairs_per_entry: int
) -> DataFrame:
    """Return one row per affected document, with the line numbers to drop in `removed`."""
    lines = _explode_lines(keyed)
    lines_with_keys = edit_join.with_segment_keys(lines, max_edits, min_length)
    distinct_lines = tasks.store(
        summarise(
            lines_with_keys,
            _DIGEST_COLUMNS,
            first="min(struct(place, keys))",
            is_repeated="count(*) > 1",
        ).select(*_DIGEST_COLUMNS, "is_repeated", "first.*")
    )
    candidates = _join_line_text(
        edit_join.probe_buckets(distinct_lines, max_edits), keyed
    )
    near_duplicates = edit_join.find_near_duplicate_lines(
        candidates, max_edits, pairs_per_entry
    )

    first_occurrences = distinct_lines.filter("is_repeated").selectExpr(
        *_DIGEST_COLUMNS, "place AS first"
    )
    exact_duplicates = lookup_join(
        lines, first_occurrences.hint("shuffle_hash"), _DIGEST_COLUMNS, "inner"
    ).filter("first < place")
    positions = union_all(
        [exact_duplicates.select("place.*"), near_duplicates.select("place.*")]
    )
    return summarise(
        positions, tasks.DOCUMENT_KEY, removed="sort_array(collect_set(line_number))"
    )


def _explode_lines(keyed: DataFrame) -> DataFrame:
    numbered_lines = keyed.filter("doc_id IS NOT NULL").selectExpr(
        *tasks.DOCUMENT_KEY, f"posexplode({_LINES}) AS (line_number, line)"
    )
    return numbered_lines.filter(F.col("line").rlike(WORD_PATTERN)).selectExpr(
        "struct(doc_id, version, line_number) AS place",
        "line",
        "xxhash64(line) AS digest_high",
        "xxhash64(1, line) AS digest_low",
    )


def _join_line_text(entries: DataFrame, keyed: DataFrame) -> DataFrame:
    """Group bucket entries into one row per line and join in the line's text."""
    line_entries = entries.selectExpr("place.*", "struct(bucket, offers) AS entry")
    by_line = summarise(
        line_entries.repartition(*tasks.DOCUMENT_KEY),
        [*tasks.DOCUMENT_KEY, "line_number"],
        entries="collect_set(entry)",
    )
    by_document = summarise(
        by_line, tasks.DOCUMENT_KEY, wanted="collect_list(struct(line_number, entries))"
    )
    matched_docs = tasks.join_document_results(
        keyed.drop("row"), tasks.store(by_document), "inner"
    )
    return (
        compute_once(
            matched_docs.dropDuplicates(list(tasks.DOCUMENT_KEY)), lines=_LINES
        )
        .selectExpr(*tasks.DOCUMENT_KEY, "lines", "inline(wanted)")
        .selectExpr(
            "struct(doc_id, version, line_number) AS place",
            "lines[line_number] AS line",
            "entries",
        )
    )


def _remove_lines(docs: DataFrame, text: str) -> DataFrame:
    """Drop the lines whose numbers are listed in `removed` from each document."""
    kept_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    column_exprs = {
        text: rf"IF(removed IS NULL, text, array_join({kept_lines_sql}, '\n'))",
        "n_lines": "IF(text IS NULL, 0L, size(lines))",
        "n_removed": "IF(removed IS NULL, 0L, size(removed))",
    }
    columns = {name: F.expr(sql) for name, sql in column_exprs.items()}
    return tasks.restored(compute_once(docs, lines=_LINES), columns)
