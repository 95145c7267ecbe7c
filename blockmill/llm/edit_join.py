"""Partition-based similarity join that finds lines within k edits of an earlier line.

A line is split into k + 1 segments, so k edits leave at least one of them unchanged (Li et al.,
Pass-Join, 2011). Every line adds its segments to an index, keyed by line length and segment number,
and probes the index with the few substrings that could match a segment of a line of similar length.
The `offers` column is true for index entries and false for probe entries. Lines that share a bucket
become candidate pairs and are verified.

Lines generated from one template share segments, so a bucket can hold any fraction of all lines.
Such a skewed bucket isn't self-joined. Its lines are first compared with its earliest line, and the
rest are partitioned again on the parts that still differ, until the buckets are small.
"""

import itertools
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmill.llm import tasks
from blockmill.llm.edit_distance import (
    common_prefix_length,
    bigram_parity,
    within_edits,
)
from blockmill.operators.frames import compute_once, lookup_join, summarise, union_all

# Lengths are rounded to this many characters per segment, so a line probes only one or two indexes.
_ROUNDING_PER_SEGMENT = 4
_INDEX_ENTRIES_PER_SALT = 256
_PAIR_COUNT_EXPR = "CAST(count_if(offers) AS DOUBLE) * count_if(NOT offers)"
_ENTRY_COLUMNS = ("place", "length", "parity", "offers")


class _Segment(NamedTuple):
    """A candidate position of a segment. `start` (zero-based) and `width` are SQL expressions."""

    segment: int
    shift: int
    start: str
    width: str


def _get_probe_segments(
    length: str, indexed_length: str, max_edits: int
) -> list[_Segment]:
    """Return the substrings to probe for lines segmented at `indexed_length`, unshifted ones first.

    Some unchanged segment i has at most i edits before it and k - i after it. Measured from the
    nearer end of the line, its shift is therefore at most min(i, k - i).
    """
    probes = []
    for segment in range(max_edits + 1):
        start, end = (
            f"CAST({indexed_length} * {n} DIV {max_edits + 1} AS INT)"
            for n in (segment, segment + 1)
        )
        base_start = (
            start
            if segment <= max_edits - segment
            else f"{length} - {indexed_length} + {start}"
        )
        max_shift = min(segment, max_edits - segment)
        for shift in range(-max_shift, max_shift + 1):
            probes.append(
                _Segment(
                    segment, shift, f"({base_start} + {shift})", f"({end} - {start})"
                )
            )
    return sorted(probes, key=lambda probe: probe.shift != 0)


def with_segment_keys(lines: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Add `keys`, the buckets each `line` probes. The first `max_edits` + 1 are its index keys.

    `keys` is null for lines shorter than `min_length`.
    """
    step = _ROUNDING_PER_SEGMENT * (max_edits + 1)
    rounded, lower, upper = (
        f"(length + {delta}) DIV {step} * {step}"
        for delta in (0, -max_edits, max_edits)
    )
    with_lengths = compute_once(lines, length="length(line)").selectExpr(
        "*", f"{rounded} AS own", f"IF({lower} < {rounded}, {lower}, {upper}) AS other"
    )

    def build_keys(indexed_length: str) -> str:
        hashes = (
            f"xxhash64({indexed_length}, {probe.segment}, substr(line, {probe.start} + 1, {probe.width}))"
            for probe in _get_probe_segments("length", indexed_length, max_edits)
        )
        return f"array({', '.join(hashes)})"

    all_keys = (
        f"concat({build_keys('own')}, IF(other = own, array(), {build_keys('other')}))"
    )
    return with_lengths.selectExpr(
        *lines.columns, f"IF(length >= {min_length}, {all_keys}, NULL) AS keys"
    )


def probe_buckets(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the entries (`bucket`, `place`, `offers`) of the buckets in which lines collide.

    Expects distinct lines with `place` and `keys`. Only hashes are shuffled here, and most lines
    have no collisions, so few texts have to be fetched afterwards.
    """
    place_fields = lines.schema["place"].dataType.names
    place_expr = f"struct({', '.join(place_fields)}) AS place"
    entries = lines.selectExpr(
        "place.*", "posexplode(keys) AS (number, bucket)"
    ).selectExpr(*place_fields, "bucket", f"number <= {max_edits} AS is_own")
    index_entries = entries.filter("is_own")
    index = summarise(
        index_entries, ["bucket"], first_doc="min(doc_id)", alone="count(*) = 1"
    )
    probe_hits = tasks.store(
        lookup_join(entries, index.hint("shuffle_hash"), ["bucket"], "inner")
        .filter("first_doc <= doc_id AND NOT (is_own AND alone)")
        .selectExpr("bucket", place_expr, "false AS offers")
    )
    hit_buckets = probe_hits.select("bucket").distinct().hint("shuffle_hash")
    index_hits = lookup_join(index_entries, hit_buckets, ["bucket"], "left_semi")
    return probe_hits.unionByName(
        index_hits.selectExpr("bucket", place_expr, "true AS offers")
    )


def find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, pairs_per_entry: int
) -> DataFrame:
    """Return the `place` of each candidate within `max_edits` of an earlier one. Rows may repeat.

    Candidates have a `place`, a `line`, and their `entries` from `probe_buckets`. A bucket is
    skewed if it would compare more than `pairs_per_entry` pairs for each of its entries.
    """
    lines = tasks.store(
        candidates.selectExpr(
            "*", "length(line) AS length", f"{bigram_parity('line')} AS parity"
        )
    )
    entries = lines.selectExpr(
        "place", "length", "parity", "line AS rest", "inline(entries)"
    )
    matches, final_entries = [], []
    for level in itertools.count():
        skewed_buckets = tasks.store(_find_skewed_buckets(entries, pairs_per_entry))
        if skewed_buckets.isEmpty():
            final_entries.append(entries)
            break
        final_entries.append(
            lookup_join(
                entries, skewed_buckets.select("bucket"), ["bucket"], "left_anti"
            )
        )
        skewed_entries = tasks.store(
            _trim_common_affixes(
                lookup_join(entries, skewed_buckets, ["bucket"], "inner")
            )
        )
        with_earliest = skewed_entries.filter(
            f"NOT offers AND {_may_match('earliest', max_edits)}"
        )
        pairs = with_earliest.selectExpr("place", "earliest.place AS earlier")
        matches.append(tasks.store(_verify_candidate_pairs(pairs, lines, max_edits)))

        unmatched = lookup_join(
            skewed_entries.filter("NOT offers"), matches[-1], ["place"], "left_anti"
        )
        skewed_entries = skewed_entries.filter("offers").unionByName(unmatched)
        unsplit, entries = _split_skewed_buckets(skewed_entries, max_edits, level)
        final_entries.append(unsplit)
    candidate_pairs = _generate_candidate_pairs(
        union_all(df.drop("rest") for df in final_entries), max_edits
    )
    return union_all(
        [*matches, _verify_candidate_pairs(candidate_pairs, lines, max_edits)]
    )


def _find_skewed_buckets(entries: DataFrame, pairs_per_entry: int) -> DataFrame:
    """Return skewed buckets with their earliest index entry and common prefix/suffix lengths."""
    bucket_stats = summarise(
        entries,
        ["bucket"],
        is_crowded=f"{_PAIR_COUNT_EXPR} > {pairs_per_entry} * count(*)",
        earliest="min(IF(offers, struct(place, length, parity), NULL))",
        shortest="min(length(rest))",
        lowest="min(rest)",
        highest="max(rest)",
        lowest_end="min(reverse(rest))",
        highest_end="max(reverse(rest))",
    )
    return bucket_stats.filter("is_crowded").selectExpr(
        "bucket",
        "earliest",
        "shortest",
        f"{common_prefix_length('lowest', 'highest')} AS head",
        f"{common_prefix_length('lowest_end', 'highest_end')} AS tail",
    )


def _trim_common_affixes(skewed_entries: DataFrame) -> DataFrame:
    trimmed = "substr(rest, head + 1, length(rest) - least(head + tail, shortest))"
    return skewed_entries.selectExpr(
        "bucket", *_ENTRY_COLUMNS, "earliest", f"{trimmed} AS rest"
    )


def _split_skewed_buckets(
    skewed_entries: DataFrame, max_edits: int, level: int
) -> tuple[DataFrame, DataFrame]:
    """Split each bucket with the strategy that leaves the fewest pairs. No strategy loses a match.

    Returns the entries of the buckets that no strategy improves, and those of the new buckets.
    Splitting by segment also shortens the lines, so it is allowed slightly more pairs; splitting by
    character class must at least halve the pair count.
    """
    unsplit = skewed_entries.selectExpr(
        "bucket", *_ENTRY_COLUMNS, "rest", "'none' AS way", "bucket AS part"
    )
    splits = [
        unsplit,
        _partition_by_segments(skewed_entries, max_edits),
        _partition_by_character_classes(skewed_entries, max_edits, level),
    ]
    all_splits = tasks.store(union_all(splits))
    partition_stats = summarise(
        all_splits,
        ["bucket", "way", "part"],
        pairs=_PAIR_COUNT_EXPR,
        longest="max(IF(offers, length(rest), 0))",
    )
    partition_stats = tasks.store(partition_stats.filter("pairs > 0"))
    costs = summarise(
        partition_stats,
        ["bucket"],
        none="sum(IF(way = 'none', pairs, 0))",
        segments=f"IF(max(longest) > {max_edits}, 0.8 * sum(IF(way = 'segments', pairs, 0)), NULL)",
        classes="2 * sum(IF(way = 'classes', pairs, 0))",
    )
    best_strategies = costs.selectExpr(
        "bucket",
        "CASE least(none, segments, classes) "
        "WHEN none THEN 'none' WHEN segments THEN 'segments' ELSE 'classes' END AS way",
    )
    selected_partitions = lookup_join(
        partition_stats, best_strategies, ["bucket", "way"], "left_semi"
    ).select("part")
    selected = tasks.store(
        lookup_join(all_splits, selected_partitions, ["part"], "left_semi").selectExpr(
            "way", "part AS bucket", *_ENTRY_COLUMNS, "rest"
        )
    )
    return selected.filter("way = 'none'").drop("way"), selected.filter(
        "way != 'none'"
    ).drop("way")


def _partition_by_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Partition by segments of `rest` at exact lengths, removing the shared segment from `rest`."""
    probe_lengths = f"sequence(greatest(size - {max_edits}, 0), size + {max_edits})"
    segment_structs = ", ".join(
        f"struct({s.segment} AS segment, {s.shift} AS shift, {s.start} AS start, {s.width} AS width)"
        for s in _get_probe_segments("size", "layout", max_edits)
    )
    return (
        entries.selectExpr("*", "length(rest) AS size")
        .selectExpr("*", f"explode(IF(offers, array(size), {probe_lengths})) AS layout")
        .selectExpr("*", f"inline(array({segment_structs}))")
        .filter("start >= 0 AND start + width <= size AND (shift = 0 OR NOT offers)")
        .selectExpr(
            "bucket",
            *_ENTRY_COLUMNS,
            "left(rest, start) || substr(rest, start + width + 1) AS rest",
            "'segments' AS way",
            "xxhash64(bucket, layout, segment, substr(rest, start + 1, width)) AS part",
        )
    )


def _partition_by_character_classes(
    entries: DataFrame, max_edits: int, level: int
) -> DataFrame:
    """Partition by hashed character class, for lines that each differ at a different position.

    An edit affects at most two characters, so by the pigeonhole principle two matching lines have
    the same subsequence for at least one of 2k + 1 character classes.
    """
    num_classes = 2 * max_edits + 1
    subsequence = (
        f"filter(letters, letter -> pmod(hash(letter, {level}), {num_classes}) = class)"
    )
    return (
        compute_once(entries, letters="regexp_extract_all(rest, '(?s).', 0)")
        .selectExpr("*", f"explode(sequence(0, {num_classes - 1})) AS class")
        .selectExpr(
            "bucket",
            *_ENTRY_COLUMNS,
            "rest",
            "'classes' AS way",
            f"xxhash64(bucket, 'class', class, {subsequence}) AS part",
        )
    )


def _may_match(index_entry: str, max_edits: int) -> str:
    """Return a cheap SQL prefilter that every true match passes."""
    return (
        f"{index_entry}.place < place AND abs({index_entry}.length - length) <= {max_edits} "
        f"AND bit_count({index_entry}.parity ^ parity) <= {4 * max_edits}"
    )


def _generate_candidate_pairs(entries: DataFrame, max_edits: int) -> DataFrame:
    """Join probe entries to index entries, salting large buckets to spread them across tasks."""
    entries = tasks.store(entries)
    num_salts = f"ceil(count(*) / {_INDEX_ENTRIES_PER_SALT})"
    salt_counts = summarise(entries.filter("offers"), ["bucket"], salts=num_salts)
    with_salts = lookup_join(entries, salt_counts, ["bucket"], "inner")
    index_entries = with_salts.filter("offers").selectExpr(
        "bucket",
        "pmod(xxhash64(place), salts) AS salt",
        "struct(place, length, parity) AS offer",
    )
    probe_entries = with_salts.filter("NOT offers").selectExpr(
        "*", "explode(sequence(0, salts - 1)) AS salt"
    )
    pairs = probe_entries.join(index_entries, ["bucket", "salt"]).filter(
        _may_match("offer", max_edits)
    )
    return pairs.selectExpr("place", "offer.place AS earlier")


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    later_lines = lookup_join(
        pairs.distinct(), lines.select("place", "line"), ["place"], "inner"
    )
    earlier_lines = lines.selectExpr("place AS earlier", "line AS earlier_line")
    line_pairs = lookup_join(later_lines, earlier_lines, ["earlier"], "inner").drop(
        "earlier"
    )
    return within_edits(line_pairs, "line", "earlier_line", max_edits)
