"""Exact substring deduplication across documents, using fixed-size block hashes as anchors.

1. Index: split each text into non-overlapping blocks and hash each block to get its anchor. Blocks
   are half the minimum match length, so every duplicate passage contains a full source block.
2. Probe: slide a window over each text one word at a time and look it up in the anchor index.
3. Extend: extend each hit word by word in both directions against the source block and its
   neighbours, merging hits that meet into one maximal exact match.

Few windows match an anchor, so they are prefiltered before the shuffle. A window's *mark* is its
minimizer: the smallest hash of its n-grams. Identical windows have identical marks, so a window
can only match if an earlier block has its mark. Adjacent windows usually share a mark, so a single
lookup row covers them all.

Boilerplate can put the same anchor in a large fraction of documents, and extending a hit against
all of them would take quadratic time. For these *contested* anchors, a hit is only extended against
the earliest matching block for each distinct continuation. Those blocks are looked up by hash.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmill.llm import tasks
from blockmill.llm.anchors import Anchors
from blockmill.llm.tasks import DOCUMENT_KEY
from blockmill.llm.words import WORD_PATTERN
from blockmill.operators.frames import lookup_join, summarise, union_all

_HASHES_SCHEMA = "blocks array<struct<anchor: long, mark: long>>, marks array<long>"
_BLOCK_TYPE = "struct<doc_id: long, version: int, number: int>"
_PASSAGES_TYPE = "array<struct<start: int, fingerprint: long>>"
_LOCATIONS_SCHEMA = f"seeds array<struct<start: int, block: {_BLOCK_TYPE}>>, asked {_PASSAGES_TYPE}, offered {_PASSAGES_TYPE}"
_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long, "
    "repeats array<struct<start: int, n_words: int, source_id: long, source_start: int>>"
)


def deduplicate_passages(
    docs: DataFrame,
    min_words: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    probe_passes: int = 2,
) -> DataFrame:
    """Remove duplicate passages from each text and add `n_words`, `n_removed` and `repeats`.

    A word is removed, along with its trailing whitespace, if it is part of `min_words` consecutive
    words that also appear in a document with a smaller ID. Matching is exact and uses the original
    input. Each entry in `repeats` has the passage's `start`, `n_words`, source document and source
    position. Entries may overlap, but none is contained in another.

    Mark and anchor lookups run in `probe_passes` passes, one per hash partition. More passes
    produce the same result with less disk and memory.

    Null texts stay null and have no words. Rows with a null ID are excluded from matching and pass
    through unchanged. Rows with the same ID are never deduplicated against each other, whether or
    not they are identical.
    """
    if min(min_words, probe_passes) < 1:
        raise ValueError(
            "A passage needs at least one word, and the probes at least one pass"
        )
    anchors = Anchors(min_words)
    keyed = tasks.with_document_key(docs, doc_id, text)
    texts = keyed.filter("doc_id IS NOT NULL").drop("row")
    find_matches = partial(_find_candidate_matches, texts, anchors, probe_passes)
    excerpts = tasks.store_and_clean_up(docs.sparkSession, find_matches)
    deduplicated = tasks.with_computed_columns(
        tasks.join_document_results(keyed, excerpts, "left"),
        anchors.extend,
        [F.col("text"), F.col("excerpts")],
        _RESULT_SCHEMA,
    )
    new_columns = {name: F.col(name) for name in ("n_words", "n_removed", "repeats")}
    return tasks.restored(deduplicated, {text: F.col("text"), **new_columns})


def _find_candidate_matches(
    texts: DataFrame, anchors: Anchors, passes: int
) -> DataFrame:
    def run_in_passes(key: str, step: Callable[[str], DataFrame]) -> DataFrame:
        return union_all(
            tasks.store(step(f"pmod({key}, {passes}) = {i}")) for i in range(passes)
        )

    blocks, marks = _hash_blocks(texts, anchors)
    matched_marks = run_in_passes("mark", partial(_find_matching_marks, marks, blocks))
    texts, blocks = _candidates(texts, blocks, matched_marks)
    hits = run_in_passes("anchor", partial(_find_anchor_hits, texts, blocks, anchors))
    return _extract_excerpts(
        texts, tasks.store(_find_seeds(texts, blocks, hits, anchors)), anchors
    )


def _hash_blocks(texts: DataFrame, anchors: Anchors) -> tuple[DataFrame, DataFrame]:
    """Return all blocks with their `anchor` and `mark`, and each document's window marks."""
    hashed = tasks.with_computed_columns(
        texts, anchors.blocks, [F.col("text")], _HASHES_SCHEMA
    )
    stored = tasks.store(hashed.drop("text"))
    blocks = stored.selectExpr(*DOCUMENT_KEY, "posexplode(blocks) AS (number, block)")
    marks = stored.selectExpr("doc_id", "explode(marks) AS mark")
    return blocks.select(*DOCUMENT_KEY, "number", "block.*"), marks


def _find_matching_marks(marks: DataFrame, blocks: DataFrame, share: str) -> DataFrame:
    """Return each document's marks that also occur in a block of an earlier document.

    `share` is a SQL predicate selecting the hash partition to process.
    """
    index = summarise(blocks.filter(share), ["mark"], source_id="min(doc_id)")
    matches = lookup_join(
        marks.filter(share), index.hint("shuffle_hash"), ["mark"], "inner"
    )
    return matches.filter("source_id < doc_id").select("doc_id", "mark")


def _candidates(
    texts: DataFrame, blocks: DataFrame, matched_marks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter to the texts and blocks that could be on either side of a match.

    Texts gain their matched `marks` and are bucketed by ID so later joins don't reshuffle them.
    """
    distinct_marks = matched_marks.select("mark").distinct().hint("shuffle_hash")
    blocks = tasks.store(
        lookup_join(blocks, distinct_marks, ["mark"], "left_semi").drop("mark")
    )
    candidate_docs = union_all([matched_marks, blocks.select("doc_id")])
    marks_by_doc = summarise(candidate_docs, ["doc_id"], marks="collect_set(mark)")
    texts = texts.join(marks_by_doc.hint("shuffle_hash"), "doc_id")
    return tasks.store_bucketed(texts, "doc_id"), blocks


def _find_anchor_hits(
    texts: DataFrame, blocks: DataFrame, anchors: Anchors, share: str
) -> DataFrame:
    """Return anchors that also occur in an earlier document, each with its earliest block.

    `share` is a SQL predicate selecting the hash partition to process.
    """
    index = summarise(
        blocks.filter(share),
        ["anchor"],
        source_id="min(doc_id)",
        source_version="min_by(version, doc_id)",
        number="min_by(number, doc_id)",
        # Up to and including this document ID, the earliest block is the only possible source.
        alone_until=f"CASE count(*) WHEN 1 THEN {2**63 - 1} WHEN 2 THEN max(doc_id) END",
    )
    probe_texts = texts.filter("size(marks) > 0")
    inputs = [F.col("text"), F.col("marks")]
    hashed = tasks.with_computed_columns(
        probe_texts, anchors.probes, inputs, "probes array<long>"
    )
    probes = hashed.selectExpr("doc_id", "explode(probes) AS anchor").filter(share)
    matches = lookup_join(probes, index.hint("shuffle_hash"), ["anchor"], "inner")
    return matches.filter("source_id < doc_id").selectExpr(
        "doc_id",
        "anchor",
        "coalesce(alone_until < doc_id, true) AS contested",
        "struct(source_id AS doc_id, source_version AS version, number) AS block",
    )


def _find_seeds(
    texts: DataFrame, blocks: DataFrame, hits: DataFrame, anchors: Anchors
) -> DataFrame:
    """Return the seeds to extend: each hit's `start` position and its source `block`."""
    contested_anchors = (
        hits.filter("contested").select("anchor").distinct().hint("shuffle_hash")
    )
    contested_blocks = lookup_join(
        blocks, contested_anchors, ["anchor"], "left_semi"
    ).selectExpr("doc_id", "struct(version, number) AS rival")
    candidates_by_doc = summarise(
        union_all(
            [
                hits.selectExpr("doc_id", "struct(anchor, contested, block) AS hit"),
                contested_blocks,
            ]
        ),
        ["doc_id"],
        hits="collect_list(hit)",
        rivals="collect_set(rival)",
    )
    candidate_docs = texts.drop("marks").join(
        tasks.store(candidates_by_doc).hint("shuffle_hash"), "doc_id"
    )
    contested_block_numbers = F.expr(
        "filter(rivals, rival -> rival.version = version).number"
    )
    inputs = [F.col("text"), F.col("hits"), contested_block_numbers]
    locations = tasks.with_computed_columns(
        candidate_docs, anchors.locate, inputs, _LOCATIONS_SCHEMA
    )
    locations = tasks.store(locations.drop("text", "hits", "rivals"))

    earliest_sources = summarise(
        locations.selectExpr(*DOCUMENT_KEY, "inline(offered)"),
        ["fingerprint"],
        source_id="min(doc_id)",
        source_version="min_by(version, doc_id)",
        source_start="min_by(start, doc_id)",
    )
    probes = locations.selectExpr(*DOCUMENT_KEY, "inline(asked)")
    block_size = anchors.block_words
    block_number_sql = (
        f"CAST((source_start + {block_size - 1}) DIV {block_size} AS INT)"
    )
    contested_seeds = (
        lookup_join(
            probes, earliest_sources.hint("shuffle_hash"), ["fingerprint"], "inner"
        )
        .filter("source_id < doc_id")
        .selectExpr(
            *DOCUMENT_KEY,
            f"start + {block_number_sql} * {block_size} - source_start AS start",
            f"struct(source_id AS doc_id, source_version AS version, {block_number_sql} AS number) AS block",
        )
    )
    return locations.selectExpr(*DOCUMENT_KEY, "inline(seeds)").unionByName(
        contested_seeds.distinct()
    )


def _extract_excerpts(
    texts: DataFrame, seeds: DataFrame, anchors: Anchors
) -> DataFrame:
    """Collect the words of each document's matched source blocks and their neighbours.

    A document has at most two seeds per word, regardless of how many documents share the passage.
    """
    with_neighbours = seeds.selectExpr(
        "*", "explode(array(-1, 0, 1)) AS step"
    ).selectExpr(
        *DOCUMENT_KEY,
        "struct(block.doc_id, block.version, block.number + step AS number) AS block",
        "IF(step = 0, start, NULL) AS start",
    )
    required_blocks = tasks.store(
        summarise(
            with_neighbours.filter("block.number >= 0"),
            [*DOCUMENT_KEY, "block"],
            starts="collect_set(start)",
        )
    )
    blocks_by_source = summarise(
        required_blocks.select("block.*"),
        ["doc_id"],
        blocks="collect_set(struct(version, number))",
    )
    sources = (
        texts.join(blocks_by_source.hint("shuffle_hash"), "doc_id")
        .withColumn(
            "numbers", F.expr("filter(blocks, block -> block.version = version).number")
        )
        .dropDuplicates(list(DOCUMENT_KEY))
    )
    all_words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    block_size = anchors.block_words
    block_texts = (
        sources.select(*DOCUMENT_KEY, "numbers", all_words.alias("words"))
        .selectExpr(*DOCUMENT_KEY, "words", "explode(numbers) AS number")
        .selectExpr(
            "struct(doc_id, version, number) AS block",
            f"array_join(slice(words, number * {block_size} + 1, {block_size}), ' ') AS words",
        )
    )
    return summarise(
        lookup_join(required_blocks, block_texts, ["block"], "inner"),
        DOCUMENT_KEY,
        excerpts="sort_array(collect_list(struct(block.*, starts, words)))",
    )
