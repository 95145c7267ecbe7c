"""Vectorised seed-and-extend kernels for `substring_dedup`: hash blocks, locate and extend hits."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockmill.llm import arrays, tasks
from blockmill.llm.words import WordBatch, from_utf8_buffers


def _build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    return arrays.to_list_array(pa.record_batch(fields).to_struct_array(), offsets)


def _offsets_from_text_indices(text_indices: np.ndarray, num_texts: int) -> np.ndarray:
    return arrays.lengths_to_offsets(np.bincount(text_indices, minlength=num_texts))


def _salt_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so they only match within the same text of the batch."""
    return arrays.combine_hashes(text_indices.view(np.uint64), hashes.view(np.uint64))


def _deduplicate_hash_lists(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    distinct_hashes = [
        arrays.distinct(segment) for segment in np.split(hashes, offsets[1:-1])
    ]
    lengths = np.array([len(segment) for segment in distinct_hashes])
    return arrays.to_list_array(
        np.concatenate(distinct_hashes), arrays.lengths_to_offsets(lengths)
    )


@dataclass(frozen=True)
class Anchors:
    """Anchor blocks of half `min_words`, so every passage of `min_words` contains a full block."""

    min_words: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def _rolling(self, word_hashes: np.ndarray) -> np.ndarray:
        return arrays.hash_windows(word_hashes, self.block_words).view(np.int64)

    def _marks(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return each block-sized window's minimizer: the minimum hash of its half-block n-grams."""
        ngram_size = (self.block_words + 1) // 2
        ngram_hashes = arrays.hash_windows(word_hashes, ngram_size).view(np.int64)
        return arrays.rolling_min(ngram_hashes, self.block_words - ngram_size + 1)

    def blocks(self, texts: pa.Array) -> tasks.Columns:
        """Compute the hash (`anchor`) and minimizer (`mark`) of each text's complete `blocks`.

        Blocks are in text order. `marks` lists the distinct minimizers of all the text's windows.
        """
        words = WordBatch.of(texts)
        word_hashes = words.hashes()
        block_counts = words.counts // self.block_words
        starts = (
            np.repeat(words.offsets[:-1], block_counts)
            + arrays.concat_ranges(0, block_counts) * self.block_words
        )
        hashes = self._rolling(word_hashes)[starts]
        minimizers = self._marks(word_hashes)
        window_starts, offsets = words.windows(self.block_words)
        return {
            "blocks": _build_struct_lists(
                arrays.lengths_to_offsets(block_counts),
                anchor=hashes,
                mark=minimizers[starts],
            ),
            "marks": _deduplicate_hash_lists(minimizers[window_starts], offsets),
        }

    def probes(self, texts: pa.Array, minimizers: pa.Array) -> tasks.Columns:
        """Return `probes`: the distinct hashes of each text's windows that match its `minimizers`."""
        words = WordBatch.of(texts)
        word_hashes = words.hashes()
        starts, offsets = words.windows(self.block_words)
        text_indices = arrays.offsets_to_segment_ids(offsets)
        minimizer_values, minimizer_offsets = arrays.runs(minimizers)
        lookup_keys = pa.array(
            _salt_hashes_by_text(
                minimizer_values.to_numpy(),
                arrays.offsets_to_segment_ids(minimizer_offsets),
            )
        )
        is_match = pc.is_in(
            _salt_hashes_by_text(self._marks(word_hashes)[starts], text_indices),
            lookup_keys,
        )
        match_mask = is_match.to_numpy(zero_copy_only=False)
        hashes = self._rolling(word_hashes)[starts[match_mask]]
        return {
            "probes": _deduplicate_hash_lists(
                hashes, _offsets_from_text_indices(text_indices[match_mask], len(texts))
            )
        }

    def locate(
        self, texts: pa.Array, hits: pa.Array, candidate_blocks: pa.Array
    ) -> tasks.Columns:
        """Locate each text's `hits` and fingerprint passages to resolve ambiguous anchors.

        `seeds` holds the positions of unambiguous hits. `asked` holds the query passages around
        ambiguous (`contested`) hits, and `offered` holds the candidate passages whose first
        complete block is in the text's own `candidate_blocks`.
        """
        words = WordBatch.of(texts)
        word_hashes = words.hashes()
        text_indices = arrays.offsets_to_segment_ids(words.offsets)
        hit_rows, hit_offsets = arrays.runs(hits)
        hit_keys = _salt_hashes_by_text(
            hit_rows.field("anchor").to_numpy(),
            arrays.offsets_to_segment_ids(hit_offsets),
        )
        starts, _ = words.windows(self.block_words)
        window_keys = _salt_hashes_by_text(
            self._rolling(word_hashes)[starts], text_indices[starts]
        )
        matches = pc.index_in(window_keys, pa.array(hit_keys)).fill_null(-1).to_numpy()
        starts = starts[matches >= 0]
        matches = hit_rows.take(matches[matches >= 0])
        is_ambiguous = matches.field("contested").to_numpy(zero_copy_only=False)

        def group_by_text(
            positions: np.ndarray, **fields: np.ndarray | pa.Array
        ) -> pa.ListArray:
            relative_starts = positions - words.offsets[text_indices[positions]]
            return _build_struct_lists(
                np.searchsorted(positions, words.offsets),
                start=relative_starts,
                **fields
            )

        passage_starts, _ = words.windows(self.min_words)
        fingerprints = arrays.hash_windows(word_hashes, self.min_words).view(np.int64)

        def find_passage_starts(positions: np.ndarray, lookback: int) -> np.ndarray:
            min_starts = np.maximum(
                positions - lookback, words.offsets[text_indices[positions]]
            )
            return passage_starts[
                arrays.build_coverage_mask(
                    min_starts, positions + 1, len(text_indices)
                )[passage_starts]
            ]

        block_numbers, candidate_offsets = arrays.runs(candidate_blocks)
        block_starts = (
            words.offsets[arrays.offsets_to_segment_ids(candidate_offsets)]
            + block_numbers.to_numpy() * self.block_words
        )
        candidate_starts = find_passage_starts(block_starts, self.block_words - 1)
        _, first_indices = np.unique(
            _salt_hashes_by_text(
                fingerprints[candidate_starts], text_indices[candidate_starts]
            ),
            return_index=True,
        )
        candidate_starts = candidate_starts[np.sort(first_indices)]
        query_starts = find_passage_starts(
            starts[is_ambiguous], self.min_words - self.block_words
        )
        return {
            "seeds": group_by_text(
                starts[~is_ambiguous],
                block=matches.field("block").filter(~is_ambiguous),
            ),
            "asked": group_by_text(
                query_starts, fingerprint=fingerprints[query_starts]
            ),
            "offered": group_by_text(
                candidate_starts, fingerprint=fingerprints[candidate_starts]
            ),
        }

    def extend(self, texts: pa.Array, excerpts: pa.Array) -> tasks.Columns:
        """Extend each hit word by word and remove duplicate spans of at least `min_words`.

        `excerpts` holds, in order, the words of every matched block and its two neighbours, with
        the `starts` at which the text matches it.
        """
        blocks, block_offsets = arrays.runs(excerpts)
        all_words = WordBatch.of(pa.concat_arrays([texts, blocks.field("words")]))
        word_ids, _ = all_words.numbered()
        starts, start_offsets = arrays.runs(blocks.field("starts"))
        block_indices = arrays.offsets_to_segment_ids(start_offsets)
        text_indices = arrays.offsets_to_segment_ids(block_offsets)[block_indices]
        hit_starts = starts.to_numpy()
        source_starts = blocks.field("number").to_numpy()[block_indices] * np.int64(
            self.block_words
        )

        text_pos = all_words.offsets[text_indices] + hit_starts
        source_pos = all_words.offsets[len(texts) + block_indices]
        max_backward = np.minimum(
            np.minimum(hit_starts, source_starts), self.block_words
        )
        max_forward = np.minimum(
            all_words.offsets[text_indices + 1] - text_pos,
            all_words.offsets[len(texts) + block_indices + 2] - source_pos,
        )
        match_starts = text_pos - _count_matching_words(
            word_ids, text_pos - 1, source_pos - 1, max_backward, -1
        )
        match_ends = text_pos + _count_matching_words(
            word_ids, text_pos, source_pos, max_forward, 1
        )

        source_ids = blocks.field("doc_id").to_numpy()[block_indices]
        diagonals = [
            source_starts - hit_starts,
            blocks.field("version").to_numpy()[block_indices],
            source_ids,
            text_indices,
        ]
        first_hits, match_ends = _merge_adjacent_matches(
            np.stack(diagonals), match_starts, match_ends
        )
        maximal_indices = _find_maximal_ranges(match_starts[first_hits], match_ends)
        duplicate_indices = maximal_indices[
            (match_ends - match_starts[first_hits])[maximal_indices] >= self.min_words
        ]
        hit_indices = first_hits[duplicate_indices]
        match_ends = match_ends[duplicate_indices]

        offsets = all_words.offsets[: len(texts) + 1]
        is_removed = arrays.build_coverage_mask(
            match_starts[hit_indices], match_ends, offsets[-1]
        )
        return {
            "text": _remove_words(texts, all_words, np.flatnonzero(is_removed)),
            "n_words": np.diff(offsets),
            "n_removed": arrays.sum_segments(is_removed, offsets),
            "repeats": _build_struct_lists(
                _offsets_from_text_indices(text_indices[hit_indices], len(texts)),
                start=match_starts[hit_indices] - offsets[text_indices[hit_indices]],
                n_words=match_ends - match_starts[hit_indices],
                source_id=source_ids[hit_indices],
                source_start=(source_starts + match_starts - text_pos)[hit_indices],
            ),
        }


def _count_matching_words(
    word_ids: np.ndarray,
    text_pos: np.ndarray,
    source_pos: np.ndarray,
    max_lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive matching words from each position pair in `direction`, up to `max_lengths`."""
    lengths = np.zeros(len(text_pos), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    while len(active):
        shifts = direction * lengths[active]
        active = active[
            word_ids[text_pos[active] + shifts] == word_ids[source_pos[active] + shifts]
        ]
        lengths[active] += 1
        active = active[lengths[active] < max_lengths[active]]
    return lengths


def _merge_adjacent_matches(
    diagonals: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping matches on the same alignment diagonal.

    Returns the index of the first match and the end position of each merged group.
    """
    order = np.lexsort([ends, starts, *diagonals])
    diagonals = diagonals[:, order]
    starts = starts[order]
    ends = ends[order]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (diagonals[:, 1:] != diagonals[:, :-1]).any(axis=0) | (
        starts[1:] > ends[:-1]
    )
    return order[is_group_start], np.maximum.reduceat(
        ends, np.flatnonzero(is_group_start)
    )


def _find_maximal_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the indices of ranges not contained in another range, ordered by start.

    If several ranges are identical, only the first is kept.
    """
    order = np.lexsort([-ends, starts])
    return order[np.diff(np.maximum.accumulate(ends[order]), prepend=0) > 0]


def _remove_words(
    texts: pa.Array, words: WordBatch, word_indices: np.ndarray
) -> pa.Array:
    """Remove the words at `word_indices` and their trailing whitespace from the texts."""
    text_offsets = words.text_offsets[: len(texts) + 1]
    text_ends = text_offsets[np.searchsorted(words.offsets, word_indices, "right")]
    starts = words.starts[word_indices]
    ends = np.minimum(
        np.append(words.starts, len(words.data))[word_indices + 1], text_ends
    )
    byte_indices = arrays.concat_ranges(starts, ends - starts)
    data = np.delete(words.data[: text_offsets[-1]], byte_indices)
    cleaned_texts = from_utf8_buffers(
        data, text_offsets - np.searchsorted(byte_indices, text_offsets)
    )
    return pc.if_else(texts.is_valid(), cleaned_texts, None)
