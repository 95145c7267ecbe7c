"""Vectorized kernels for `near_dedup`: sketch texts, estimate similarity and verify matches."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from blockmill.llm import arrays, tasks
from blockmill.llm.hyperminhash import BUCKETS, ShingleSets, Sketches
from blockmill.llm.words import number

# A true match is missed only if its estimate is this many standard errors below the threshold.
_TOLERATED_ERRORS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least `min_percent`.

    LSH bands are as long as possible while a pair exactly at that threshold has a false negative
    probability (sharing no band) of at most `miss_chance`.
    """

    shingle_words: int = 5
    min_percent: int = 75
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 1 to 100 percent"
            )

    @property
    def rows_per_band(self) -> int:
        def false_negative_rate(rows: int) -> float:
            return (1 - (self.min_percent / 100) ** rows) ** (BUCKETS // rows)

        return max(
            (
                rows
                for rows in range(1, 33)
                if false_negative_rate(rows) <= self.miss_chance
            ),
            default=1,
        )

    def sketch(self, texts: pa.Array) -> tasks.Columns:
        """Compute each text's `n_shingles`, 128-bit set `digest`, `registers` and `bands`."""
        sets = ShingleSets.of(texts, self.shingle_words)
        sketches = Sketches.of(sets)
        bands = sketches.bands(self.rows_per_band)
        return {
            "n_shingles": sets.sizes,
            "digest": [xxhash.xxh3_128_digest(sets[i]) for i in range(len(texts))],
            "registers": sketches.to_bytes(),
            "bands": arrays.to_list_array(
                bands.ravel(), np.arange(len(texts) + 1) * bands.shape[1]
            ),
        }

    def may_link(self, left: Sketches, right: Sketches) -> np.ndarray:
        estimate, num_buckets = left.similarity(right)
        threshold = self.min_percent / 100
        std_error = np.sqrt(
            max(threshold * (1 - threshold), 0.01) / np.maximum(num_buckets, 1)
        )
        return estimate >= threshold - _TOLERATED_ERRORS * std_error

    def links(
        self, overlaps: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= self.min_percent * (sizes + other_sizes - overlaps)

    def judge_pairs(
        self, texts: pa.Array, left: pa.Array, right: pa.Array
    ) -> tasks.Columns:
        """Compute `linked` for each pair. Only pairs passing the sketch prefilter are shingled."""
        left_sketches, right_sketches = (
            Sketches.from_columns(side.field("registers"), side.field("n_shingles"))
            for side in (left, right)
        )
        is_match = self.may_link(left_sketches, right_sketches)
        candidates = np.flatnonzero(is_match)
        if len(candidates):
            pair_texts = pa.concat_arrays(
                [texts.take(candidates), right.field("text").take(candidates)]
            )
            text_ids, distinct_texts = number(pair_texts)
            sets = ShingleSets.of(distinct_texts, self.shingle_words)
            overlaps = [
                len(np.intersect1d(sets[left_id], sets[right_id], assume_unique=True))
                for left_id, right_id in text_ids.reshape(2, -1).T
            ]
            is_match[candidates] = self.links(
                np.array(overlaps),
                left_sketches.sizes[candidates],
                right_sketches.sizes[candidates],
            )
        return {"linked": is_match}

    def screen_tile(self, tile: pa.RecordBatch) -> tasks.Columns:
        """Filter a tile to the rows whose sketches may match a row in another group."""
        is_candidate = np.zeros(tile.num_rows, bool)
        for row, candidates in self._candidates(tile, tile["group"].to_numpy()):
            is_candidate[row] = is_candidate[candidates] = True
        filtered = tile.filter(is_candidate)
        return dict(zip(filtered.column_names, filtered.columns))

    def link_tile(self, tile: pa.RecordBatch) -> tasks.Columns:
        """Return the edges of a spanning forest of the verified matches between a tile's groups."""
        sets = ShingleSets.of(tile["text"], self.shingle_words)
        shingle_ids, shingles = number(sets.hashes)
        groups = tile["group"].to_numpy().copy()
        sizes = sets.sizes
        in_row = np.zeros(len(shingles), bool)
        edges = {"source": [], "target": []}
        for row, candidates in self._candidates(tile, groups):
            row_shingles = shingle_ids[sets.offsets[row] : sets.offsets[row + 1]]
            in_row[row_shingles] = True
            is_shared = in_row[
                shingle_ids[
                    arrays.concat_ranges(sets.offsets[candidates], sizes[candidates])
                ]
            ]
            in_row[row_shingles] = False
            overlaps = arrays.sum_segments(
                is_shared, arrays.lengths_to_offsets(sizes[candidates])
            )
            matched_groups = np.unique(
                groups[candidates[self.links(overlaps, sizes[row], sizes[candidates])]]
            )
            edges["source"] += [int(groups[row])] * len(matched_groups)
            edges["target"] += matched_groups.tolist()
            groups[np.isin(groups, matched_groups)] = groups[row]
        return edges

    def _candidates(
        self, tile: pa.RecordBatch, groups: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield rows of the tile's first block with their candidate matches in the second block.

        A pair can share many bands, but is only considered in the first of them. The caller may
        mutate `groups` between yields, so pairs connected in the meantime are skipped.
        """
        sketches = Sketches.from_columns(tile["registers"], tile["n_shingles"])
        bands = tile["bands"].flatten().to_numpy().reshape(tile.num_rows, -1)
        earlier_bands = bands[
            :, : np.argmax(bands == tile["bucket"][0].as_py(), axis=1).max()
        ]
        blocks = tile["block"].to_numpy()
        first_block = tile["first_block"][0].as_py()
        second_block = tile["second_block"][0].as_py()
        second_rows = np.flatnonzero(blocks == second_block)
        for num_seen, row in enumerate(
            np.flatnonzero(blocks == first_block).tolist(), 1
        ):
            candidates = (
                second_rows[num_seen:] if first_block == second_block else second_rows
            )
            candidates = candidates[groups[candidates] != groups[row]]
            candidates = candidates[
                ~(earlier_bands[candidates] == earlier_bands[row]).any(axis=1)
            ]
            if len(candidates):
                candidates = candidates[
                    self.may_link(sketches[[row]], sketches[candidates])
                ]
            if len(candidates):
                yield row, candidates
