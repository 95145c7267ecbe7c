"""Word shingle sets and their HyperMinHash sketches (Yu and Weber, 2017).

A shingle's hash determines its bucket, and each bucket stores its minimum hash in a 16-bit
register: the leading zero count, as in HyperLogLog, and the ten mantissa bits after the leading 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockmill.llm import arrays
from blockmill.llm.words import WordBatch

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits used after the bucket bits, limited to what a double represents exactly.
_VALUE_BITS = 53


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of a batch of texts, each set in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Hash ASCII-lowercased shingles of `shingle_size` words. A shorter text is one shingle."""
        words = WordBatch.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        window_hashes = arrays.hash_windows(word_hashes, shingle_size)
        sets = []
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            if end - start >= shingle_size:
                sets.append(
                    arrays.distinct(window_hashes[start : end - shingle_size + 1])
                )
            else:
                sets.append(
                    arrays.hash_segments(
                        word_hashes[start:end], np.unique([0, end - start])
                    )
                )
        return cls(
            np.concatenate(sets),
            arrays.lengths_to_offsets(np.array([len(hashes) for hashes in sets])),
        )

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Sketches:
    """One row of registers per set (0 marks an empty bucket), and the cardinality of each set."""

    registers: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets) -> Sketches:
        buckets = (sets.hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        register_ids = arrays.offsets_to_segment_ids(sets.offsets) * BUCKETS + buckets
        min_indices = np.flatnonzero(np.diff(register_ids, prepend=-1))
        values = (
            sets.hashes[min_indices]
            << np.uint64(BUCKET_BITS)
            >> np.uint64(64 - _VALUE_BITS)
        )
        fractions, bit_lengths = np.frexp(np.maximum(values, 1).astype(np.float64))
        mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int64)
        registers = np.zeros(len(sets.sizes) * BUCKETS, np.uint16)
        registers[register_ids[min_indices]] = (
            _VALUE_BITS - bit_lengths + 1
        ) << MANTISSA_BITS | mantissas
        return cls(registers.reshape(-1, BUCKETS), sets.sizes)

    @classmethod
    def from_columns(cls, registers: pa.Array, sizes: pa.Array) -> Sketches:
        rows = np.frombuffer(b"".join(registers.to_pylist()), "<u2").reshape(
            -1, BUCKETS
        )
        return cls(rows, sizes.to_numpy())

    def to_bytes(self) -> list[bytes]:
        return [row.tobytes() for row in self.registers.astype("<u2")]

    def __getitem__(self, rows: np.ndarray | list[int]) -> Sketches:
        return Sketches(self.registers[rows], self.sizes[rows])

    def bands(self, rows_per_band: int) -> np.ndarray:
        """Return the hash of each LSH band of registers, seeded with the band index.

        Empty buckets would make all short texts collide, so the sketches are densified first. Each
        empty bucket copies the first non-empty register in its own random probe order, which keeps
        its collision probability equal to the similarity.
        """
        densified = self.registers.copy()
        rows, buckets = np.nonzero((densified == 0) & (self.sizes > 0)[:, None])
        for source_buckets in _DENSIFICATION_ORDER:
            if not len(rows):
                break
            densified[rows, buckets] = copied = self.registers[
                rows, source_buckets[buckets]
            ]
            rows = rows[copied == 0]
            buckets = buckets[copied == 0]
        num_bands = BUCKETS // rows_per_band
        hashes = np.arange(num_bands, dtype=np.uint64)
        for row in range(rows_per_band):
            hashes = arrays.combine_hashes(
                hashes, densified[:, row : num_bands * rows_per_band : rows_per_band]
            )
        return hashes.view(np.int64)

    def similarity(self, other: Sketches) -> tuple[np.ndarray, np.ndarray]:
        """Return the row-wise Jaccard similarity estimate and the number of buckets it is based on.

        Different hashes can compress to the same register value, so the collisions expected between
        unrelated sets of these sizes are subtracted. A single row is broadcast against all others.
        """
        occupied = np.count_nonzero(self.registers | other.registers, axis=1)
        matches = (
            np.count_nonzero(self.registers == other.registers, axis=1)
            - BUCKETS
            + occupied
        )
        same_zeros_prob = (
            self._leading_zero_chances() * other._leading_zero_chances()
        ).sum(axis=1)
        expected_collisions = BUCKETS * same_zeros_prob / 2**MANTISSA_BITS
        return (
            np.maximum(matches - expected_collisions, 0) / np.maximum(occupied, 1),
            occupied,
        )

    def _leading_zero_chances(self) -> np.ndarray:
        """Return the probability of each leading zero count for a bucket's minimum hash."""
        survival_probs = np.exp(np.outer(self.sizes, _LOG_SURVIVAL_PROBS))
        return survival_probs[:, 1:] - survival_probs[:, :-1]


_LOG_SURVIVAL_PROBS = np.log1p(-np.exp2(-np.arange(_VALUE_BITS + 1.0)) / BUCKETS)
_DENSIFICATION_ORDER = (
    arrays.mix64(np.arange(BUCKETS**2, dtype=np.uint64))
    .reshape(BUCKETS, BUCKETS)
    .argsort(axis=0)
    .astype(np.uint8)
)
