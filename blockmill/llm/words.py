"""Vectorised word tokenisation for batches of text, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockmill.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry lookup table that is True for the given byte values."""
    mask = np.zeros(256, bool)
    mask[list(byte_values)] = True
    return mask


WHITESPACE_MASK = build_byte_mask(b" \t\n\v\f\r")


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data and offset buffers for `texts`, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from data and offset buffers; inverse of `to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def join(parts: pa.Array, offsets: np.ndarray, separator: str | bytes) -> pa.Array:
    """Join the strings in each segment defined by `offsets`, using `separator`."""
    return pc.binary_join(
        arrays.to_list_array(parts, offsets), pa.scalar(separator, parts.type)
    )


def number(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values`, returning dense integer codes and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


@dataclass(frozen=True)
class WordBatch:
    """A tokenised batch of texts. Words are in order; text i spans `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    text_offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separator_mask: np.ndarray = WHITESPACE_MASK
    ) -> WordBatch:
        data, text_offsets = to_utf8_buffers(texts)
        in_word = ~separator_mask[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            text_offsets,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their codes and the batch vocabulary."""
        return number(
            from_utf8_buffers(
                self.data[self.in_word],
                arrays.lengths_to_offsets(self.ends - self.starts),
            )
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        codes, vocabulary = self.numbered()
        return arrays.hash_segments(*to_utf8_buffers(vocabulary))[codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return start indices and per-text offsets for each text's `width`-word sliding windows."""
        counts = np.maximum(self.counts - width + 1, 0)
        return arrays.concat_ranges(
            self.offsets[:-1], counts
        ), arrays.lengths_to_offsets(counts)


@dataclass(frozen=True)
class WordCodePoints:
    """Lowercased words as code points. Word i is between the spaces at marks[i] and marks[i + 1]."""

    points: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> WordCodePoints:
        line = join(words, np.array([0, len(words)]), " ")[0].as_py().lower()
        code_points = np.frombuffer(
            (f" {line} " if line else " ").encode("utf-32-le"), np.uint32
        )
        return cls(code_points, np.flatnonzero(code_points == ord(" ")))

    def hashes(self) -> np.ndarray:
        return arrays.hash_segments(self.points, self.marks)

    def has_letter(self) -> np.ndarray:
        return (
            arrays.sum_segments(np.char.isalpha(self.points.view("U1")), self.marks) > 0
        )

    def prefixes(self, max_length: int) -> np.ndarray:
        """Hash each word's prefixes of length 1 to `max_length`; 0 where the word is too short."""
        return self._affixes(self.marks[:-1], 1, max_length)

    def suffixes(self, max_length: int) -> np.ndarray:
        """Hash each word's suffixes of length 1 to `max_length`; 0 where the word is too short."""
        return self._affixes(self.marks[1:], -1, max_length)

    def _affixes(
        self, boundaries: np.ndarray, direction: int, max_length: int
    ) -> np.ndarray:
        lengths = np.diff(self.marks) - 1
        affixes = np.zeros((len(boundaries), max_length), np.uint64)
        state = np.full(len(boundaries), direction + 2, np.uint64)
        for size in range(1, max_length + 1):
            state = arrays.combine_hashes(
                state, self.points.take(boundaries + direction * size, mode="clip")
            )
            affixes[:, size - 1] = state * (lengths >= size)
        return affixes
