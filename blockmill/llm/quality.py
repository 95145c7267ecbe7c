"""Text quality filters based on repetition counts and compression ratio bands.

The compression ratio of prose depends mostly on its length. A much lower ratio indicates repetitive
text, and a much higher one indicates noise, such as encoded binaries. Ratios of fixed-size chunks
catch documents whose bad sections are masked by good ones or cancel each other out.

Noise has the same ratio in any corpus, but the repetition threshold depends on language and genre.
The default bands are therefore wide, and `calibrate` raises their lower bounds to suit a corpus.
"""

import math
from bisect import bisect_right
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmill.llm import arrays, tasks
from blockmill.llm.words import WordBatch, build_byte_mask, number
from blockmill.operators.frames import summarise

# Start sizes of the calibrated bands, in bytes: four buckets per doubling of the length.
_LENGTH_BUCKETS = (0, *(math.ceil(2 ** (step / 4)) for step in range(24, 125)))
# Near duplicates can make a length bucket's IQR unrealistically small for prose.
_MIN_RELATIVE_IQR = 0.02
_SYMBOLS = build_byte_mask(b"#*$%&|<>")
_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, reason string, compression_ratio double, n_chunks long, "
    "n_repetitive_chunks long, n_incompressible_chunks long"
)


class CompressionBand(NamedTuple):
    """Allowed range of compressed size / original size for texts of at least `from_bytes`."""

    from_bytes: int
    lowest: float
    highest: float


# Bounds for zstandard level 3. They allow for scripts with two or three bytes per character, and
# stay below the 0.75 ratio of random Base64. Frame overhead dominates in the shortest texts.
PROSE_BANDS = (
    CompressionBand(0, 0.0, float("inf")),
    CompressionBand(64, 0.42, 1.20),
    CompressionBand(128, 0.40, 1.00),
    CompressionBand(256, 0.36, 0.88),
    CompressionBand(512, 0.32, 0.76),
    CompressionBand(1024, 0.28, 0.73),
    CompressionBand(4096, 0.23, 0.66),
    CompressionBand(16384, 0.18, 0.60),
    CompressionBand(65536, 0.14, 0.56),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`. Bands must be in ascending order, starting at 0 bytes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    chunk_bytes: int = 2048
    max_bad_chunk_percent: int = 30
    level: int = 3

    def __post_init__(self) -> None:
        starts = [band.from_bytes for band in self.bands]
        if starts[:1] != [0] or starts != sorted(set(starts)) or self.chunk_bytes < 1:
            raise ValueError(
                "Bands must ascend from 0 bytes, and chunks must not be empty"
            )

    def band(self, size: int) -> CompressionBand:
        return self.bands[
            bisect_right(self.bands, size, key=lambda band: band.from_bytes) - 1
        ]


class _CompressionStats(NamedTuple):
    compression_ratio: float | None
    n_chunks: int
    n_repetitive_chunks: int
    n_incompressible_chunks: int
    fault: str | None


def calibrate(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    iqr_multiplier: float = 3.0,
) -> QualityRules:
    """Return `rules` with each lower bound raised to `iqr_multiplier` IQRs below the median.

    Quartiles are computed over all distinct texts in a length bucket, to a precision of 0.001.
    Buckets with fewer texts get a wider margin. Null and empty texts are ignored. Languages with
    different scripts compress differently, so calibrate and evaluate them separately.
    """
    texts = docs.select(tasks.quoted_col(text).alias("text")).filter("text != ''")
    compute_ratios = partial(_compute_bucket_and_ratio, rules.level)
    ratios = tasks.with_computed_columns(
        texts, compute_ratios, [F.col("text")], "from_bytes long, ratio double"
    )
    bucket_stats = summarise(
        ratios.select(F.xxhash64("text"), "from_bytes", "ratio").distinct(),
        ["from_bytes"],
        texts="count(*)",
        quartiles="percentile(ratio, array(0.25, 0.5, 0.75))",
    )
    lower_bounds = {}
    for from_bytes, count, (q1, median, q3) in bucket_stats.collect():
        iqr = max(q3 - q1, _MIN_RELATIVE_IQR * median)
        lower_bounds[from_bytes] = median - iqr * iqr_multiplier * (
            1 + 2 / math.sqrt(count)
        )
    bands = []
    for start in sorted({*_LENGTH_BUCKETS, *(band.from_bytes for band in rules.bands)}):
        _, lowest, highest = rules.band(start)
        bands.append(
            CompressionBand(
                start,
                max(lowest, lower_bounds.get(_get_length_bucket(start), 0.0)),
                highest,
            )
        )
    return replace(rules, bands=tuple(bands))


def _get_length_bucket(size: int) -> int:
    return _LENGTH_BUCKETS[bisect_right(_LENGTH_BUCKETS, size) - 1]


def _compute_bucket_and_ratio(level: int, texts: pa.Array) -> tasks.Columns:
    compressor = zstandard.ZstdCompressor(level=level)
    raw_texts = texts.cast(pa.binary()).to_pylist()
    return {
        "from_bytes": [_get_length_bucket(len(text)) for text in raw_texts],
        "ratio": [
            round(len(compressor.compress(text)) / len(text), 3) for text in raw_texts
        ],
    }


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics for each full text, a `kept` flag and the first failed rule as `reason`.

    The base rules require a minimum word count (`too_short`) and limit the share of words in
    repeated trigrams (`repeated_words`); `base_failed` is true if either fails. The text's
    `compression_ratio` must then be within the band for its length (`repetitive`, `incompressible`),
    as must the ratios of most chunks (`repetitive_chunks`, `incompressible_chunks`).

    Null or empty text has zero counts and a null ratio, and fails as too short. Rows are evaluated
    independently, so there is no shuffle, and duplicate rows or nulls elsewhere have no effect.
    """
    return tasks.with_computed_columns(
        docs, partial(_evaluate_quality_batch, rules), [tasks.quoted_col(text)], _SCHEMA
    )


def _evaluate_quality_batch(rules: QualityRules, texts: pa.Array) -> tasks.Columns:
    words = WordBatch.of(texts)
    offsets = words.text_offsets
    raw_texts = [
        words.data[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
    ]
    compressor = zstandard.ZstdCompressor(level=rules.level)
    stats = [_compute_compression_stats(text, rules, compressor) for text in raw_texts]
    compression_columns = dict(zip(_CompressionStats._fields, map(list, zip(*stats))))

    n_repeat_words = _count_repeated_trigram_words(words)
    too_short = words.counts < rules.min_words
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * words.counts
    reasons = np.array(compression_columns.pop("fault"), object)
    reasons[too_repetitive] = "repeated_words"
    reasons[too_short] = "too_short"
    is_char_start = (words.data & 0xC0) != 0x80
    return {
        "n_words": words.counts,
        "word_chars": arrays.sum_segments(words.in_word & is_char_start, offsets),
        "n_symbols": arrays.sum_segments(_SYMBOLS[words.data], offsets),
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
        "n_repeat_words": n_repeat_words,
        "base_failed": too_short | too_repetitive,
        "kept": [reason is None for reason in reasons],
        "reason": reasons,
        **compression_columns,
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_trigram_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text covered by a trigram that occurs more than once in that text."""
    codes, vocabulary = words.numbered()
    starts, offsets = words.windows(3)
    trigram_ids = arrays.offsets_to_segment_ids(offsets)
    for shift in range(3):
        trigram_ids, _ = number(trigram_ids * len(vocabulary) + codes[starts + shift])
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    return arrays.sum_segments(
        arrays.build_coverage_mask(repeat_starts, repeat_starts + 3, len(codes)),
        words.offsets,
    )


def _compute_compression_stats(
    text: bytes, rules: QualityRules, compressor: zstandard.ZstdCompressor
) -> _CompressionStats:
    if not text:
        return _CompressionStats(None, 0, 0, 0, None)
    ratio = len(compressor.compress(text)) / len(text)
    band = rules.band(len(text))

    # Shift the last chunk back to keep it full size, so chunks share one band and cover every byte.
    size = rules.chunk_bytes
    chunk_band = rules.band(rules.chunk_bytes)
    starts = (
        [*range(0, len(text) - size, size), len(text) - size]
        if len(text) >= size
        else []
    )
    chunk_ratios = [
        len(compressor.compress(text[start : start + size])) / size for start in starts
    ]
    n_repetitive = sum(chunk_ratio < chunk_band.lowest for chunk_ratio in chunk_ratios)
    n_incompressible = sum(
        chunk_ratio > chunk_band.highest for chunk_ratio in chunk_ratios
    )

    reason = None
    if not band.lowest <= ratio <= band.highest:
        reason = "repetitive" if ratio < band.lowest else "incompressible"
    elif 100 * (n_repetitive + n_incompressible) > rules.max_bad_chunk_percent * len(
        chunk_ratios
    ):
        reason = (
            "repetitive_chunks"
            if n_repetitive >= n_incompressible
            else "incompressible_chunks"
        )
    return _CompressionStats(
        ratio, len(chunk_ratios), n_repetitive, n_incompressible, reason
    )
