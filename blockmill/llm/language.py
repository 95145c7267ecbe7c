"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's affixes, character n-grams and lexicon entries give its emission score for each language,
and learned transition scores model language switches. Forward-backward then computes per-word
marginals, so short and ambiguous words take the language of their neighbours.

Each document has a single label, so the CRF learns transitions from synthetic sequences that
concatenate spans of differently labelled texts.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmill.llm import arrays, tasks
from blockmill.llm.crf import forward_backward
from blockmill.llm.sampling import sample_by_class, collect_texts_by_class
from blockmill.llm.words import (
    WHITESPACE_MASK,
    WordCodePoints,
    WordBatch,
    build_byte_mask,
)

UNDETERMINED = "und"

_SEPARATORS = WHITESPACE_MASK | build_byte_mask(
    string.punctuation.replace("'", "").encode()
)
_MAX_AFFIX_LENGTH = 4
_MAX_NGRAM_LENGTH = 3
_LEXICON_MIN_COUNT = 3
_SEQUENCES_PER_STEP = 96
_SEQUENCE_WORDS = 48
_LEARNING_RATE = 0.08
_TRANSITION_LEARNING_RATE = 0.5
# A batch's arrays have one column per language, so the batch size shrinks with more languages.
_MAX_BATCH_CELLS = 2**23
_SCHEMA = (
    "lang_pred string, score double, "
    "spans array<struct<lang: string, start_byte: int, end_byte: int, n_words: int>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for `train`. `sample_bytes` limits the size of the training sample."""

    sample_bytes: int = 6 * 2**20
    max_languages: int = 256
    lexicon_words: int = 5000
    feature_bits: int = 17
    steps: int = 150
    words_per_stretch: int = 20
    seed: int = 0


@dataclass(frozen=True)
class _Features:
    """Weight matrix row indices for distinct words. Row 0 means no feature and stays zero."""

    of_characters: np.ndarray
    of_words: np.ndarray
    marks: np.ndarray
    has_letter: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's emission score per language. Words without letters score zero."""
        ngram_scores = sum(weights.take(rows, axis=0) for rows in self.of_characters)
        word_scores = sum(weights.take(rows, axis=0) for rows in self.of_words)
        return (
            arrays.sum_segments(ngram_scores, self.marks, np.float32) + word_scores
        ) * self.has_letter[:, None]

    def gradient(self, score_grad: np.ndarray, num_features: int) -> np.ndarray:
        """Backpropagate the gradient of the scores to the weights."""
        char_word_ids = arrays.offsets_to_segment_ids(self.marks)
        word_ids = np.arange(len(self.has_letter))
        feature_ids = np.concatenate([*self.of_characters, *self.of_words])
        feature_word_ids = np.concatenate(
            [char_word_ids] * len(self.of_characters) + [word_ids] * len(self.of_words)
        )
        language_grads = (score_grad * self.has_letter[:, None]).T
        return np.stack(
            [
                np.bincount(feature_ids, grad[feature_word_ids], num_features)
                for grad in language_grads
            ],
            axis=1,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. Its size depends only on `TrainingConfig` and the number of languages."""

    languages: tuple[str, ...]
    lexicons: tuple[np.ndarray, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: pa.Array) -> _Features:
        words = WordCodePoints.of(vocabulary)
        code_points = words.points
        num_reserved = 1 + len(self.languages)

        def to_feature_ids(hashes: np.ndarray) -> np.ndarray:
            scaled = (hashes >> np.uint64(32)) * np.uint64(
                len(self.weights) - num_reserved
            )
            return ((scaled >> np.uint64(32)).astype(np.int32) + num_reserved) * (
                hashes != 0
            )

        # An n-gram may start or end with the space next to its word, but never crosses it.
        ngram_features, hashes, within_word = (
            [],
            np.zeros(len(code_points) - 1, np.uint64),
            True,
        )
        for offset in range(_MAX_NGRAM_LENGTH):
            last_chars = np.roll(code_points, -offset)[:-1]
            hashes = arrays.combine_hashes(hashes, last_chars)
            ngram_features.append(to_feature_ids(hashes) * within_word)
            within_word = within_word & ((last_chars != ord(" ")) | (offset == 0))
        affixes = [words.prefixes(_MAX_AFFIX_LENGTH), words.suffixes(_MAX_AFFIX_LENGTH)]
        word_hashes = words.hashes()
        lexicon_features = [
            (arrays.find_in_sorted(lexicon, word_hashes) >= 0) * n
            for n, lexicon in enumerate(self.lexicons, 1)
        ]
        word_features = np.vstack(
            [to_feature_ids(np.hstack(affixes).T), *lexicon_features], dtype=np.int32
        )
        return _Features(
            np.stack(ngram_features), word_features, words.marks, words.has_letter()
        )

    def label(self, texts: pa.Array) -> tasks.Columns:
        """Compute the output columns of `identify_languages` for a batch of texts."""
        words = WordBatch.of(texts, _SEPARATORS)
        word_ids, vocabulary = words.numbered()
        features = self.features(vocabulary)
        valid_indices = np.flatnonzero(features.has_letter[word_ids])
        offsets = np.searchsorted(valid_indices, words.offsets)
        emissions = features.scores(self.weights)[word_ids[valid_indices]]
        marginals = forward_backward(emissions, offsets, self.transitions).labels

        counts = np.diff(offsets)
        mean_probs = (
            arrays.sum_segments(marginals, offsets, np.float64)
            / np.maximum(counts, 1)[:, None]
        )
        names = pa.array([*self.languages, UNDETERMINED])
        labels = marginals.argmax(axis=1)
        span_offsets = np.union1d(offsets, np.flatnonzero(np.diff(labels)) + 1)
        text_starts = words.text_offsets[
            arrays.offsets_to_segment_ids(offsets)[span_offsets[:-1]]
        ]
        spans = {
            "lang": names.take(labels[span_offsets[:-1]]),
            "start_byte": words.starts[valid_indices[span_offsets[:-1]]] - text_starts,
            "end_byte": words.ends[valid_indices[span_offsets[1:] - 1]] - text_starts,
            "n_words": np.diff(span_offsets),
        }
        return {
            "lang_pred": names.take(
                np.where(counts, mean_probs.argmax(axis=1), len(self.languages))
            ),
            "score": mean_probs.max(axis=1).round(4).clip(0, 1),
            "spans": arrays.to_list_array(
                pa.record_batch(spans).to_struct_array(),
                np.searchsorted(span_offsets, offsets),
            ),
        }


def train(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on a sample of the documents with non-null text and language.

    Texts are deduplicated. Languages with no words in the sample are skipped; if none remain, the
    model labels every text as undetermined.
    """
    labelled = docs.select(
        tasks.quoted_col(lang_col).alias("label"),
        tasks.quoted_col(text_col).alias("text"),
    )
    sample = sample_by_class(labelled, config.sample_bytes, config.max_languages)
    return fit(collect_texts_by_class(sample.toArrow()), config)


def fit(
    sample: dict[str, pa.Array], config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Maximize the conditional likelihood of synthetic sequences with mini-batch AdaGrad."""
    words_by_lang = {
        language: _extract_words_with_letters(texts)
        for language, texts in sample.items()
    }
    words_by_lang = {
        language: words for language, words in words_by_lang.items() if len(words)
    }
    num_langs = len(words_by_lang)
    model = LanguageModel(
        tuple(words_by_lang),
        tuple(
            _build_lexicon(words, config.lexicon_words)
            for words in words_by_lang.values()
        ),
        np.zeros((1 + num_langs + 2**config.feature_bits, num_langs), np.float32),
        np.zeros((num_langs, num_langs), np.float32),
    )
    if num_langs < 2:
        return model

    all_words = pa.concat_arrays(words_by_lang.values())
    lang_offsets = arrays.lengths_to_offsets(
        np.array([len(words) for words in words_by_lang.values()])
    )
    offsets = np.arange(_SEQUENCES_PER_STEP + 1) * _SEQUENCE_WORDS
    rng = np.random.default_rng(config.seed)
    weight_optimizer = _AdaGrad(model.weights[1:], _LEARNING_RATE)
    transition_optimizer = _AdaGrad(model.transitions, _TRANSITION_LEARNING_RATE)
    for _ in range(config.steps):
        indices, labels = _sample_mixed_language_spans(
            lang_offsets, offsets[-1], config.words_per_stretch, rng
        )
        batch = all_words.take(indices).dictionary_encode()
        word_ids = batch.indices.to_numpy()
        features = model.features(batch.dictionary)
        emissions = features.scores(model.weights)[word_ids]
        expected = forward_backward(emissions, offsets, model.transitions)

        score_grad = np.zeros((len(batch.dictionary), num_langs))
        np.add.at(score_grad, word_ids, expected.labels - np.eye(num_langs)[labels])
        weight_optimizer.descend(features.gradient(score_grad, len(model.weights))[1:])
        observed = np.zeros((num_langs, num_langs))
        label_seqs = labels.reshape(-1, _SEQUENCE_WORDS)
        np.add.at(observed, (label_seqs[:, :-1], label_seqs[:, 1:]), 1)
        transition_optimizer.descend(expected.transitions - observed)
    return model


class _AdaGrad:
    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self.parameters = parameters
        self.rate = learning_rate
        self.squares = np.ones_like(parameters)

    def descend(self, gradient: np.ndarray) -> None:
        gradient = gradient.astype(np.float32)
        self.squares += np.square(gradient)
        self.parameters -= self.rate * gradient / np.sqrt(self.squares)


def _extract_words_with_letters(texts: pa.Array) -> pa.Array:
    word_ids, vocabulary = WordBatch.of(texts, _SEPARATORS).numbered()
    return vocabulary.take(
        word_ids[WordCodePoints.of(vocabulary).has_letter()[word_ids]]
    )


def _build_lexicon(words: pa.Array, max_size: int) -> np.ndarray:
    """Return the sorted hashes of a language's most frequent words."""
    encoded = words.dictionary_encode()
    hashes = WordCodePoints.of(encoded.dictionary).hashes()[encoded.indices.to_numpy()]
    hashes, counts = np.unique(hashes, return_counts=True)
    top_indices = np.argsort(-counts, kind="stable")[:max_size]
    # Drop rare words: listing them just for being in the sample would overfit the lexicon features.
    return np.sort(hashes[top_indices[counts[top_indices] >= _LEXICON_MIN_COUNT]])


def _sample_mixed_language_spans(
    lang_offsets: np.ndarray, num_words: int, mean_length: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample `num_words` word indices and labels, in spans of random language, start and length."""
    span_ids = np.cumsum(rng.random(num_words) < 1 / mean_length)
    labels = rng.integers(len(lang_offsets) - 1, size=span_ids[-1] + 1)[span_ids]
    starts = rng.integers(2**40, size=span_ids[-1] + 1)[span_ids]
    lengths = np.diff(lang_offsets)[labels]
    return lang_offsets[labels] + (starts + np.arange(num_words)) % lengths, labels


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the document-level `lang_pred`, its `score`, and the per-language `spans`.

    `lang_pred` is the language with the highest expected fraction of the words, with ties broken by
    name, and `score` is that fraction. A span is a run of words with the same most likely language,
    located by UTF-8 byte offsets. A text that is null or has no letters is labelled `und`, with a
    score of 0 and no spans. Each row is labelled independently, using only its text.
    """
    predict_fn = model.label if model.languages else _label_as_undetermined
    batch_size = _MAX_BATCH_CELLS // max(4, len(model.languages))
    texts = F.make_valid_utf8(tasks.quoted_col(text_col))
    return tasks.with_computed_columns(docs, predict_fn, [texts], _SCHEMA, batch_size)


def _label_as_undetermined(texts: pa.Array) -> tasks.Columns:
    num_rows = len(texts)
    return {
        "lang_pred": [UNDETERMINED] * num_rows,
        "score": [0.0] * num_rows,
        "spans": [[]] * num_rows,
    }
