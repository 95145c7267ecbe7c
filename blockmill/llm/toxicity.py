"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Unlabelled text is a mixture of toxic and clean text, weighted by the class prior. There are no
clean examples, so the loss on clean text is estimated as the loss on unlabelled text minus the
prior times the loss on toxic text. Overfitting drives this estimate below zero, which is impossible
for a true loss; the non-negative risk estimator (Kiryo et al., 2017) corrects for this.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmill.llm import arrays, tasks
from blockmill.llm.sampling import sample_by_class, collect_texts_by_class
from blockmill.llm.words import (
    WHITESPACE_MASK,
    WordCodePoints,
    WordBatch,
    build_byte_mask,
)

THRESHOLD = 0.5

_SEPARATOR_MASK = WHITESPACE_MASK | build_byte_mask(string.punctuation.encode())
_SHORTEST_STEM, _LONGEST_STEM = 3, 8


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for `train`.

    `sample_bytes` caps the training sample, split evenly between toxic and unlabelled texts.
    `max_confirmed` caps the number of IDs from which `train_from_labels` samples the toxic half.
    A word or stem is selected as a feature if the G statistic for its overrepresentation in toxic
    texts is at least `min_evidence` and its estimated precision is at least `min_precision`.
    """

    sample_bytes: int = 24 * 2**20
    max_confirmed: int = 50_000
    max_cues: int = 20_000
    min_evidence: float = 12.0
    min_precision: float = 0.4
    penalty: float = 5e-5
    steps: int = 400
    learning_rate: float = 0.1


@dataclass(frozen=True)
class FeatureCounts:
    """A sparse document-term matrix in COO format, with log-scaled text lengths."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    log_lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, feature_hashes: np.ndarray) -> FeatureCounts:
        coords = [np.zeros(0, np.int64)]
        lengths = [np.zeros(0)]
        for chunk in arrays.portions(texts):
            words = WordBatch.of(texts[chunk], _SEPARATOR_MASK)
            codes, vocabulary = words.numbered()
            feature_indices = arrays.find_in_sorted(
                feature_hashes, _hash_stems(vocabulary)
            )
            match_positions = np.flatnonzero((feature_indices >= 0).any(axis=1)[codes])
            rows = (
                chunk.start
                + np.searchsorted(words.offsets, match_positions, "right")
                - 1
            )
            columns = feature_indices[codes[match_positions]]
            coords.append((rows[:, None] << 32 | columns)[columns >= 0])
            lengths.append(words.counts)
        coords, counts = np.unique(np.concatenate(coords), return_counts=True)
        log_lengths = np.log10(1 + np.concatenate(lengths) / 100)
        return cls(coords >> 32, coords & 0xFFFFFFFF, 1 + np.log(counts), log_lengths)

    def margins(self, parameters: np.ndarray) -> np.ndarray:
        """Return toxicity log-odds. `parameters` is [bias, length weight, *feature weights]."""
        weighted = self.values * parameters[2:][self.columns]
        feature_scores = np.bincount(self.rows, weighted, len(self.log_lengths))
        return parameters[0] + parameters[1] * self.log_lengths + feature_scores

    def mean_gradient(self, margin_grads: np.ndarray, num_features: int) -> np.ndarray:
        """Return the mean loss gradient, given the derivative with respect to each margin."""
        feature_grads = np.bincount(
            self.columns, self.values * margin_grads[self.rows], num_features
        )
        return np.r_[
            margin_grads.sum(), margin_grads @ self.log_lengths, feature_grads
        ] / len(margin_grads)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes (`cues`) and the parameters for `FeatureCounts.margins`."""

    cues: np.ndarray
    parameters: np.ndarray

    def score(self, texts: pa.Array) -> tasks.Columns:
        """Compute the output columns of `classify` for a batch of texts."""
        scores = _sigmoid(FeatureCounts.of(texts, self.cues).margins(self.parameters))
        return {"score": scores, "predicted": (scores >= THRESHOLD).astype(np.int32)}


_UNTRAINED_MODEL = ToxicityModel(np.zeros(0, np.uint64), np.array([-30.0, 0.0]))


def train(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on samples of both DataFrames. `prior` is the toxic fraction of `unlabelled`.

    Null and duplicate texts are dropped. If either DataFrame has no text or the prior is 0, returns
    an untrained model that scores every text close to 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must lie between 0 and 1")
    texts = tasks.quoted_col(text_col).alias("text")
    examples = toxic.select(F.lit(True).alias("label"), texts).union(
        unlabelled.select(F.lit(False), texts)
    )

    def fit_sample(sample: pa.Table) -> pa.Table:
        texts_by_class = collect_texts_by_class(sample)
        model = _UNTRAINED_MODEL
        if len(texts_by_class) == 2 and prior > 0:
            model = fit(texts_by_class[True], texts_by_class[False], prior, config)
        return pa.table(
            {"cues": [model.cues.view(np.int64)], "parameters": [model.parameters]}
        )

    # Fit on an executor, since training needs about ten times the memory of the capped sample.
    sampled = sample_by_class(examples, config.sample_bytes, max_classes=2).groupBy()
    model_row = sampled.applyInArrow(
        fit_sample, "cues array<long>, parameters array<double>"
    ).first()
    if model_row is None:
        return _UNTRAINED_MODEL
    feature_hashes = np.array(model_row.cues, np.int64).view(np.uint64)
    return ToxicityModel(feature_hashes, np.array(model_row.parameters))


def train_from_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on `docs` (`doc_id`, `text`), given `labels` (`doc_id`, `toxic`) for a random sample.

    Documents labelled 1 are the positives, and all documents form the unlabelled set. The prior is
    the toxic fraction of the distinct labelled texts. Null labels are ignored, and 1 takes
    precedence over 0 for the same document or text.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg(F.max(F.col("toxic") == 1).alias("toxic")).dropna()
    )
    labelled_docs = docs.select("doc_id", F.xxhash64("text").alias("digest")).join(
        doc_labels, "doc_id"
    )
    text_labels = labelled_docs.groupBy("digest").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    prior = text_labels.agg(F.avg("toxic")).first()[0] or 0.0
    toxic_ids = (
        doc_labels.filter("toxic")
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_confirmed)
    )
    texts = docs.select("doc_id", "text")
    return train(
        texts.join(F.broadcast(toxic_ids), "doc_id", "left_semi"), texts, prior, config
    )


def fit(
    toxic: pa.Array,
    unlabelled: pa.Array,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Minimise the non-negative PU risk with Adam.

    Feature weights are constrained to be non-negative and the length weight to be non-positive.
    """
    feature_hashes = _select_features(toxic, unlabelled, prior, config)
    x_toxic = FeatureCounts.of(toxic, feature_hashes)
    x_unlabelled = FeatureCounts.of(unlabelled, feature_hashes)
    parameters = np.r_[-2.0, np.zeros(len(feature_hashes) + 1)]
    lower_bounds = np.r_[-np.inf, -np.inf, np.zeros(len(feature_hashes))]
    upper_bounds = np.r_[np.inf, 0, np.full(len(feature_hashes), np.inf)]
    mean = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    for step in range(1, config.steps + 1):
        _, gradient = compute_non_negative_risk(
            parameters, x_toxic, x_unlabelled, prior
        )
        gradient[1:] += config.penalty * parameters[1:]
        mean += 0.1 * (gradient - mean)
        variance += 0.001 * (np.square(gradient) - variance)
        direction = (
            mean / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.999**step)) + 1e-4)
        )
        parameters = np.clip(
            parameters - config.learning_rate * direction, lower_bounds, upper_bounds
        )
    return ToxicityModel(feature_hashes, parameters)


def compute_non_negative_risk(
    parameters: np.ndarray,
    positives: FeatureCounts,
    unlabelled: FeatureCounts,
    prior: float,
) -> tuple[float, np.ndarray]:
    """Return the estimated risk under the sigmoid loss and the gradient for the next update.

    If the estimated risk on clean text is negative, returns the negated gradient of that term so
    that a descent step increases it.
    """
    num_features = len(parameters) - 2
    toxic_scores = _sigmoid(positives.margins(parameters))
    unlabelled_scores = _sigmoid(unlabelled.margins(parameters))
    toxic_risk = prior * (1 - toxic_scores).mean()
    clean_risk = unlabelled_scores.mean() - prior * toxic_scores.mean()
    toxic_grad = -prior * positives.mean_gradient(
        toxic_scores * (1 - toxic_scores), num_features
    )
    clean_grad = (
        unlabelled.mean_gradient(
            unlabelled_scores * (1 - unlabelled_scores), num_features
        )
        + toxic_grad
    )
    if clean_risk < 0:
        return toxic_risk, -clean_grad
    return toxic_risk + clean_risk, toxic_grad + clean_grad


def classify(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a document-level toxicity `score` in [0, 1] and `predicted` (1 if the score is >= 0.5).

    Null texts are scored like empty ones, using only the bias. Each score depends only on the row's
    own text, so no shuffle is needed.
    """
    texts = F.make_valid_utf8(tasks.quoted_col(text_col))
    return tasks.with_computed_columns(
        docs, model.score, [texts], "score double, predicted int"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Drop rows that `classify` predicts to be toxic, preserving the original columns."""
    wrapped = docs.select(
        F.struct("*").alias("row"), tasks.quoted_col(text_col).alias("text")
    )
    return classify(wrapped, model).filter("predicted = 0").select("row.*")


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _hash_stems(vocabulary: pa.Array) -> np.ndarray:
    """Hash each lowercased word and its prefixes, using 0 for prefixes longer than the word."""
    code_points = WordCodePoints.of(vocabulary)
    prefix_hashes = code_points.prefixes(_LONGEST_STEM)[:, _SHORTEST_STEM - 1 :]
    return np.column_stack([prefix_hashes, code_points.hashes()])


def _iter_distinct_stems(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the sorted stem hashes for each chunk of texts, deduplicated within each text."""
    for chunk in arrays.portions(texts):
        words = WordBatch.of(texts[chunk], _SEPARATOR_MASK)
        codes, vocabulary = words.numbered()
        stems = _hash_stems(vocabulary)
        codes_by_text = np.split(codes, words.offsets[1:-1])
        hashes = np.concatenate(
            [arrays.distinct(stems[text_codes].ravel()) for text_codes in codes_by_text]
        )
        yield np.sort(hashes[hashes != 0])


def _select_features(
    toxic: pa.Array, unlabelled: pa.Array, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Select stems that are overrepresented in toxic texts, using a G-test.

    Without feature selection, noisy weights on thousands of neutral words add up in long clean
    texts.
    """
    stems, toxic_counts = np.unique(
        np.concatenate([*_iter_distinct_stems(toxic)]), return_counts=True
    )
    unlabelled_counts = np.zeros(len(stems))
    for hashes in _iter_distinct_stems(unlabelled):
        unlabelled_counts += np.bincount(
            arrays.find_in_sorted(stems, hashes) + 1, minlength=len(stems) + 1
        )[1:]

    doc_freqs = np.stack([toxic_counts, unlabelled_counts])
    class_sizes = np.array([[len(toxic)], [len(unlabelled)]])
    g_stats = np.zeros(len(stems))
    for observed in (doc_freqs, class_sizes - doc_freqs):
        expected = observed.sum(axis=0) * class_sizes / class_sizes.sum()
        ratios = np.divide(
            observed, expected, out=np.ones_like(expected), where=observed > 0
        )
        g_stats += 2 * (observed * np.log(ratios)).sum(axis=0)
    toxic_rate, overall_rate = doc_freqs / class_sizes
    is_predictive = toxic_rate > overall_rate * max(1, config.min_precision / prior)
    selected = np.flatnonzero(is_predictive & (g_stats >= config.min_evidence))
    return np.sort(
        stems[
            selected[np.argsort(-g_stats[selected], kind="stable")[: config.max_cues]]
        ]
    )
