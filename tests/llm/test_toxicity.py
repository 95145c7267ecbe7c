import random

import numpy as np
import pyarrow as pa
import pytest

from blockmill.llm import queries, toxicity
from blockmill.llm.corpus import Corpus
from blockmill.llm.toxicity import FeatureCounts, compute_non_negative_risk
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    insulting,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.comparing import collect_sorted_rows


def make_mixed_toxicity_texts(count: int, seed: str) -> list[str]:
    """Generate synthetic texts where every fifth one, starting with the first, is toxic."""
    return [
        (prose if n % 5 else insulting)(20 + n % 150, f"{seed} {n}")
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model() -> toxicity.ToxicityModel:
    positive_texts = pa.array(make_mixed_toxicity_texts(400, "confirmed")[::5])
    return toxicity.fit(
        positive_texts,
        pa.array(make_mixed_toxicity_texts(800, "unlabelled")),
        prior=0.2,
    )


def test_detects_toxic_texts_without_negative_labels(model):
    predicted = model.score(pa.array(make_mixed_toxicity_texts(500, "new")))[
        "predicted"
    ]
    assert (predicted == (np.arange(500) % 5 == 0)).mean() > 0.99


def test_risk_gradient_matches_finite_differences(model):
    texts = make_mixed_toxicity_texts(100, "gradient")
    counts = [
        FeatureCounts.of(pa.array(batch), model.cues) for batch in (texts[::5], texts)
    ]
    parameters = np.random.default_rng(0).normal(size=len(model.parameters)) / 20
    risk, gradient = compute_non_negative_risk(parameters, *counts, 0.2)
    steps = np.eye(len(parameters)) * 1e-7
    numerical_gradient = [
        (compute_non_negative_risk(parameters + s, *counts, 0.2)[0] - risk) / 1e-7
        for s in steps
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_negative_risk_estimate_is_clamped_and_increased_by_gradient_step(model):
    texts = make_mixed_toxicity_texts(100, "overfitted")
    counts = [
        FeatureCounts.of(pa.array(batch), model.cues) for batch in (texts[::5], texts)
    ]

    def estimate_non_toxic_risk(parameters: np.ndarray) -> float:
        positive_scores, unlabelled_scores = (
            1 / (1 + np.exp(-features.margins(parameters))) for features in counts
        )
        return unlabelled_scores.mean() - 0.6 * positive_scores.mean()

    risk, gradient = compute_non_negative_risk(model.parameters, *counts, 0.6)
    assert estimate_non_toxic_risk(model.parameters) < 0 <= risk
    assert estimate_non_toxic_risk(
        model.parameters - gradient
    ) > estimate_non_toxic_risk(model.parameters)


def test_predicts_held_out_labels(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    scores_df = queries.toxicity_scores(spark, corpus_dir).filter("held_out")
    labelled_df = scores_df.join(Corpus(spark, corpus_dir).labels, "doc_id")
    positive_rates = dict(labelled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    rows = [
        (n, text, None, None)
        for n, text in enumerate(make_mixed_toxicity_texts(300, "folds"))
    ]

    def compute_scores(labels: list[tuple]) -> list[tuple]:
        corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels)
        return collect_sorted_rows(queries.toxicity_scores(spark, corpus_dir))

    baseline = compute_scores([(n, int(n % 5 == 0)) for n in range(300)])
    rng = random.Random(0)
    perturbed_labels = [
        (n, rng.randrange(2) if held_out else int(n % 5 == 0))
        for n, held_out, _, _ in baseline
    ]
    assert compute_scores(perturbed_labels) == baseline


def test_handles_edge_case_rows(spark, model):
    clean_text = prose(200_000, "long")
    rows = [(1, None), (2, ""), *[(None, insulting(30, 1))] * 2, (3, clean_text)]
    rows.append((4, f"{clean_text} {insulting(30, 2)}"))
    docs_df = with_conflicting_columns(documents(spark, rows), "score")
    scores_df = toxicity.classify(docs_df, model)
    assert collect_sorted_rows(
        scores_df.filter("score BETWEEN 0 AND 1"), "doc_id", "predicted"
    ) == [
        *[(None, 1)] * 2,
        *[(n, int(n == 4)) for n in (1, 2, 3, 4)],
    ]
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert_conflicting_columns_preserved(filtered_df.collect())
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (n, "mine") for n in (1, 2, 3)
    ]


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None), (None, "")]])
def test_keeps_all_documents_when_trained_without_positive_examples(spark, rows):
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame(
        [(1, 0), (1, None), (None, 1)], "doc_id long, toxic int"
    )
    filtered_df = toxicity.drop_toxic(
        docs_df, toxicity.train_from_labels(docs_df, labels_df)
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(docs_df)
