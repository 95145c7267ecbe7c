import itertools

import numpy as np
import pyarrow as pa
import pytest

from blockmill.llm import arrays, language, queries
from blockmill.llm.corpus import Corpus
from blockmill.llm.crf import forward_backward
from blockmill.llm.sampling import sample_by_class, collect_texts_by_class
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_rows

# Three synthetic languages that share the syllables "an" and "to".
SYLLABLES = {
    "aa": ["an", "to", "ba", "ke", "li", "mo", "nu", "ra"],
    "bb": ["an", "to", "sch", "ung", "ei", "ül", "ver", "ge"],
    "cc": ["an", "to", "да", "но", "ли", "ве", "ст", "ор"],
}
FAST_TRAINING_CONFIG = language.TrainingConfig(steps=60, feature_bits=14)


@pytest.fixture(scope="module")
def model() -> language.LanguageModel:
    sample = {
        lang: pa.array([prose(4000, lang, syllables)])
        for lang, syllables in SYLLABLES.items()
    }
    return language.fit(sample, FAST_TRAINING_CONFIG)


def test_forward_backward_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = arrays.lengths_to_offsets(np.array([3, 0, 1, 5, 2]))
    emissions = rng.normal(size=(offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for start, end in itertools.pairwise(offsets):
        positions = np.arange(start, end)
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=len(positions))
        ]
        scores = [
            emissions[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
            for p in paths
        ]
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    result = forward_backward(emissions, offsets, transitions)
    assert result.labels == pytest.approx(
        marginals
    ) and result.transitions == pytest.approx(transition_counts)


def test_splits_multilingual_text_into_language_spans(spark, model):
    expected_spans = [("aa", 12), ("bb", 30), ("cc", 7), ("aa", 5)]
    parts = [
        prose(count, f"new {count}", SYLLABLES[lang][2:])
        for lang, count in expected_spans
    ]
    text = ", 42 ".join(parts)
    row = language.identify_languages(documents(spark, [(1, text)]), model).first()
    assert [(span.lang, span.n_words) for span in row.spans] == expected_spans
    assert [
        text.encode()[span.start_byte : span.end_byte].decode() for span in row.spans
    ] == parts
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(30 / 54, abs=0.02))


def test_ambiguous_word_is_labelled_from_context(model):
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()
    texts = [
        f"{prose(3, 1, syllables[2:])} anto {prose(3, 2, syllables[2:])}"
        for syllables in SYLLABLES.values()
    ]
    spans = model.label(pa.array(texts))["spans"].to_pylist()
    assert [[span["lang"] for span in doc_spans] for doc_spans in spans] == [
        [lang] for lang in SYLLABLES
    ]


def test_predicts_language_of_held_out_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    predictions_df = queries.document_languages(spark, corpus_dir).join(
        Corpus(spark, corpus_dir).documents, "doc_id"
    )
    held_out_df = predictions_df.filter("held_out AND lang_pred != 'und'")
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.93


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    rows = [("big", prose(20, n)) for n in range(900)] + [("small", "a copy")] * 300
    rows += [(None, "no label"), ("big", None)]
    labelled_df = spark.createDataFrame(rows, "label string, text string")
    samples = (sample_by_class(labelled_df.repartition(n), 20_000, 2) for n in (1, 5))
    first, second = (collect_texts_by_class(sample.toArrow()) for sample in samples)
    assert first == second and first["small"].to_pylist() == ["a copy"]
    assert (
        7_000 < sum(len(text.encode()) for text in first["big"].to_pylist()) <= 10_000
    )
    assert {("big", text) for text in first["big"].to_pylist()} <= set(rows)
    with pytest.raises(ValueError, match="more than 1"):
        sample_by_class(labelled_df, 20_000, 1)


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "12 + 3 = 😀"), *[(None, "Schung")] * 2]
    rows.append(
        (4, f"{prose(20_000, 1, SYLLABLES['aa'])} {prose(30_000, 2, SYLLABLES['cc'])}")
    )
    result = language.identify_languages(
        with_conflicting_columns(documents(spark, rows), "score"), model
    )
    assert_conflicting_columns_preserved(result.collect())
    assert collect_sorted_rows(result, "doc_id", "lang_pred", "round(score, 1)") == [
        *[(None, "bb", 1.0)] * 2,
        *[(n, "und", 0.0) for n in (1, 2, 3)],
        (4, "cc", 0.6),
    ]


@pytest.mark.parametrize(
    "rows, learned",
    [([], "und"), ([("word", "aa"), ("1 2", "bb"), (None, "cc"), ("x", None)], "aa")],
)
def test_handles_insufficient_training_data(spark, rows, learned):
    model = language.train(
        spark.createDataFrame(rows, "text string, lang string"), FAST_TRAINING_CONFIG
    )
    assert (
        language.identify_languages(documents(spark, [(1, "any text")]), model)
        .first()
        .lang_pred
        == learned
    )
    assert language.identify_languages(documents(spark, []), model).collect() == []
