import base64
import random
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F

from blockmill.llm.corpus import Corpus
from blockmill.llm.quality import (
    CompressionBand,
    QualityRules,
    calibrate,
    evaluate_quality,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    split_words,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_rows
from tests.support.sessions import get_physical_plan

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_counts(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        len("".join(words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(
            {
                n + offset
                for n, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
    )


def make_encoded_noise(n_words: int) -> str:
    """Generate space-separated words of Base64-encoded random bytes."""
    rng = random.Random(n_words)
    return " ".join(
        base64.b64encode(rng.randbytes(57)).decode() for _ in range(n_words)
    )


def make_log_lines(count: int) -> str:
    """Generate synthetic log lines with no repeated word trigrams."""
    return "\n".join(
        f"connection_pool_worker_heartbeat_received {n}" for n in range(count)
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é😀",
        "#",
        "<>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\v",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)]
    result = evaluate_quality(documents(spark, list(enumerate(texts))))
    assert collect_sorted_rows(result, "doc_id", *COUNT_COLUMNS) == [
        (n, *brute_force_counts(t)) for n, t in enumerate(texts)
    ]


def test_each_rule_reports_its_rejection_reason(spark):
    cases = [
        (prose(50, 1), None),
        (prose(3000, 2), None),
        (prose(49, 1), "too_short"),
        (" ".join([prose(30, 3)] * 2), "repeated_words"),
        (make_log_lines(200), "repetitive"),
        (make_encoded_noise(60), "incompressible"),
        (f"{prose(2500, 4)}\n{make_log_lines(300)}", "repetitive_chunks"),
        (f"{prose(1500, 5)}\n{make_encoded_noise(110)}", "incompressible_chunks"),
    ]
    result = evaluate_quality(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert collect_sorted_rows(result, "doc_id", "reason", "kept", "base_failed") == [
        (n, reason, reason is None, n in (2, 3)) for n, (_, reason) in enumerate(cases)
    ]


def test_compression_thresholds_depend_on_document_length(spark):
    short_text = prose(60, 1)
    long_text = prose(600, 1)
    rules = QualityRules(
        bands=(
            CompressionBand(0, 0.0, 1.0),
            CompressionBand(len(long_text.encode()), 0.0, 0.1),
        )
    )
    ratios = [
        len(zstandard.compress(t.encode(), 3)) / len(t.encode())
        for t in (short_text, long_text)
    ]
    result = evaluate_quality(
        documents(spark, [(1, short_text), (2, long_text)]), rules
    )
    assert collect_sorted_rows(result, "doc_id", "compression_ratio", "kept") == [
        (1, ratios[0], True),
        (2, ratios[1], False),
    ]
    with pytest.raises(ValueError, match="ascend"):
        QualityRules(bands=(CompressionBand(10, 0.0, 1.0),))


def test_calibrated_bands_keep_good_documents_and_reject_bad_ones(spark, data_dir):
    corpus = Corpus(spark, str(data_dir / "sf0.1"))
    evaluated_df = evaluate_quality(corpus.documents, calibrate(corpus.documents))
    assert "Exchange" not in get_physical_plan(evaluated_df)
    labelled_df = (
        evaluated_df.filter("NOT base_failed")
        .select("doc_id", "kept")
        .join(corpus.labels, "doc_id")
    )
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.8


def test_duplicates_do_not_affect_calibration(spark):
    rows = [(n, prose(300, n)) for n in range(200)] + [
        (200, prose(240, 0).replace(" ", " | "))
    ]
    rules, rules_with_duplicates = (
        calibrate(documents(spark, rows + rows[-1:] * n_duplicates))
        for n_duplicates in (0, 300)
    )
    assert rules == rules_with_duplicates
    assert collect_sorted_rows(
        evaluate_quality(documents(spark, rows), rules).filter("NOT kept"), "doc_id"
    ) == [(200,)]
    assert evaluate_quality(documents(spark, rows)).filter("NOT kept").isEmpty()


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(None, prose(60, 1))] * 2,
        (3, prose(400_000, "long")),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept", "n_words", "ratio"
    )
    result = evaluate_quality(docs_df, calibrate(docs_df))
    assert_conflicting_columns_preserved(result.collect())
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "isnull(compression_ratio)", "reason"
    ) == [
        *[(None, 60, False, None)] * 2,
        (1, 0, True, "too_short"),
        (2, 0, True, "too_short"),
        (3, 400_000, False, None),
    ]


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert evaluate_quality(docs_df, calibrate(docs_df)).collect() == []
