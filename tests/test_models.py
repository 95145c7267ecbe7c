"""Test models for holdout accuracy, data leakage and handling of degenerate input."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockmill.models import execution, fees, reviews, senders
from blockmill.plans import learning
from blockmill.sources.dataset import Dataset
from tests.support.chain import (
    make_address,
    at,
    block,
    make_dataframe,
    make_receipt,
    transaction,
)
from tests.support.comparing import run_duckdb_query, collect_sorted_rows


@pytest.fixture(scope="module")
def large_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


def mean_absolute_log_error(predicted, actual) -> float:
    return np.abs(np.log(predicted.astype(float) / actual.astype(float))).mean()


def test_failure_model_meets_auc_threshold_on_holdout(spark, large_dir):
    holdout = learning.predict_failure(spark, large_dir).where("held_out").toPandas()
    num_failed = holdout.failed.sum()
    num_succeeded = (~holdout.failed).sum()
    rank_sum = holdout.failure_probability.rank()[holdout.failed].sum()
    assert (rank_sum - num_failed * (num_failed + 1) / 2) / (
        num_failed * num_succeeded
    ) >= 0.8
    assert holdout.failure_probability.between(0, 1).all()


def test_gas_estimates_beat_gas_limit_baseline_on_holdout(spark, large_dir):
    limits_df = Dataset(spark, large_dir).transactions.select("hash", "gas").distinct()
    predictions_df = learning.predict_gas_used(spark, large_dir).where("held_out")
    holdout = predictions_df.join(limits_df, "hash").toPandas()
    assert mean_absolute_log_error(
        holdout.predicted_gas, holdout.gas_used
    ) <= 0.2 * mean_absolute_log_error(holdout.gas, holdout.gas_used)


def test_fee_forecasts_beat_parent_fee_baseline_on_holdout(spark, large_dir):
    holdout = learning.forecast_base_fee(spark, large_dir).where("held_out").toPandas()
    baseline_error = mean_absolute_log_error(
        holdout.parent_base_fee, holdout.base_fee_per_gas
    )
    assert (
        mean_absolute_log_error(holdout.predicted_base_fee, holdout.base_fee_per_gas)
        <= 0.5 * baseline_error
    )


@pytest.mark.parametrize(
    "model", [execution.failure_probabilities, execution.gas_estimates]
)
def test_holdout_receipts_do_not_leak_into_predictions(spark, data_dir, model):
    dataset = Dataset(spark, str(data_dir / "sf0.01"))
    before = model(dataset.transactions, dataset.receipts).collect()
    is_holdout = F.col("transaction_hash").isin(
        [row.hash for row in before if row.held_out]
    )
    flip_status = is_holdout & F.lit(model is execution.failure_probabilities)
    perturbed_df = dataset.receipts.withColumns(
        {
            "gas_used": F.when(is_holdout, F.lit(10**9)).otherwise(F.col("gas_used")),
            "status": F.col("status") != flip_status,
        }
    )
    after = {
        row.hash: row[-1] for row in model(dataset.transactions, perturbed_df).collect()
    }
    assert after == pytest.approx({row.hash: row[-1] for row in before})


def test_holdout_starts_strictly_after_80_percent_and_constant_labels_are_supported(
    spark,
):
    seconds_by_hash = {"0xt1": 0, "0xt2": 80, "0xt3": 81, "0xt4": 100}
    transactions = [
        transaction(tx_hash, datetime=at(seconds), input="0x00")
        for tx_hash, seconds in seconds_by_hash.items()
    ]
    transactions[3]["to_address"] = None
    tables = (
        make_dataframe(spark, "raw_transactions", transactions),
        make_dataframe(
            spark,
            "raw_receipts",
            [make_receipt(tx_hash) for tx_hash in seconds_by_hash],
        ),
    )
    probabilities = collect_sorted_rows(
        execution.failure_probabilities(*tables), "held_out", "failure_probability"
    )
    assert probabilities == [(False, 0.25), (False, 0.25), (True, 0.25), (True, 0.25)]
    estimates = collect_sorted_rows(execution.gas_estimates(*tables), "predicted_gas")
    assert estimates == [(pytest.approx(21_000),)] * 4


def test_fee_forecast_uses_drift_when_features_are_uninformative(spark):
    blocks = [block(number, base_fee_per_gas=10 + number % 2) for number in range(12)]
    forecasts = fees.forecast_base_fees(
        make_dataframe(spark, "raw_blocks", blocks)
    ).collect()
    assert len(forecasts) == 11
    assert all(9 < row.predicted_base_fee < 12 for row in forecasts)


def test_clusters_are_compact_and_distances_are_measured_from_centroids(
    spark, large_dir
):
    features = run_duckdb_query(
        """SELECT ln(1 + count(*)), ln(1 + count(DISTINCT lower(to_address))), ln(1 + sum(value)),
            ln(1 + avg(gas)), avg((length(input) > 2)::INTEGER)
        FROM (SELECT DISTINCT * FROM raw_transactions)
        GROUP BY lower(from_address) ORDER BY lower(from_address)""",
        large_dir,
    ).to_pandas()
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    result = learning.sender_segments(spark, large_dir).orderBy("sender").toPandas()
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[np.arange(len(points)), result.segment]
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (result.distance**2).sum() <= 0.4 * (points**2).sum()


def test_identical_senders_share_one_segment(spark):
    transactions = [
        transaction(f"0xt{index}", from_address=make_address(index))
        for index in range(3)
    ]
    segments_df = senders.cluster_senders(
        make_dataframe(spark, "raw_transactions", transactions)
    )
    assert collect_sorted_rows(segments_df, "segment", "distance") == [(0, 0.0)] * 3


@pytest.mark.parametrize(
    "query, dimensions, reaches",
    [
        (learning.unusual_senders, 6, [4.74]),
        (learning.suspect_senders, 8, [2.71, 3.66, 3.66]),
    ],
)
def test_scores_match_mahalanobis_distances_after_trimming_outliers(
    spark, data_dir, query, dimensions, reaches
):
    dataset_dir = str(data_dir / "sf0.01")
    features = run_duckdb_query(
        """WITH sent AS (
            SELECT *, lower(from_address) AS sender,
                count(*) OVER (PARTITION BY sender, date_trunc('minute', datetime)) AS rate,
                bid - avg(bid) OVER (PARTITION BY block_hash) AS premium,
                IF(failed, 0, value::DOUBLE) AS moved
            FROM (SELECT DISTINCT *, ln(1 + gas_price) AS bid,
                hash IN (SELECT transaction_hash FROM raw_receipts WHERE NOT status) AS failed
                FROM raw_transactions)),
        flows AS (
            SELECT sender, sum(moved) AS paid, (SELECT coalesce(sum(moved), 0) FROM sent
                WHERE lower(to_address) = own.sender) AS got
            FROM sent AS own GROUP BY sender)
        SELECT ln(count(*)), ln(max(rate)), ln(1 + count(DISTINCT lower(to_address))),
            ln(count(*) / count(DISTINCT (lower(to_address), lower(input[:10])))),
            count(*) FILTER (failed) / (count(*) + 5),
            ln(count(*) / count(DISTINCT (chain_id, nonce))),
            greatest(sum(premium), 0) / (count(*) + 1),
            max(least(paid, got) / greatest(paid, got, 1)) ** 10 / count(*)
        FROM sent JOIN flows USING (sender) GROUP BY sender ORDER BY sender""",
        dataset_dir,
    )
    points = features.to_pandas().to_numpy()[:, :dimensions]

    def compute_mahalanobis_distances(inliers: np.ndarray) -> np.ndarray:
        precision = np.linalg.inv(np.cov(inliers.T, ddof=0) + 0.01 * np.eye(dimensions))
        centred = points - inliers.mean(axis=0)
        return np.sqrt((centred @ precision * centred).sum(axis=1))

    scores = query(spark, dataset_dir).orderBy("sender").toPandas().score
    expected = compute_mahalanobis_distances(points)
    for trim_threshold in reaches:
        expected = compute_mahalanobis_distances(points[expected <= trim_threshold])
    assert np.allclose(scores, expected)


def test_suspect_senders_match_manual_bot_and_abuse_labels(spark, large_dir):
    verdicts_df = reviews.get_latest_verdicts(Dataset(spark, large_dir).reviews)
    labelled = (
        learning.suspect_senders(spark, large_dir)
        .join(verdicts_df, "sender")
        .toPandas()
    )
    flag_rates = labelled.groupby("verdict").unusual.mean()
    assert (
        flag_rates["abuse"] >= 0.8
        and flag_rates["bot"] >= 0.5
        and flag_rates["normal"] <= 0.02
    )


def test_holdout_verdicts_are_predicted_without_label_leakage(spark, large_dir):
    dataset = Dataset(spark, large_dir)
    predictions = (
        learning.classify_senders(spark, large_dir).orderBy("sender").toPandas()
    )
    holdout = predictions[predictions.held_out].dropna()
    recall = (holdout.predicted == holdout.verdict).groupby(holdout.verdict).mean()
    assert recall["abuse"] >= 0.8 and recall["bot"] >= 0.7 and recall["normal"] >= 0.98

    train_reviews_df = dataset.reviews.where(
        ~F.lower("address").isin(list(holdout.sender))
    )
    retrained_df = reviews.predict_verdicts(
        dataset.transactions, dataset.receipts, train_reviews_df
    )
    assert np.allclose(
        retrained_df.orderBy("sender").toPandas().bot_probability,
        predictions.bot_probability,
    )


def test_uses_latest_verdict_per_address(spark):
    labels = [
        ("0xa", "bot"),
        ("0xA", "normal"),
        ("0xb", "abuse"),
        ("0xb", None),
        ("0xc", "unsure"),
    ]
    rows = [
        (review_id, address, at(0), verdict)
        for review_id, (address, verdict) in enumerate(labels)
    ]
    latest_df = reviews.get_latest_verdicts(
        make_dataframe(spark, "sender_labels", rows)
    )
    assert collect_sorted_rows(latest_df) == [("0xa", "normal")]


def test_predicts_normal_when_no_labels_exist(spark):
    transactions_df = make_dataframe(spark, "raw_transactions", [transaction("0xt")])
    receipts_df, labels_df = (
        make_dataframe(spark, table, []) for table in ("raw_receipts", "sender_labels")
    )
    assert collect_sorted_rows(
        reviews.predict_verdicts(transactions_df, receipts_df, labels_df), "predicted"
    ) == [("normal",)]


def test_synthetic_bots_get_highest_anomaly_scores(spark, data_dir):
    spam_txs = [
        transaction(f"0xf{index}", from_address="0xF", nonce=index)
        for index in range(900)
    ]
    replacement_txs = [
        transaction(
            f"0xr{index}",
            1000 * index,
            from_address="0xb",
            to_address=make_address(index),
        )
        for index in range(12)
    ]
    dataset = Dataset(spark, str(data_dir / "sf0.01"))
    transactions_df = dataset.transactions.unionByName(
        make_dataframe(spark, "raw_transactions", spam_txs + replacement_txs)
    )
    scores = (
        senders.score_anomalies(transactions_df, dataset.receipts)
        .orderBy(F.desc("score"))
        .collect()
    )
    assert {row.sender: row.main_signal for row in scores[:2]} == {
        "0xb": "replacements",
        "0xf": "repetition",
    }
    assert 2 <= sum(row.unusual for row in scores) <= len(scores) / 10


def test_nonces_are_scoped_per_chain(spark, data_dir):
    def make_transactions(sender: str, nonces: list[tuple[int, int]]) -> list[dict]:
        return [
            transaction(
                f"{sender}{n}",
                100 * n,
                from_address=sender,
                chain_id=chain_id,
                nonce=nonce,
            )
            for n, (chain_id, nonce) in enumerate(nonces)
        ]

    single_chain_txs = make_transactions("0xone", [(1, nonce) for nonce in range(6)])
    multi_chain_txs = make_transactions(
        "0xtwo", [(chain_id, nonce) for chain_id in (1, 2) for nonce in range(3)]
    )
    dataset = Dataset(spark, str(data_dir / "sf0.01"))
    transactions_df = dataset.transactions.unionByName(
        make_dataframe(spark, "raw_transactions", single_chain_txs + multi_chain_txs)
    )
    scores = dict(
        senders.score_anomalies(transactions_df, dataset.receipts)
        .select("sender", "score")
        .collect()
    )
    assert scores["0xtwo"] == scores["0xone"]
