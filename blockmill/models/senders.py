"""Unsupervised sender models: behavioural segmentation and anomaly detection."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmill import scratch
from blockmill.analytics.columns import HAS_CALL_DATA, RECIPIENT, SELECTOR, SENDER
from blockmill.functions import amounts, times
from blockmill.operators.frames import deduplicate_by_key, lookup_join, summarise

_SEGMENT_FEATURES = {
    "volume": "log1p(count(*))",
    "reach": "log1p(count(DISTINCT recipient))",
    "wealth": f"log1p({amounts.total('value')})",
    "appetite": f"log1p(double({amounts.total('gas')}) / count(*))",
    "call_share": "count_if(is_call) / count(*)",
}

_FLOODING_SIGNALS = {
    "volume": "ln(transactions)",
    "peak_rate": "ln(busiest_minute)",
    "fan_out": "log1p(recipients)",
    "repetition": "ln(transactions / distinct_calls)",
    "failures": "failed / (transactions + 5)",
    "replacements": "ln(transactions / nonces)",
}
SIGNALS = {
    **_FLOODING_SIGNALS,
    # Bots compete for block inclusion, so they pay more than other senders in the same block.
    "overbidding": "greatest(premiums, 0) / (transactions + 1)",
    # Close to 1 for a single-use account that forwards the funds it received.
    "pass_through": "pow(least(paid, received) / greatest(paid, received, 1), 10) / transactions",
}
# Added to each variance so that a signal that is zero for most senders can't dominate the score.
_VARIANCE_FLOOR = 0.01


class AnomalyConfig(NamedTuple):
    """Gaussian features (`signals`), refit cutoffs (`reaches`) and anomaly threshold (`limit`)."""

    signals: Sequence[str]
    reaches: Sequence[float]
    limit: float


# The thresholds are percentiles of the norm of a standard normal vector (the chi distribution):
# 99.9 in six dimensions, and 50, 90 and 99.9 in eight.
RARE_OUTLIERS = AnomalyConfig(tuple(_FLOODING_SIGNALS), reaches=(4.74,), limit=4.74)
# Many similar outliers mask each other in a fit that includes them, so refit from the centre out.
WIDESPREAD_ABUSE = AnomalyConfig(tuple(SIGNALS), reaches=(2.71, 3.66, 3.66), limit=5.11)


def cluster_senders(transactions: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Cluster senders with k-means, returning each one's `segment` and centroid `distance`."""
    unique_txs = deduplicate_by_key(
        transactions,
        "hash",
        SENDER,
        RECIPIENT,
        "value",
        "gas",
        f"{HAS_CALL_DATA} AS is_call",
    )
    senders = scratch.store(
        summarise(unique_txs, ["sender"], transactions="count(*)", **_SEGMENT_FEATURES)
    )
    scaling_exprs = _standardise_sql(senders, list(_SEGMENT_FEATURES))
    if not scaling_exprs:
        return senders.selectExpr(
            "sender", "transactions", "0 AS segment", "0D AS distance"
        )
    features = list(scaling_exprs)
    scaled = senders.withColumns(
        {name: F.expr(sql) for name, sql in scaling_exprs.items()}
    )
    vectors = scaled.withColumn("features", array_to_vector(F.array(*features)))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.01, predictionCol="segment").fit(
        vectors
    )
    clustered = model.transform(vectors)
    centroids = summarise(
        clustered, ["segment"], **{f"mean_{name}": f"avg({name})" for name in features}
    )
    squared_distance = " + ".join(f"pow({name} - mean_{name}, 2)" for name in features)
    # Safe to broadcast: there is only one centroid per segment.
    return clustered.join(F.broadcast(centroids), "segment").selectExpr(
        "sender", "transactions", "segment", f"sqrt({squared_distance}) AS distance"
    )


def _standardise_sql(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return z-score SQL for each column, skipping constant ones as they don't affect distances."""
    stats = df.selectExpr(
        *(
            f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
            for name in columns
        )
    ).first()
    return {
        name: f"({name} - {mean}D) / {stddev}D"
        for name, (mean, stddev, has_variance) in zip(columns, stats, strict=True)
        if has_variance
    }


def score_anomalies(
    transactions: DataFrame, receipts: DataFrame, config: AnomalyConfig = RARE_OUTLIERS
) -> DataFrame:
    """Compute each sender's anomaly score and identify its signal with the highest z-score.

    The baseline is a Gaussian over signals of automation and abuse, and the score is the
    Mahalanobis distance from it. Each refit excludes the previous fit's outliers, so that bots
    don't inflate the variance of the baseline they are scored against.
    """
    senders = scratch.store(build_sender_features(transactions, receipts))
    distance, z_scores = _fit_gaussian(senders, config.signals)
    for cutoff in config.reaches:
        distance, z_scores = _fit_gaussian(
            senders.filter(f"{distance} <= {cutoff}"), config.signals
        )
    signals = (
        f"struct({sql} AS excess, '{name}' AS signal)" for name, sql in z_scores.items()
    )
    return senders.selectExpr(
        "sender",
        "transactions",
        "failed",
        "busiest_minute",
        f"{distance} AS score",
        f"score > {config.limit} AS unusual",
        f"greatest({', '.join(signals)}).signal AS main_signal",
    )


def build_sender_features(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return one row per `sender` with its `SIGNALS` and their underlying aggregates."""
    failures = receipts.filter("NOT status").selectExpr(
        "transaction_hash AS hash", "true AS failed"
    )
    txs = deduplicate_by_key(
        transactions,
        "hash",
        SENDER,
        RECIPIENT,
        f"xxhash64(lower(to_address), {SELECTOR}) AS called",
        "chain_id",
        "nonce",
        "xxhash64(block_hash) AS block",
        "log1p(gas_price) AS bid",
        "double(value) AS amount",
        f"{times.period_number('datetime', 60)} AS minute",
    )
    txs = scratch.store(
        txs.join(failures.dropDuplicates(["hash"]), "hash", "left").drop("hash")
    )
    sender_stats = summarise(
        lookup_join(txs, summarise(txs, ["block"], usual_bid="avg(bid)"), ["block"]),
        ["sender"],
        transactions="count(*)",
        failed="count(failed)",
        recipients="count(DISTINCT recipient)",
        distinct_calls="count(DISTINCT called)",
        nonces="count(DISTINCT struct(chain_id, nonce))",
        premiums="coalesce(sum(bid - usual_bid), 0)",
        paid="coalesce(sum(IF(failed, NULL, amount)), 0)",
    )
    payments = txs.filter("failed IS NULL").selectExpr("recipient AS sender", "amount")
    inflows = summarise(payments, ["sender"], received="sum(amount)")
    minute_counts = summarise(txs, ["sender", "minute"], sent="count(*)")
    peak_rates = summarise(minute_counts, ["sender"], busiest_minute="max(sent)")
    signal_exprs = (f"{sql} AS {name}" for name, sql in SIGNALS.items())
    stats = (
        sender_stats.join(peak_rates, "sender")
        .join(inflows, "sender", "left")
        .fillna({"received": 0})
    )
    return stats.selectExpr("*", *signal_exprs)


def _fit_gaussian(
    senders: DataFrame, signals: Sequence[str]
) -> tuple[str, dict[str, str]]:
    """Fit a Gaussian and return SQL for the Mahalanobis distance and each signal's z-score."""
    mean_sql = ", ".join(f"coalesce(avg({name}), 0D)" for name in signals)
    cov_sql = ", ".join(
        f"coalesce(covar_pop({a}, {b}), 0D)" for a in signals for b in signals
    )
    means, flat_cov = senders.selectExpr(
        f"array({mean_sql})", f"array({cov_sql})"
    ).first()
    covariance = np.reshape(flat_cov, (len(means), -1)) + _VARIANCE_FLOOR * np.eye(
        len(means)
    )
    centred = [f"({name} - {mean}D)" for name, mean in zip(signals, means, strict=True)]
    whitened = (
        " + ".join(
            f"{weight}D * {value}" for weight, value in zip(row, centred, strict=True)
        )
        for row in np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    )
    squared_distance = " + ".join(f"pow({component}, 2)" for component in whitened)
    scales = zip(signals, centred, np.sqrt(np.diag(covariance)).tolist(), strict=True)
    return f"sqrt({squared_distance})", {
        name: f"{value} / {std}D" for name, value, std in scales
    }
