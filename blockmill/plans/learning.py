"""Model training and scoring queries. Predictors hold out the last 20% of the time range."""

from pyspark.sql import DataFrame, SparkSession

from blockmill.models import execution, fees, reviews, senders
from blockmill.sources.dataset import Dataset


def predict_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each transaction's failure probability from pre-execution features."""
    dataset = Dataset(spark, data_dir)
    return execution.failure_probabilities(dataset.transactions, dataset.receipts)


def predict_gas_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the gas used by each contract call or creation."""
    dataset = Dataset(spark, data_dir)
    return execution.gas_estimates(dataset.transactions, dataset.receipts)


def forecast_base_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each block's base fee from the previous block."""
    return fees.forecast_base_fees(Dataset(spark, data_dir).blocks)


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into five behavioural segments."""
    return senders.cluster_senders(Dataset(spark, data_dir).transactions)


def unusual_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sender anomaly scores against a learned baseline to detect bots and abuse."""
    dataset = Dataset(spark, data_dir)
    return senders.score_anomalies(dataset.transactions, dataset.receipts)


def suspect_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score senders like `unusual_senders`, for common abuse: overbidding bots and mule chains."""
    dataset = Dataset(spark, data_dir)
    return senders.score_anomalies(
        dataset.transactions, dataset.receipts, senders.WIDESPREAD_ABUSE
    )


def classify_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sender as normal, bot or abusive, training on a manually labelled subset."""
    dataset = Dataset(spark, data_dir)
    return reviews.predict_verdicts(
        dataset.transactions, dataset.receipts, dataset.reviews
    )
