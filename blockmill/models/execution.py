"""Predict transaction outcomes from information available before execution.

Features come from the transaction's own columns and from the receipts of training examples.
"""

from pyspark.sql import DataFrame

from blockmill import scratch
from blockmill.analytics.columns import HAS_CALL_DATA, SELECTOR, SENDER
from blockmill.models import training
from blockmill.models.training import smoothed_mean_sql, with_out_of_fold_stats
from blockmill.operators.frames import deduplicate_by_key

_METHOD_KEY = ["contract", "selector"]


def failure_probabilities(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Predict the failure probability of each executed transaction.

    The main predictors are the historical failure rates of the contract, method and sender, and
    whether the gas limit is below the method's typical usage.
    """
    examples = _build_examples(transactions, receipts)
    failed = "int(NOT status)"
    log_gas_used = "IF(status, ln(gas_used), NULL)"
    df = with_out_of_fold_stats(
        examples, examples, _METHOD_KEY, method_failed=failed, method_gas=log_gas_used
    )
    df = with_out_of_fold_stats(
        df, examples, ["selector"], selector_failed=failed, selector_gas=log_gas_used
    )
    df = with_out_of_fold_stats(
        df, examples, ["contract", "is_call"], contract_failed=failed
    )
    df = with_out_of_fold_stats(
        df, examples, ["sender", "is_call"], sender_failed=failed
    )

    base_rate = f"IF(is_call, {training.training_mean_sql(examples.filter('is_call'), failed)}, 0D)"
    selector_rate = smoothed_mean_sql("selector_failed", base_rate, 20)
    contract_rate = smoothed_mean_sql("contract_failed", selector_rate, 4)
    rates = {
        "selector_odds": selector_rate,
        "contract_odds": contract_rate,
        "method_odds": smoothed_mean_sql("method_failed", contract_rate, 8),
        "sender_odds": smoothed_mean_sql("sender_failed", base_rate, 20),
    }
    expected_log_gas = smoothed_mean_sql(
        "method_gas", smoothed_mean_sql("selector_gas", "log_gas", 0.1), 0.2
    )
    features_df = scratch.store(
        df.selectExpr(
            "hash",
            "held_out",
            "NOT status AS failed",
            "int(is_call) AS calls_code",
            f"int(is_call) / (1 + exp(12 * (log_gas - {expected_log_gas}))) AS starved",
            *(
                f"ln((0.001 + {rate}) / (1.001 - {rate})) AS {name}"
                for name, rate in rates.items()
            ),
        )
    )
    probability_sql = training.fit_logistic(
        features_df, "failed", ["calls_code", "starved", *rates]
    )
    return features_df.selectExpr(
        "hash", "held_out", "failed", f"{probability_sql} AS failure_probability"
    )


def gas_estimates(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Predict the gas used by each successful call or contract creation.

    Log gas usage is regressed on the method's historical usage. For methods with little history,
    the model relies more on the sender's gas limit and the input size.
    """
    successful_receipts = receipts.filter("status AND gas_used > 0")
    examples = _build_examples(transactions.filter(HAS_CALL_DATA), successful_receipts)
    log_gas_used = "ln(gas_used)"
    df = with_out_of_fold_stats(
        examples, examples, _METHOD_KEY, method_gas=log_gas_used
    )
    df = with_out_of_fold_stats(df, examples, ["selector"], selector_gas=log_gas_used)
    selector_mean = smoothed_mean_sql(
        "selector_gas", training.training_mean_sql(examples, log_gas_used), 0.5
    )
    features_df = scratch.store(
        df.selectExpr(
            "hash",
            "held_out",
            "gas_used",
            "log_gas",
            "log_input",
            "int(contract = '') AS creates",
            f"{smoothed_mean_sql('method_gas', selector_mean, 0.1)} AS usual",
            "1 / (1 + 10 * method_gas_count) AS novelty",
        )
    )
    feature_exprs = [
        "usual",
        "novelty",
        "creates",
        "creates * log_input",
        # Cap the headroom: a limit far above typical usage is a wallet default with no signal.
        "least(log_gas - usual, 0.5D)",
        "least(log_gas - usual, 1D) * novelty",
        "least(log_gas - usual, 1D) * creates",
    ]
    log_prediction_sql = training.fit_linear(features_df, log_gas_used, feature_exprs)
    clipped_gas_sql = f"exp(greatest(least({log_prediction_sql}, log_gas), 0D))"
    return features_df.selectExpr(
        "hash", "held_out", "gas_used", f"{clipped_gas_sql} AS predicted_gas"
    )


def _build_examples(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Join deduplicated transactions to their outcomes and apply a time-based holdout split.

    Contract creations all use an empty string for `contract` and `selector`.
    """
    unique_transactions = deduplicate_by_key(
        transactions,
        "hash",
        "datetime",
        SENDER,
        "coalesce(lower(to_address), '') AS contract",
        f"IF(to_address IS NULL, '', {SELECTOR}) AS selector",
        f"{HAS_CALL_DATA} AS is_call",
        "log1p(gas) AS log_gas",
        "log1p(length(input)) AS log_input",
    )
    outcomes = deduplicate_by_key(receipts, "transaction_hash", "status", "gas_used")
    executed = unique_transactions.join(
        outcomes.withColumnRenamed("transaction_hash", "hash"), "hash"
    )
    return training.split_by_time(executed)
