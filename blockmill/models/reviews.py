"""Classify senders using manual review verdicts as training labels."""

from pyspark.sql import DataFrame

from blockmill import scratch
from blockmill.models.senders import SIGNALS, build_sender_features
from blockmill.models.training import fit_logistic
from blockmill.operators.frames import summarise

_NUM_FOLDS = 5


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest `verdict` for each `sender`, if it is 'normal', 'bot' or 'abuse'.

    Senders whose latest verdict is unsure, null or any other value are excluded.
    """
    sender_reviews = reviews.selectExpr(
        "lower(address) AS sender", "label_id", "verdict"
    )
    latest = summarise(sender_reviews, ["sender"], verdict="max_by(verdict, label_id)")
    return latest.filter("verdict IN ('normal', 'bot', 'abuse')")


def predict_verdicts(
    transactions: DataFrame, receipts: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Predict each sender's bot and abuse probabilities and most likely verdict.

    Each probability comes from a logistic regression on behavioural features. One fifth of senders,
    selected by a CRC32 of the address, are `held_out`: their `verdict` is included in the output
    but excluded from training.
    """
    features_df = build_sender_features(transactions, receipts).join(
        get_latest_verdicts(reviews), "sender", "left"
    )
    held_out_sql = f"crc32(binary(sender)) % {_NUM_FOLDS} = 0 AS held_out"
    senders = scratch.store(features_df.selectExpr("*", held_out_sql))
    examples = senders.filter("verdict IS NOT NULL")
    bot_probability_sql, abuse_probability_sql = (
        fit_logistic(examples, f"verdict = '{verdict}'", list(SIGNALS))
        for verdict in ("bot", "abuse")
    )
    return senders.selectExpr(
        "sender",
        "transactions",
        "verdict",
        "held_out",
        f"{bot_probability_sql} AS bot_probability",
        f"{abuse_probability_sql} AS abuse_probability",
        """CASE WHEN greatest(bot_probability, abuse_probability) <= 0.5 THEN 'normal'
                WHEN bot_probability >= abuse_probability THEN 'bot'
                ELSE 'abuse' END AS predicted""",
    )
