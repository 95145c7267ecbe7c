"""Shared supervised learning helpers: time-based split, out-of-fold features and model fitting."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmill import scratch
from blockmill.operators.frames import lookup_join, summarise

_TRAINING_PERCENT = 80
_NUM_FOLDS = 5
_RIDGE_PENALTY = 1e-4


def split_by_time(examples: DataFrame) -> DataFrame:
    """Materialise the examples and add a `fold` number and a `held_out` flag.

    Examples in the last 20% of the time range are held out.
    """
    stored, (earliest, latest) = scratch.store_and_observe(
        examples.selectExpr("*", f"pmod(xxhash64(hash), {_NUM_FOLDS}) AS fold"),
        "array(min(unix_micros(datetime)), max(unix_micros(datetime)))",
    )
    cutoff = (
        0
        if earliest is None
        else earliest + (latest - earliest) * _TRAINING_PERCENT // 100
    )
    return stored.selectExpr("*", f"unix_micros(datetime) > {cutoff} AS held_out")


def training_mean_sql(examples: DataFrame, expr: str) -> str:
    """Return the mean of `expr` over the training examples as a SQL literal."""
    mean = (
        examples.filter("NOT held_out")
        .selectExpr(f"coalesce(avg({expr}), 0D)")
        .first()[0]
    )
    return f"{mean}D"


def with_out_of_fold_stats(
    df: DataFrame, examples: DataFrame, keys: Sequence[str], **expressions: str
) -> DataFrame:
    """Add each expression's per-key `<name>_sum` and `<name>_count` over the training examples.

    A training example's own fold is excluded from its statistics to prevent target leakage.
    """
    fold_aggregates = {
        f"{name}_{function}": ", ".join(
            f"coalesce({function}(IF(fold = {fold}, {expr}, NULL)), 0)"
            for fold in range(_NUM_FOLDS)
        )
        for name, expr in expressions.items()
        for function in ("sum", "count")
    }
    fold_arrays = {name: f"array({sql})" for name, sql in fold_aggregates.items()}
    fold_stats = summarise(examples.filter("NOT held_out"), keys, **fold_arrays)

    def out_of_fold_sql(name: str) -> str:
        terms = (
            f"IF(held_out OR fold != {fold}, {name}[{fold}], 0)"
            for fold in range(_NUM_FOLDS)
        )
        return f"coalesce({' + '.join(terms)}, 0) AS {name}"

    return lookup_join(df, fold_stats, keys).selectExpr(
        *df.columns, *map(out_of_fold_sql, fold_aggregates)
    )


def smoothed_mean_sql(name: str, prior: str, prior_weight: float) -> str:
    """Return SQL for a mean smoothed towards `prior` with `prior_weight` pseudo-observations."""
    return f"(({name}_sum + {prior_weight}D * ({prior})) / ({name}_count + {prior_weight}D))"


def fit_linear(examples: DataFrame, label: str, features: Sequence[str]) -> str:
    """Fit a ridge regression on the training examples, and return its prediction as SQL."""
    training = _build_training_set(examples, label, features)
    min_label, max_label = training.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return f"{min_label or 0.0}D"
    regression = LinearRegression(
        regParam=_RIDGE_PENALTY * (max_label - min_label), solver="normal"
    )
    return _linear_predictor_sql(regression.fit(training), features)


def fit_logistic(examples: DataFrame, label: str, features: Sequence[str]) -> str:
    """Fit a logistic regression on the training examples, and return its probability as SQL."""
    training = _build_training_set(examples, label, features)
    positive_count, row_count = training.selectExpr(
        "count_if(label = 1)", "count(*)"
    ).first()
    if positive_count in (0, row_count):
        return f"{(positive_count + 1) / (row_count + 2)}D"
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(training)
    return f"1 / (1 + exp(-{_linear_predictor_sql(model, features)}))"


def _build_training_set(
    examples: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    vector = array_to_vector(
        F.expr(f"CAST(array({', '.join(features)}) AS array<double>)")
    )
    training = examples.filter("NOT held_out")
    return training.select(
        F.expr(f"double({label}) AS label"), vector.alias("features")
    )


def _linear_predictor_sql(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> str:
    weighted_features = zip(
        model.coefficients.toArray().tolist(), features, strict=True
    )
    terms = (f"{weight}D * ({feature})" for weight, feature in weighted_features)
    return f"({model.intercept}D + {' + '.join(terms)})"
