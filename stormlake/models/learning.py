"""Fit MLlib linear models on a DataFrame and return them as SQL expressions.

A model in this form is evaluated in Spark's generated code and works for both batch and streaming queries.
Features are also SQL expressions, and must be finite during both training and inference.
"""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_linear(
    train_df: DataFrame,
    features: Sequence[str],
    target: str,
    ridge: float,
    fallback: str,
) -> str:
    """Fit a single-pass ridge regression of ``target`` on ``features``; return ``fallback`` if there are no rows."""
    count, stddev, mean = _summarize_target(train_df, target)
    if not count:
        return fallback
    if not stddev:
        return f"{mean!r}D"
    # MLlib divides the penalty by the target's standard deviation; multiply it back to keep it scale-invariant.
    model = LinearRegression(regParam=ridge * stddev, solver="normal").fit(
        _assemble_training_data(train_df, features, target)
    )
    return _linear_predictor_sql(model.intercept, model.coefficients, features)


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], target: str, ridge: float
) -> str:
    """Fit a logistic regression and return a SQL expression for the probability of the boolean ``target``.

    If the training data does not contain both classes, return the Laplace-smoothed positive rate.
    """
    count, stddev, positive_rate = _summarize_target(train_df, f"int({target})")
    if not stddev:
        return f"{(count * (positive_rate or 0) + 1) / (count + 2)!r}D"
    estimator = LogisticRegression(regParam=ridge, maxIter=50, tol=1e-4)
    model = estimator.fit(_assemble_training_data(train_df, features, target))
    return f"(1 / (1 + exp(-{_linear_predictor_sql(model.intercept, model.coefficients, features)})))"


def clamp(value: str, lower: float, upper: float) -> str:
    """Return SQL that clamps ``value`` to the bounds so outliers cannot distort a model. Nulls are preserved."""
    return (
        f"if({value} IS NULL, NULL, least(greatest(double({value}), {lower}), {upper}))"
    )


def _summarize_target(
    df: DataFrame, target: str
) -> tuple[int, float | None, float | None]:
    return df.selectExpr(
        "count(*)", f"stddev_pop({target})", f"avg(double({target}))"
    ).first()


def _assemble_training_data(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    vector = array_to_vector(
        F.expr(f"array({', '.join(f'double({f})' for f in features)})")
    )
    return df.select(vector.alias("features"), F.expr(f"double({target}) AS label"))


def _linear_predictor_sql(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> str:
    if not all(map(math.isfinite, (intercept, *weights))):
        raise ValueError("the fit did not give finite weights")
    terms = (
        f"{float(weight)!r}D * ({feature})"
        for weight, feature in zip(weights, features)
    )
    return f"({' + '.join((f'{intercept!r}D', *terms))})"
