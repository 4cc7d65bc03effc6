"""Supervised models that train on labelled rows and score all rows.

To hold out rows, set their label to null. This excludes them from training and prevents leakage.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.operators.joins import lookup
from tunemill.runtime import materialize

# Minimal ridge penalty to keep the fit solvable with collinear features.
_LINEAR_PENALTY = 1e-6
_LOGISTIC_PENALTY = 0.01

# Cap on each group's weight when estimating the between-group variance.
_MAX_GROUP_WEIGHT = 10


def fit_linear_regression(
    df: DataFrame, label_col: str, features: Sequence[Column], default: float
) -> Column:
    """Fit a linear regression with an intercept and return its prediction column.

    Predicts ``default`` if there are no labelled rows.
    """
    estimator = LinearRegression(solver="normal", regParam=_LINEAR_PENALTY)
    return _linear_score(estimator, df, label_col, features, default)


def fit_logistic_regression(
    df: DataFrame, label_col: str, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return the positive-class probability column.

    Predicts 0.5 if there are no labelled rows.
    """
    estimator = LogisticRegression(family="binomial", regParam=_LOGISTIC_PENALTY)
    return 1 / (1 + F.exp(-_linear_score(estimator, df, label_col, features, 0.0)))


def add_group_effect(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    group_col: str,
    row_id: Sequence[str],
) -> DataFrame:
    """Adjust ``prediction_col`` by the group's mean residual, shrunk towards zero.

    Shrinkage follows a random-effects model, with both variances estimated from the residuals.
    Small groups are shrunk more, and a grouping that explains no variance has no effect. Effects
    are kept in a DataFrame to support any number of groups. ``df`` is scanned twice.
    """
    residual = F.col(label_col) - F.col(prediction_col)
    stats_df = df.groupBy(group_col).agg(
        F.count(label_col).alias("_n"),
        F.sum(residual).alias("_sum"),
        F.sum(residual**2).alias("_squares"),
    )
    stats_df = materialize(stats_df.filter("_n > 0"))

    # The expected product of two distinct residuals in a group is the between-group variance.
    weight_sql = f"least(_n - 1, {_MAX_GROUP_WEIGHT})"
    product_sql = "try_divide(_sum * _sum - _squares, double(_n) * (_n - 1))"
    between_variance, total_variance = stats_df.selectExpr(
        f"try_divide(sum({weight_sql} * {product_sql}), sum({weight_sql}))",
        "sum(_squares) / sum(_n)",
    ).first()
    if not between_variance or between_variance < 0:
        return df
    prior_weight = max(total_variance - between_variance, 0.0) / between_variance
    effects_df = stats_df.select(
        group_col, (F.col("_sum") / (F.col("_n") + prior_weight)).alias("_effect")
    )
    adjusted_prediction = F.col(prediction_col) + F.zeroifnull("_effect")
    return (
        lookup(df, effects_df, [group_col], row_id)
        .withColumn(prediction_col, adjusted_prediction)
        .drop("_effect")
    )


def _linear_score(
    estimator: Estimator,
    df: DataFrame,
    label_col: str,
    features: Sequence[Column],
    default: float,
) -> Column:
    feature_cols = [feature.cast("double") for feature in features]
    training_df = df.filter(F.isnotnull(label_col)).select(
        F.col(label_col).cast("double").alias("label"),
        array_to_vector(F.array(*feature_cols)).alias("features"),
    )
    if training_df.isEmpty():
        return F.lit(default)
    model = estimator.fit(training_df)
    weights = model.coefficients.toArray().tolist()
    return sum(
        (x * w for x, w in zip(feature_cols, weights, strict=True)),
        F.lit(model.intercept),
    )
