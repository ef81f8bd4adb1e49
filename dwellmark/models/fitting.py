"""Linear models on numeric columns. A fitted model is a column expression, so scoring is a plain projection."""

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

# L2 penalty. It is divided by the row count, so regularisation weakens as the training set grows.
RIDGE_PENALTY = 5.0


def assemble_features(df: DataFrame, feature_cols: Iterable[str]) -> DataFrame:
    """Add the ``features`` vector column that Spark ML estimators expect."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def fit_logistic_regression(train_df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Fit a logistic regression and return an expression for the probability that ``label`` is 1.

    Falls back to the Laplace-smoothed positive rate if the training set does not contain both classes.
    """
    num_rows, num_positives = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    model = LogisticRegression(regParam=RIDGE_PENALTY / num_rows, tol=1e-5).fit(
        assemble_features(train_df, feature_cols)
    )
    return 1 / (
        1
        + exp(
            -_build_linear_predictor(model.intercept, model.coefficients, feature_cols)
        )
    )


def fit_ridge_regression(train_df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Fit a ridge regression in a single pass and return an expression for the predicted ``label``.

    Falls back to the label's value if it is constant, or to 0 if there are no labels.
    """
    num_rows, min_label, max_label = train_df.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    model = LinearRegression(regParam=RIDGE_PENALTY / num_rows, solver="normal").fit(
        assemble_features(train_df, feature_cols)
    )
    return _build_linear_predictor(model.intercept, model.coefficients, feature_cols)


def _build_linear_predictor(
    intercept: float, weights: Iterable[float], feature_cols: Sequence[str]
) -> Column:
    return sum(
        (col(name) * float(weight) for name, weight in zip(feature_cols, weights)),
        lit(intercept),
    )
