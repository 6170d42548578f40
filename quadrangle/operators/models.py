"""Linear regression on numeric columns using Spark ML."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit


def fit_linear_regression(
    training_df: DataFrame, features: Sequence[str], label: str, reg_param: float = 0.0
) -> Column:
    """Fit least squares with an intercept, and return the expression that predicts ``label``.

    ``features`` are non-null SQL expressions. ``reg_param`` is the L2 regularization strength.
    The prediction is null if the training set is empty.
    """
    if training_df.isEmpty():
        return lit(None).cast("double")
    feature_exprs = [f"double({feature})" for feature in features]
    assembled_df = training_df.select(
        array_to_vector(expr(f"array({', '.join(feature_exprs)})")).alias("features"),
        col(label).alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=reg_param).fit(assembled_df)
    terms = [
        f"{float(weight)!r}D * {x}"
        for weight, x in zip(model.coefficients, feature_exprs)
    ]
    return expr(" + ".join(terms)) + model.intercept
