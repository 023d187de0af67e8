"""Linear regression that returns a column expression, so that prediction needs no UDF."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Just enough regularization to keep the fit solvable with constant or collinear features.
_RIDGE_PENALTY = 1e-4


def fit_linear(
    df: DataFrame, features: Sequence[Column], label_col: str, default: Column
) -> Column:
    """Fit ``label_col`` and return the prediction expression, or ``default`` if ``df`` is empty."""
    if df.isEmpty():
        return default
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    train_df = df.select(
        vector.alias("features"), F.col(label_col).cast("double").alias("label")
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train_df)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, F.lit(model.intercept))
