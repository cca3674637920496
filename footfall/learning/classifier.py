"""Logistic regression classifier shared by the supervised models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from footfall.storage.scratch import materialize


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    If either class is missing from the examples, no model is fitted and a constant is returned.
    """
    train_df = materialize(
        examples.select(
            array(*features).alias("values"), col(label_col).cast("int").alias("label")
        )
    )
    n_total, n_positive = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    if n_positive in (0, n_total):
        return lit((n_positive + 1) / (n_total + 2))
    vectors_df = train_df.select(
        "label", array_to_vector(col("values")).alias("features")
    )
    model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(vectors_df)
    terms = [
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
