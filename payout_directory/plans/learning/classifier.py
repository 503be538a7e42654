"""Shared logistic regression training and scoring."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Training must converge before this iteration limit; reaching it raises an error.
MAX_ITERATIONS = 1000


def with_score(df: DataFrame, training: DataFrame, l2_penalty: float) -> DataFrame:
    """Fit a logistic regression on ``training`` and add ``score``, the probability of label 1, to ``df``.

    Both DataFrames need a ``features`` vector; ``training`` also needs ``label`` and ``weight``. ``l2_penalty``
    is measured in examples and divided by the total training weight to give ``regParam``. If either class is
    missing, no model is fitted and every row gets the Laplace-smoothed positive rate.
    """
    total_weight, positive_weight = training.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(sum(weight * label), 0)"
    ).first()
    if positive_weight in (0, total_weight):
        return df.withColumn("score", F.lit((positive_weight + 1) / (total_weight + 2)))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / total_weight,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(training)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the model did not converge in {MAX_ITERATIONS} iterations")
    predictions = model.transform(df)
    return predictions.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )
