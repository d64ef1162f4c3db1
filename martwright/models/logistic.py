"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from martwright.operators.reshape import explode_records

# Regularisation strength as an equivalent row count. Prevents overconfident predictions on tiny samples.
PENALTY_ROWS = 2
MAX_ITERATIONS = 500


def fit_probability(
    counts: DataFrame, features: Sequence[str], fallback: Column
) -> Column:
    """Fit a logistic regression and return the positive-class probability as a column expression.

    ``counts`` is a materialized table of numeric ``features`` with positive (``hits``) and negative (``misses``)
    counts. Identical examples are pre-aggregated, so each optimiser pass reads far fewer rows than the fact table
    has. Returns ``fallback`` if either class has no examples.

    An expression scores rows inside generated code. The fitted model would use a UDF, and on Spark 4.1 can't
    be sent to executors at all once the session has used an ``Observation``.
    """
    positives, negatives = counts.agg(F.sum("hits"), F.sum("misses")).first()
    if not positives or not negatives:
        return fallback
    examples = counts.select(
        array_to_vector(array(*features)).alias("features"),
        explode_records(
            [{"label": 1, "weight": col("hits")}, {"label": 0, "weight": col("misses")}]
        ),
    )
    reg_param = PENALTY_ROWS / (positives + negatives)
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, maxIter=MAX_ITERATIONS, tol=1e-5
    )
    model = estimator.fit(examples.where(col("weight") > 0))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The regression did not converge in {MAX_ITERATIONS} iterations"
        )
    terms = [
        float(weight) * col(name)
        for name, weight in zip(features, model.coefficients, strict=True)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
