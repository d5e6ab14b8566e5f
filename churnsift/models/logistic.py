"""Ridge logistic regression by Newton's method, for precise coefficients on a few features.

Each iteration is one aggregation over the table, and about six iterations reach full precision. The
quasi-Newton solver in ``pyspark.ml`` needs several times as many scans and stops at about seven
digits, which is better suited to prediction than to reporting coefficients.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, lit, log1p

MAX_ITERATIONS = 100
# Convergence is quadratic, so the remaining error is roughly the square of this step size.
STEP_TOLERANCE = 1e-6
# Loss increases below this are treated as floating-point noise rather than overshooting.
LOSS_TOLERANCE = 1e-9


def fit_logistic(
    df: DataFrame, label: str, features: Sequence[str], penalty: float
) -> np.ndarray:
    """Return the fitted intercept and coefficients. The 0/1 label must contain both classes.

    Minimises the mean log loss plus ``penalty`` times the sum of squared feature coefficients.
    """
    ridge = np.diag([0.0] + [2 * penalty] * len(features))
    weights = step = np.zeros(len(features) + 1)
    best_loss = math.inf
    for _ in range(MAX_ITERATIONS):
        candidate = weights - step
        loss, gradient, hessian = _derivatives(df, label, features, candidate)
        loss += candidate @ ridge @ candidate / 2
        if loss > best_loss + LOSS_TOLERANCE:
            step = step / 2
            continue
        weights, best_loss = candidate, loss
        step = np.linalg.solve(hessian + ridge, gradient + ridge @ weights)
        if np.abs(step).max() < STEP_TOLERANCE:
            return weights - step
    raise ArithmeticError(f"the regression did not converge in {MAX_ITERATIONS} steps")


def _derivatives(
    df: DataFrame, label: str, features: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, its gradient and its Hessian at ``weights``."""
    inputs = [lit(1.0), *map(col, features)]
    target = col(label)
    margin = col("_margin")
    probability = col("_risk")
    loss = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - target * margin
    error = probability - target
    variance = probability * (1 - probability)
    rows, columns = np.triu_indices(len(inputs))
    summands = [
        loss,
        *(error * value for value in inputs),
        *(
            variance * inputs[row] * inputs[column]
            for row, column in zip(rows, columns)
        ),
    ]
    n, *sums = (
        df.withColumn(
            "_margin", sum(value * w for value, w in zip(inputs, weights.tolist()))
        )
        .withColumn("_risk", 1 / (1 + exp(-margin)))
        .agg(count("*"), *map(F.sum, summands))
        .first()
    )
    (mean_loss,), gradient, upper_triangle = np.split(
        np.array(sums) / n, [1, 1 + len(inputs)]
    )
    hessian = np.zeros((len(inputs), len(inputs)))
    hessian[rows, columns] = hessian[columns, rows] = upper_triangle
    return mean_loss, gradient, hessian
