"""Convergence checks for Spark's iterative estimators, which stop silently at ``maxIter``."""

from pyspark.ml import Estimator, Model
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

# Safety limit only; our models converge within a tenth of this many iterations.
MAX_ITERATIONS = 2000


def fit_to_convergence(estimator: Estimator, examples: DataFrame) -> Model:
    """Fit the estimator, raising ``ArithmeticError`` if it does not converge to its tolerance."""
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(examples)
    summary = model.summary
    n_iter = (
        summary.numIter if isinstance(estimator, KMeans) else summary.totalIterations
    )
    if n_iter >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"{type(estimator).__name__} did not converge in {n_iter} iterations"
        )
    return model
