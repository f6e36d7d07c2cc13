"""The models' solvers stop when they have converged, and their results say how long that took."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fits take about a hundred iterations. Reaching this limit is an error, never a result.
SAFETY_LIMIT = 5000

# Every iteration is a job, which with smaller tasks is all scheduling and sending of gradients.
EXAMPLES_PER_TASK = 100_000


class NotConverged(ArithmeticError):
    """A solver was still moving when it reached the safety limit."""


def fit_to_convergence(estimator, examples: DataFrame, rows: int) -> tuple:
    """An iterative estimator's model of ``rows`` examples, and the iterations that it took."""
    shares = examples.repartition(rows // EXAMPLES_PER_TASK + 1)
    model = estimator.setMaxIter(SAFETY_LIMIT).fit(shares)
    iterations = model.summary.totalIterations
    if iterations >= SAFETY_LIMIT:
        raise NotConverged(
            f"{type(estimator).__name__} needs over {SAFETY_LIMIT} iterations."
        )
    return model, iterations


def with_iterations(predictions: DataFrame, column: str, iterations: int) -> DataFrame:
    """Note the iterations in the predicted column's metadata, which Parquet keeps."""
    return predictions.withMetadata(column, {"iterations": iterations})


def get_iterations(predictions: DataFrame, column: str) -> Column:
    """What ``with_iterations`` noted, as a literal."""
    return F.lit(predictions.schema[column].metadata.get("iterations")).cast("int")
