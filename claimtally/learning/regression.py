"""Ridge regression on token counts, and model persistence helpers."""

import posixpath

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, stddev_pop

_MAX_VOCAB_SIZE = 2**31 - 1
_TOLERANCE = 1e-9


class ConvergenceError(RuntimeError):
    """Raised when a model does not converge within the iteration limit."""


def fit_token_ridge(
    examples: DataFrame, penalty: float, max_iterations: int = 2000
) -> PipelineModel:
    """Fit a ridge regression, with intercept, of ``label`` on the counts of each row's ``tokens``.

    L-BFGS minimizes the sum of squared errors plus ``penalty`` times the sum of squared weights. The pipeline
    stages are the count vectorizer and the regression. Both are held in memory, so tokens must come from bounded
    code sets rather than IDs whose cardinality grows with the data.
    """
    row_count, label_stddev = examples.agg(count("*"), stddev_pop("label")).first()
    vectorizer = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    ).fit(examples)
    regression = LinearRegression(
        # Rescale because MLlib averages the squared errors and divides its penalty by the label's standard deviation.
        regParam=penalty * label_stddev / row_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=max_iterations,
        tol=_TOLERANCE,
    ).fit(vectorizer.transform(examples))
    if regression.summary.totalIterations >= max_iterations:
        raise ConvergenceError(
            f"The ridge regression did not converge in {max_iterations} iterations"
        )
    return PipelineModel([vectorizer, regression])


def save_model(model: PipelineModel, out_dir: str, name: str) -> None:
    """Save ``model`` as ``name`` in ``out_dir``, overwriting any existing version."""
    model.write().overwrite().save(posixpath.join(out_dir, f"{name}.model"))


def load_model(out_dir: str, name: str) -> PipelineModel:
    """Load a model saved by :func:`save_model`."""
    return PipelineModel.load(posixpath.join(out_dir, f"{name}.model"))
