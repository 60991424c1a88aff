"""Model fitting and scoring with MLlib estimators inside pipelines.

* Linear regression uses the normal-equation solver: one distributed pass
  aggregates the Gram matrix and the solve happens on a tiny matrix.
* Logistic regression is unregularised maximum likelihood by L-BFGS; each
  iteration is one distributed gradient aggregate.
* Random forests grow trees from distributed split histograms.

A pipeline always carries its feature steps (assembler, encoders, scaler),
so a saved model scores raw rows the same way after loading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def assembler(features: Sequence[str], output: str = "features") -> VectorAssembler:
    """Pack numeric columns, in order, into a vector; a NULL value fails the job."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def linear_pipeline(features: Sequence[str], label: str, pre: Sequence = ()) -> Pipeline:
    """Ordinary least squares with intercept, no regularisation."""
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          regParam=0.0, elasticNetParam=0.0, solver="normal", fitIntercept=True)
    return Pipeline(stages=[*pre, assembler(features), lr])


def logistic_pipeline(features: Sequence[str], label: str, pre: Sequence = (), tol: float = 1e-10,
                      max_iter: int = 500) -> Pipeline:
    """Unregularised binary logistic regression (maximum likelihood) with intercept.

    Features are standardised internally for the optimiser and the
    coefficients are reported on the original scale.
    """
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                            maxIter=max_iter, tol=tol, fitIntercept=True, family="binomial")
    return Pipeline(stages=[*pre, assembler(features), lr])


def penalised_logistic(strength: float) -> LogisticRegression:
    """Logistic regression with a ridge penalty on the standardised coefficients; the intercept is free."""
    return LogisticRegression(regParam=strength, elasticNetParam=0.0, standardization=True, maxIter=500, tol=1e-10,
                              family="binomial")


def forest_classifier_pipeline(features: Sequence[str], label: str, pre: Sequence = (), trees: int = 20,
                               depth: int = 5, seed: int = 42, max_bins: int = 32) -> Pipeline:
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth,
                                seed=seed, maxBins=max_bins)
    return Pipeline(stages=[*pre, assembler(features), rf])


def forest_regressor_pipeline(features: Sequence[str], label: str, pre: Sequence = (), trees: int = 100,
                              depth: int = 10, seed: int = 42, max_bins: int = 32,
                              subset: str = "all") -> Pipeline:
    rf = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth,
                               seed=seed, maxBins=max_bins, featureSubsetStrategy=subset, maxMemoryInMB=1024,
                               cacheNodeIds=True)
    return Pipeline(stages=[*pre, assembler(features), rf])


def forest_tasks(spark: SparkSession) -> int:
    """How many tasks a forest's training rows should be spread over: one for each core.

    A forest is heavy on CPU for its bytes, so fewer tasks would leave cores
    idle.  At every level each task sends the split statistics of all open
    nodes, hundreds of MB for a large forest whatever its share of the rows,
    so more tasks only add to that.
    """
    return spark.sparkContext.defaultParallelism


def coefficient_table(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """(term, coefficient) pairs of the last (linear) stage, intercept first."""
    last = model.stages[-1]
    coefs = last.coefficients.toArray().tolist()
    return [("intercept", float(last.intercept))] + [(f, float(c)) for f, c in zip(features, coefs)]


def probability_columns(df: DataFrame, names: Sequence[str], col: str = "probability") -> DataFrame:
    """Unpack a probability vector into one double column per class."""
    arr = vector_to_array(F.col(col))
    return df.withColumns({n: arr[i] for i, n in enumerate(names)})
