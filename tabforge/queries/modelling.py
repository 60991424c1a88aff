"""Model fitting and scoring queries.

Rows with a missing feature or label are dropped first; splits use the
seeded key hash (test when the key's draw is >= 80), so they do not depend
on partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.features import frequency_indexer
from tabforge.operators.models import (
    coefficient_table,
    forest_classifier_pipeline,
    forest_regressor_pipeline,
    forest_tasks,
    linear_pipeline,
    logistic_pipeline,
    probability_columns,
)
from tabforge.operators.split import weighted_split
from tabforge.session import scratch_path
from tabforge.sources import model_store
from tabforge.sources.tables import TUMOR_FEATURES, load_table

FISH_FEATURES = ["category", "length1", "length2", "length3", "height", "width"]
LOAN_FEATURES = ["income", "age", "loan", "loan_to_income"]


def complete(cols: list[str], df: DataFrame) -> Column:
    """TRUE when none of ``cols`` is NULL (or NaN for floating columns)."""
    conds = []
    for c in cols:
        cond = F.col(c).isNotNull()
        if df.schema[c].dataType.simpleString() in ("double", "float"):
            cond = cond & ~F.isnan(c)
        conds.append(cond)
    return reduce(lambda a, b: a & b, conds)


def _parlour(spark: SparkSession, table_dir: str) -> DataFrame:
    days = load_table(spark, table_dir, "parlour_days").select("reading_id", "temperature", "revenue")
    return days.where(complete(["temperature", "revenue"], days))


def _with_part(df: DataFrame, key: str) -> DataFrame:
    return weighted_split(df, key, seed=42, test_percent=20)


def linear_fit_simple(spark: SparkSession, table_dir: str) -> DataFrame:
    """Least-squares line of parlour revenue on temperature: slope, intercept, rows used."""
    days = _parlour(spark, table_dir)
    model = linear_pipeline(["temperature"], "revenue").fit(days)
    lr = model.stages[-1]
    n = lr.summary.numInstances
    return spark.createDataFrame([(float(lr.coefficients[0]), float(lr.intercept), int(n))],
                                 "slope double, intercept double, n_rows bigint")


REVENUE_LINE_SQL = """
SELECT regr_slope(revenue, temperature) AS slope, regr_intercept(revenue, temperature) AS intercept,
       CAST(count(*) AS BIGINT) AS n_rows
FROM parlour_days
WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND revenue IS NOT NULL AND NOT isnan(revenue)
"""


def linear_fit_multiple(spark: SparkSession, table_dir: str) -> DataFrame:
    """Least-squares fit of fish weight on six measurements: one row per term."""
    fish = load_table(spark, table_dir, "fish_catch")
    fish = fish.where(complete(["weight", *FISH_FEATURES], fish))
    model = linear_pipeline(FISH_FEATURES, "weight").fit(fish)
    return spark.createDataFrame(coefficient_table(model, FISH_FEATURES), "term string, coefficient double")


def _revenue_train_test(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    days = _with_part(_parlour(spark, table_dir), "reading_id")
    return days.where(F.col("part") == "train"), days.where(F.col("part") == "test")


def linear_predict(spark: SparkSession, table_dir: str) -> DataFrame:
    """Held-out parlour days scored by a revenue line fitted on the training days."""
    train, test = _revenue_train_test(spark, table_dir)
    model = linear_pipeline(["temperature"], "revenue").fit(train)
    return model.transform(test).select("reading_id", "temperature", "revenue", "prediction")


_PARLOUR_SPLIT_SQL = """
WITH d AS (SELECT reading_id, temperature, revenue,
                  CASE WHEN ('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT % 100 >= 80
                       THEN 'test' ELSE 'train' END AS part
           FROM parlour_days
           WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND revenue IS NOT NULL AND NOT isnan(revenue)),
     f AS (SELECT regr_slope(revenue, temperature) AS a, regr_intercept(revenue, temperature) AS b
           FROM d WHERE part = 'train')
"""

HELD_OUT_REVENUE_PREDICTIONS_SQL = _PARLOUR_SPLIT_SQL + """
SELECT reading_id, temperature, revenue, a * temperature + b AS prediction FROM d, f WHERE part = 'test'
"""


def model_save_roundtrip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit the revenue line with its feature steps, save it to a new folder, reload and score again."""
    train, test = _revenue_train_test(spark, table_dir)
    model = linear_pipeline(["temperature"], "revenue").fit(train)
    path = model_store.save_new(model, scratch_path(spark, "revenue-model"))
    reloaded = model_store.load(path)
    first = model.transform(test).select("reading_id", "prediction")
    again = reloaded.transform(test).select("reading_id", F.col("prediction").alias("reloaded_prediction"))
    return first.join(again, "reading_id")


REVENUE_MODEL_ROUNDTRIP_SQL = _PARLOUR_SPLIT_SQL + """
SELECT reading_id, a * temperature + b AS prediction, a * temperature + b AS reloaded_prediction
FROM d, f WHERE part = 'test'
"""


def _loans_complete(spark: SparkSession, table_dir: str) -> DataFrame:
    loans = load_table(spark, table_dir, "loan_applications")
    return loans.where(complete([*LOAN_FEATURES, "defaulted"], loans)).withColumn(
        "label", F.col("defaulted").cast("double"))


def logistic_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Unregularised logistic regression of default on the four loan features: one row per term."""
    loans = _loans_complete(spark, table_dir)
    model = logistic_pipeline(LOAN_FEATURES, "label").fit(loans)
    n = model.stages[-1].summary.predictions.count()
    rows = [(t, c, n) for t, c in coefficient_table(model, LOAN_FEATURES)]
    return spark.createDataFrame(rows, "term string, coefficient double, n_rows bigint")


def logistic_predict(spark: SparkSession, table_dir: str) -> DataFrame:
    """Held-out applications scored by a logistic default model: margin, probability, class."""
    loans = _with_part(_loans_complete(spark, table_dir), "application_id")
    model = logistic_pipeline(LOAN_FEATURES, "label").fit(loans.where(F.col("part") == "train"))
    scored = model.transform(loans.where(F.col("part") == "test"))
    return scored.select(
        "application_id", vector_to_array("rawPrediction")[1].alias("margin"),
        vector_to_array("probability")[1].alias("probability"),
        (vector_to_array("probability")[1] > 0.5).cast("int").alias("prediction"))


# Least number of rows in a leaf that the diagnosis forest may choose from, and the folds it is chosen on.
LEAF_ROWS = [1, 5, 25]
FOLDS = 3


def forest_classify(spark: SparkSession, table_dir: str) -> DataFrame:
    """Random forest (20 trees, depth 5) of biopsy diagnosis; held-out class and probabilities.

    How many rows a leaf needs is chosen by cross-validation on the training
    rows, so that a small table gives coarser trees.
    """
    biopsies = load_table(spark, table_dir, "tumor_biopsies").drop("unnamed_32")
    biopsies = _with_part(biopsies.where(complete(TUMOR_FEATURES, biopsies)), "id")
    train = biopsies.where(F.col("part") == "train")
    indexer = frequency_indexer(["diagnosis"], ["label"], handle_invalid="keep").fit(train)
    labels = indexer.labelsArray[0]
    forest = forest_classifier_pipeline(TUMOR_FEATURES, "label", pre=[indexer], trees=20, depth=5)
    settings = ParamGridBuilder().addGrid(forest.getStages()[-1].minInstancesPerNode, LEAF_ROWS).build()
    model = CrossValidator(estimator=forest, estimatorParamMaps=settings, numFolds=FOLDS, foldCol="fold",
                           evaluator=MulticlassClassificationEvaluator(metricName="logLoss"), parallelism=len(settings)
                           ).fit(train.withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int"))).bestModel
    scored = model.transform(biopsies.where(F.col("part") == "test"))
    names = [f"_p{i}" for i in range(len(labels))]
    scored = probability_columns(scored, names)
    prob = {lab: F.col(n) for lab, n in zip(labels, names)}
    predicted = F.element_at(F.array(*[F.lit(v) for v in labels]), F.col("prediction").cast("int") + 1)
    return scored.select("id", "diagnosis", predicted.alias("predicted"),
                         prob.get("B", F.lit(0.0)).alias("probability_b"),
                         prob.get("M", F.lit(0.0)).alias("probability_m"))


def forest_regress(spark: SparkSession, table_dir: str) -> DataFrame:
    """Random forest (100 trees, depth 10, fixed seed) of fish weight; held-out predictions."""
    fish = load_table(spark, table_dir, "fish_catch")
    fish = _with_part(fish.where(complete(["weight", *FISH_FEATURES], fish)), "catch_id")
    train = fish.where(F.col("part") == "train").repartition(forest_tasks(spark), "catch_id")
    model = forest_regressor_pipeline(FISH_FEATURES, "weight", trees=100, depth=10, seed=42).fit(train)
    return model.transform(fish.where(F.col("part") == "test")).select("catch_id", "weight", "prediction")
