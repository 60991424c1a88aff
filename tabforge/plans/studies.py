"""Studies that choose or explain a model: regularisation by cross-validation, what drives a purchase, how many rows do."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.keys import hash_percent, split_part
from tabforge.operators.features import frequency_indexer
from tabforge.operators.models import assembler, forest_classifier_pipeline, penalised_logistic
from tabforge.queries.modelling import complete
from tabforge.session import checkpoint_root, scratch_path
from tabforge.sources import model_store
from tabforge.sources.tables import TUMOR_FEATURES, load_table

STRENGTHS = [0.001, 0.01, 0.1, 1.0]
FOLDS = 5
# Model fits that run at the same time; each is many short jobs.
FITS_AT_ONCE = 8

SURVEY_FEATURES = ["age", "gender", "education", "review"]
REVIEWS = ["Poor", "Average", "Good"]
# Numbers of survey answers to train on, beside all there are.
SAMPLE_SIZES = [30, 100, 300, 1000, 3000, 10000, 30000]
SAMPLES = 5


def cross_validated_areas(rows: DataFrame, strengths: list[float], folds: int = FOLDS
                          ) -> tuple[list[tuple], dict[float, PipelineModel]]:
    """``(strength, mean area, least area, test area)`` for every strength, and the models fitted on all folds.

    ``rows`` has ``features, label, fold``; rows without a fold are the
    test part.  A fold without both classes has no area, nor has one whose
    other folds are empty.
    """
    counts = {(r.fold, r.label): r.n for r in
              rows.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect()}  # two rows for each fold
    scorable = {f for f in {*range(folds), None} if all(counts.get((f, y)) for y in (0.0, 1.0))}
    trainable = lambda left_out: any(f is not None and f != left_out for f, _ in counts)
    # Every distinct score is a threshold of its own, so ties count half.
    area = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", numBins=0)

    def fit(task: tuple[float, int | None]) -> tuple[float | None, object]:
        strength, left_out = task
        if not trainable(left_out):
            return None, None
        inside = F.col("fold").isNotNull() if left_out is None else F.col("fold") != left_out
        model = penalised_logistic(strength).fit(rows.where(inside))
        scored = model.transform(rows.where(F.col("fold").eqNullSafe(F.lit(left_out))))
        return area.evaluate(scored) if left_out in scorable else None, model

    tasks = [(s, f) for s in strengths for f in [*range(folds), None]]
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        found = dict(zip(tasks, pool.map(fit, tasks)))
    result = []
    for s in strengths:
        areas = [found[s, f][0] for f in range(folds) if found[s, f][0] is not None]
        result.append((s, sum(areas) / len(areas) if areas else None, min(areas, default=None), found[s, None][0]))
    return result, {s: found[s, None][1] for s in strengths}


def tumor_diagnosis_tuning(spark: SparkSession, table_dir: str, model_dir: str | None = None) -> DataFrame:
    """Area under the ROC curve of the diagnosis model at four strengths of regularisation; the best model is saved."""
    biopsies = load_table(spark, table_dir, "tumor_biopsies")
    draw = hash_percent("id", 42)
    rows = assembler(TUMOR_FEATURES).transform(biopsies.where(complete(TUMOR_FEATURES, biopsies))).select(
        "features", (F.col("diagnosis") == "M").cast("double").alias("label"),
        F.when(draw < 80, (draw % FOLDS).cast("int")).alias("fold"))
    # All fits read the same few columns: store them once.
    checkpoint_root(spark)
    rows = rows.checkpoint()
    areas, models = cross_validated_areas(rows, STRENGTHS)
    best = max((a for a in areas if a[1] is not None), key=lambda a: (a[1], a[0]), default=None)
    if best:
        saved = PipelineModel(stages=[assembler(TUMOR_FEATURES), models[best[0]]])
        model_store.save_new(saved, model_dir or scratch_path(spark, "tuned-diagnosis-model"))
    return spark.createDataFrame([(*a, a is best) for a in areas],
                                 "strength double, mean_auc double, min_auc double, test_auc double, chosen boolean")


def survey_answers(responses: DataFrame) -> DataFrame:
    """Complete survey answers with one spelling per gender and with free-text reviews as Other."""
    kept = responses.na.drop(how="any")
    return kept.withColumns({"gender": F.upper(F.substring(F.trim("gender"), 1, 1)),
                             "review": F.when(F.col("review").isin(REVIEWS), F.col("review")).otherwise("Other")})


def partial_dependence(model: PipelineModel, rows: DataFrame, features: list[str], outcome: str) -> DataFrame:
    """Mean predicted probability of class 1 over all rows when one feature is set to each of its values.

    ``rows`` is a table of distinct rows with their number ``n`` and their
    mean ``outcome``.  For each feature, rows that differ only in it are
    added up first, so the model scores combinations of values and not the
    table once for each value.
    """
    spark = rows.sparkSession
    result = None
    for feature in features:
        others = [c for c in features if c != feature]
        observed = rows.groupBy(feature).agg(F.sum("n").alias("n_rows"),
                                             (F.sum(F.col(outcome) * F.col("n")) / F.sum("n")).alias("observed_rate"))
        settings = [r[0] for r in observed.select(feature).collect()]  # a category, or an age in years
        kind = rows.schema[feature].dataType
        rest = rows.groupBy(*others).agg(F.sum("n").alias("n"))
        varied = rest.withColumn(feature, F.explode(F.array(*[F.lit(v).cast(kind) for v in settings]))) if settings \
            else spark.createDataFrame([], rows.schema)
        probability = vector_to_array("probability")[1]
        modelled = (model.transform(varied).groupBy(feature)
                    .agg((F.sum(probability * F.col("n")) / F.sum("n")).alias("modelled_rate")))
        found = observed.join(modelled, feature).select(
            F.lit(feature).alias("feature"), F.col(feature).cast("string").alias("value"), "n_rows", "observed_rate",
            "modelled_rate")
        result = found if result is None else result.unionByName(found)
    return result


def purchase_driver_study(spark: SparkSession, table_dir: str) -> DataFrame:
    """How a shopper's age, gender, education or review shifts the chance of buying, as observed and as modelled."""
    answers = survey_answers(load_table(spark, table_dir, "purchase_responses"))
    answers = answers.withColumn("label", (F.col("purchased") == "Yes").cast("double"))
    categories = SURVEY_FEATURES[1:]
    indexes = [f"{c}_index" for c in categories]
    forest = forest_classifier_pipeline(["age", *indexes], "label", pre=[frequency_indexer(categories, indexes)])
    model = forest.fit(answers)
    checkpoint_root(spark)
    counted = answers.groupBy(*SURVEY_FEATURES).agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("bought")).checkpoint()
    return partial_dependence(model, counted, SURVEY_FEATURES, "bought")


def sample_size_study(train: DataFrame, test: DataFrame, key: str, sizes: list[int], samples: int) -> list[tuple]:
    """Accuracy of forests trained on few rows and on all: one tuple per size.

    ``train`` and ``test`` hold the survey features and ``label``.  Sample
    ``j`` of a size is the training rows that come first by a hash of ``j``
    and the key, so larger samples contain the smaller ones.  Accuracy is
    computed on counted distinct rows.
    """
    n_train = train.count()
    sizes = sorted({s for s in sizes if s < n_train} | ({n_train} if n_train else set()))
    largest = max([s for s in sizes if s < n_train], default=0)
    columns = [*SURVEY_FEATURES, "label"]
    drawn = {}
    for j in range(1, samples + 1):
        # At most the largest sample size of rows are ordered in one place.
        first = train.withColumn("draw", F.md5(F.concat(F.lit(f"{j}:"), F.col(key).cast("string")))).orderBy("draw", key).limit(largest)
        drawn[j] = first.withColumn("place", F.row_number().over(Window.orderBy("draw", key))).select("place", *columns).checkpoint()
    counted = lambda rows: rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    tested = counted(test).checkpoint()
    answers = {r.label: r.n for r in tested.groupBy("label").agg(F.sum("n").alias("n")).collect()}  # two rows
    n_test = sum(answers.values())
    categories = SURVEY_FEATURES[1:]
    indexes = [f"{c}_index" for c in categories]

    def fit(task: tuple[int, int]) -> tuple[float | None, float]:
        size, j = task
        rows = train.select(*columns) if size == n_train else drawn[j].where(F.col("place") <= size)
        # A small sample may lack a category that the test rows have.
        index = frequency_indexer(categories, indexes, handle_invalid="keep")
        model = forest_classifier_pipeline(["age", *indexes], "label", pre=[index], seed=j).fit(rows)
        right = F.sum(F.when(F.col("prediction") == F.col("label"), F.col("n")).otherwise(0)) / F.sum("n")
        share = lambda table: model.transform(table).agg(right).first()[0]
        return share(tested), share(counted(rows))

    tasks = [(s, j) for s in sizes for j in range(1, samples + 1)]
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        found = dict(zip(tasks, pool.map(fit, tasks)))
    result = []
    for s in sizes:
        on_test, own = zip(*(found[s, j] for j in range(1, samples + 1)))
        known = on_test if n_test else ()
        result.append((s, sum(known) / samples if known else None, min(known, default=None), max(known, default=None),
                       sum(own) / samples, max(answers.values()) / n_test if n_test else None, n_test))
    return result


def purchase_sample_size_study(spark: SparkSession, table_dir: str) -> DataFrame:
    """How well a purchase forecast does when it is trained on few survey answers."""
    checkpoint_root(spark)
    answers = survey_answers(load_table(spark, table_dir, "purchase_responses").distinct())
    answers = answers.select("respondent_id", *SURVEY_FEATURES, (F.col("purchased") == "Yes").cast("double").alias("label"),
                             split_part("respondent_id", 42, 20).alias("part")).checkpoint()
    found = sample_size_study(answers.where("part = 'train'"), answers.where("part = 'test'"), "respondent_id", SAMPLE_SIZES,
                              SAMPLES)
    return spark.createDataFrame(found, "n_train bigint, mean_accuracy double, min_accuracy double, max_accuracy double, "
                                        "own_accuracy double, majority_share double, n_test bigint")
