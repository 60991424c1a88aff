"""End-to-end modelling jobs: read, clean, split, fit, evaluate, save.

Each job reads one table with its declared schema, drops incomplete rows,
splits it by a seeded hash of the row key (so the split never depends on
partitioning), fits an MLlib pipeline on the training part, scores the
held-out part and returns its report as a one-row DataFrame.  Every
fitted pipeline carries its feature steps and is saved to a new folder;
saving never replaces an existing folder.

Metrics are single aggregates over the scored test rows; only fitted
coefficients and one-row metric values travel to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions import sales_codes as codes
from tabforge.operators.features import (
    DictionaryEncoder,
    GroupMeanImputer,
    PopulationScaler,
    TextIndexer,
    frequency_indexer,
)
from tabforge.operators.metrics import (
    actual_vs_predicted,
    binary_outcomes,
    binary_report,
    multiclass_metrics,
    regression_metrics,
    roc_auc,
)
from tabforge.operators.models import (
    assembler,
    forest_classifier_pipeline,
    forest_tasks,
    linear_pipeline,
    logistic_pipeline,
)
from tabforge.operators.relational import latest_per_key, normalize_column_names, one_row, select_by_position
from tabforge.operators.split import exact_split, weighted_split
from tabforge.queries.modelling import FISH_FEATURES, complete
from tabforge.session import checkpoint_root, scratch_path
from tabforge.sources import model_store
from tabforge.sources.tables import TUMOR_FEATURES, load_table

# Seed and test share of the hash split used by the modelling jobs.
SPLIT_SEED = 42
TEST_PERCENT = 20

# Seed and exact test fraction of the sales forest's split.
SALES_SPLIT_SEED = 12529
SALES_TEST_FRACTION = 0.1

ADMISSION_FEATURES = ["gre_score", "toefl_score", "university_rating", "sop", "lor", "cgpa", "research"]
PURCHASE_CATEGORIES = ["gender", "education", "review"]

# Model inputs of the sales forest, in vector order.
SALES_FEATURES = ["fat_code", "weight_z", "visibility_z", "type_code", "mrp_z", "outlet_code", "year_z",
                  "size_code", "tier_code", "outlet_type_code"]


def _split(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    parted = weighted_split(df, key, seed=SPLIT_SEED, test_percent=TEST_PERCENT)
    return parted.where(F.col("part") == "train").drop("part"), parted.where(F.col("part") == "test").drop("part")


def _save(spark: SparkSession, model: PipelineModel, name: str, model_dir: str | None) -> str:
    return model_store.save_new(model, model_dir or scratch_path(spark, name))


def _lit(v, dtype: str) -> Column:
    return F.lit(v).cast(dtype)


def _regression_report(model: PipelineModel, test: DataFrame, label: str, terms: dict[str, float],
                       n_train: int, zero_skipped: bool = True) -> DataFrame:
    """One row: the given model terms, test errors and part sizes."""
    m = regression_metrics(model.transform(test), label, "prediction")
    cols = [_lit(v, "double").alias(k) for k, v in terms.items()]
    cols += ["mse", "rmse", "mae", "mape"]
    if zero_skipped:
        cols.append(F.col("n_zero_skipped").cast("bigint").alias("n_zero_skipped"))
    cols += [_lit(n_train, "bigint").alias("n_train"), F.col("n_rows").cast("bigint").alias("n_test")]
    return m.select(*cols)


def _linear_terms(model: PipelineModel, features: list[str]) -> dict[str, float]:
    lr = model.stages[-1]
    terms = {"intercept": float(lr.intercept)}
    terms.update({f"coef_{f}": float(c) for f, c in zip(features, lr.coefficients.toArray().tolist())})
    return terms


def parlour_revenue_regression(spark: SparkSession, table_dir: str, model_dir: str | None = None) -> DataFrame:
    """Daily parlour revenue from temperature: slope, intercept, hold-out errors; model saved."""
    days = load_table(spark, table_dir, "parlour_days")
    days = days.where(complete(["temperature", "revenue"], days))
    train, test = _split(days, "reading_id")
    model = linear_pipeline(["temperature"], "revenue").fit(train)
    _save(spark, model, "parlour-revenue-model", model_dir)
    lr = model.stages[-1]
    terms = {"slope": float(lr.coefficients[0]), "intercept": float(lr.intercept)}
    return _regression_report(model, test, "revenue", terms, lr.summary.numInstances)


PARLOUR_REVENUE_REPORT_SQL = """
WITH d AS (SELECT reading_id, temperature, revenue,
                  ('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT % 100 >= 80 AS is_test
           FROM parlour_days
           WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND revenue IS NOT NULL AND NOT isnan(revenue)),
     f AS (SELECT regr_slope(revenue, temperature) AS a, regr_intercept(revenue, temperature) AS b,
                  count(*) AS n_train FROM d WHERE NOT is_test),
     t AS (SELECT revenue AS y, a * temperature + b AS p FROM d, f WHERE is_test)
SELECT a AS slope, b AS intercept, avg((p - y) * (p - y)) AS mse, sqrt(avg((p - y) * (p - y))) AS rmse,
       avg(abs(p - y)) AS mae, 100 * avg(CASE WHEN y <> 0 THEN abs(p - y) / y END) AS mape,
       CAST(count(*) FILTER (WHERE y = 0) AS BIGINT) AS n_zero_skipped,
       CAST(any_value(n_train) AS BIGINT) AS n_train, CAST(count(*) AS BIGINT) AS n_test
FROM t, f GROUP BY a, b
"""


def fish_weight_regression(spark: SparkSession, table_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fish weight from species code and five measurements: coefficients, hold-out errors; model saved."""
    fish = load_table(spark, table_dir, "fish_catch").select("catch_id", *FISH_FEATURES, "weight")
    fish = fish.where(complete([*FISH_FEATURES, "weight"], fish))
    train, test = _split(fish, "catch_id")
    model = linear_pipeline(FISH_FEATURES, "weight").fit(train)
    _save(spark, model, "fish-weight-model", model_dir)
    return _regression_report(model, test, "weight", _linear_terms(model, FISH_FEATURES),
                              model.stages[-1].summary.numInstances)


def admission_chance_regression(spark: SparkSession, table_dir: str, model_dir: str | None = None) -> DataFrame:
    """Chance of admission from seven applicant scores, after header repair; model saved.

    Predictions are not clipped to 0..1.
    """
    applicants = normalize_column_names(load_table(spark, table_dir, "admission_applicants", declared=False))
    applicants = applicants.na.drop(how="any")
    train, test = _split(applicants, "serial_no")
    model = linear_pipeline(ADMISSION_FEATURES, "chance_of_admit").fit(train)
    _save(spark, model, "admission-chance-model", model_dir)
    return _regression_report(model, test, "chance_of_admit", _linear_terms(model, ADMISSION_FEATURES),
                              model.stages[-1].summary.numInstances, zero_skipped=False)


def _classifier_report(model: PipelineModel, test: DataFrame, n_train: int) -> DataFrame:
    """AUC of the probability of class 1, confusion counts at p > 0.5, precision, recall, F1."""
    scored = model.transform(test).select(
        F.col("label"), vector_to_array("probability")[1].alias("p"))
    scored = scored.withColumn("predicted", (F.col("p") > 0.5).cast("int"))
    auc = one_row(roc_auc(scored, "label", "p"))["roc_auc"]
    report = binary_report(binary_outcomes(scored, "label", "predicted"))
    return report.select(_lit(auc, "double").alias("roc_auc"), "tp", "tn", "fp", "fn", "precision", "recall", "f1",
                         _lit(n_train, "bigint").alias("n_train"), (F.col("tp") + F.col("tn") + F.col("fp") +
                                                                    F.col("fn")).cast("bigint").alias("n_test"))


def loan_default_classifier(spark: SparkSession, table_dir: str, model_dir: str | None = None) -> DataFrame:
    """Loan default from the four columns after the key and timestamp, by logistic regression; model saved."""
    loans = load_table(spark, table_dir, "loan_applications")
    features = select_by_position(loans, 2, 6).columns
    loans = loans.select("application_id", *features, F.col("defaulted").cast("double").alias("label"))
    loans = loans.where(complete([*features, "label"], loans))
    train, test = _split(loans, "application_id")
    model = logistic_pipeline(features, "label").fit(train)
    _save(spark, model, "loan-default-model", model_dir)
    return _classifier_report(model, test, train.count())


def tumor_diagnosis_classifier(spark: SparkSession, table_dir: str, model_dir: str | None = None) -> DataFrame:
    """Malignant versus benign from the thirty measurements, by logistic regression; model saved.

    The always-empty trailing column is dropped before incomplete rows, so
    it cannot remove every row.  The label is indexed by falling frequency
    (ties alphabetical); the saved model maps its class back to the
    diagnosis text.
    """
    biopsies = load_table(spark, table_dir, "tumor_biopsies").drop("unnamed_32")
    biopsies = biopsies.where(complete(biopsies.columns, biopsies))
    label_index = StringIndexer(inputCol="diagnosis", outputCol="label", stringOrderType="frequencyDesc").fit(biopsies)
    biopsies = label_index.transform(biopsies)
    train, test = _split(biopsies, "id")
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_diagnosis", labels=label_index.labels)
    fitted = logistic_pipeline(TUMOR_FEATURES, "label").fit(train)
    model = PipelineModel(stages=[*fitted.stages, to_text])
    _save(spark, model, "tumor-diagnosis-model", model_dir)
    return _classifier_report(fitted, test, train.count())


def purchase_forest_classifier(spark: SparkSession, table_dir: str, model_dir: str | None = None) -> DataFrame:
    """Purchase from age, gender, education and review with a 20-tree forest; accuracy and weighted scores.

    Categories are indexed by falling frequency on the kept rows, each
    spelling its own category.  The indexes enter the forest as ordered
    codes rather than unordered categories, so a column with many distinct
    values (free-text reviews) cannot exceed the forest's bin limit.
    """
    answers = load_table(spark, table_dir, "purchase_responses").na.drop(how="any")
    label_index = StringIndexer(inputCol="purchased", outputCol="label", stringOrderType="frequencyDesc").fit(answers)
    answers = label_index.transform(answers)
    indexer = frequency_indexer(["gender", "education"], ["gender_index", "education_index"],
                                handle_invalid="keep").fit(answers)
    reviews = TextIndexer(inputCol="review", outputCol="review_index").fit(answers)
    codes_stage = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"CAST({c}_index AS DOUBLE) AS {c}_code" for c in PURCHASE_CATEGORIES) + " FROM __THIS__")
    features = ["age", *[f"{c}_code" for c in PURCHASE_CATEGORIES]]
    train, test = _split(answers, "respondent_id")
    fitted = forest_classifier_pipeline(features, "label", pre=[indexer, reviews, codes_stage], trees=20, depth=5,
                                        seed=SPLIT_SEED).fit(train)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_purchase", labels=label_index.labels)
    _save(spark, PipelineModel(stages=[*fitted.stages, to_text]), "purchase-forest-model", model_dir)
    m = multiclass_metrics(fitted.transform(test), "label", "prediction")
    return m.select("accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
                    _lit(train.count(), "bigint").alias("n_train"), F.col("n_rows").alias("n_test"))


def latest_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest delivery of every sales report."""
    return latest_per_key(load_table(spark, table_dir, "outlet_sales"), "report_id", "loaded_at")


def sales_preparation(fat_default: int | None = None) -> Pipeline:
    """Unfitted preparation of raw sales reports into numeric model inputs.

    1. ``weight`` = ``item_weight``, or the mean present weight of the
       item's type (fitted before the types are collapsed);
    2. category codes: fat content (trimmed, lower-cased), item-type group,
       outlet size (NULL is -1), location tier, outlet type;
    3. ``outlet_code`` = 0-based ascending rank of the outlet identifier;
    4. population z-scores of weight, visibility, price and opening year.

    The type means are a table that the transform joins; all other fitted
    state is small (a few hundred outlets, four means and deviations).
    """
    weight = GroupMeanImputer(inputCol="item_weight", groupCol="item_type", outputCol="weight")
    groups = {k: v for k, v in codes.ITEM_TYPE_GROUP.items() if v != 0}
    encoder = DictionaryEncoder(spec=DictionaryEncoder.make_spec({
        "item_fat_content": {"map": codes.FAT_CODE, "normalize": True, "output": "fat_code",
                             **({"default": fat_default} if fat_default is not None else {})},
        "item_type": {"map": groups, "default": 0, "output": "type_code"},
        "outlet_size": {"map": codes.OUTLET_SIZE_CODE, "default": -1, "output": "size_code"},
        "outlet_location_type": {"map": codes.LOCATION_TIER_CODE, "output": "tier_code"},
        "outlet_type": {"map": codes.OUTLET_TYPE_CODE, "output": "outlet_type_code"},
    }))
    outlets = StringIndexer(inputCol="outlet_identifier", outputCol="outlet_rank", stringOrderType="alphabetAsc",
                            handleInvalid="keep")
    outlet_code = SQLTransformer(statement="SELECT *, CAST(outlet_rank AS INT) AS outlet_code FROM __THIS__")
    scaler = PopulationScaler(inputCols=["weight", "item_visibility", "item_mrp", "outlet_establishment_year"],
                              outputCols=["weight_z", "visibility_z", "mrp_z", "year_z"])
    return Pipeline(stages=[weight, encoder, outlets, outlet_code, scaler])


FEATURE_TABLE_COLUMNS = ["report_id", "fat_code", "weight_z", "visibility_z", "type_code", "mrp_z", "outlet_code",
                         "year_z", "size_code", "tier_code", "outlet_type_code", "label"]


def sales_feature_table(spark: SparkSession, table_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the prepared numeric feature table of the latest sales reports; save the fitted preparation.

    The preparation is fitted on the latest version of every report (NULL
    labels kept) and saved beside the table, so new reports get the same
    codes and scaling.  Returns the written table.
    """
    # The preparation's fits and the transform each read the deduplicated
    # reports; a reliable checkpoint in the shared folder runs the dedupe
    # shuffle once and survives lost executors.
    checkpoint_root(spark)
    reports = latest_reports(spark, table_dir).checkpoint()
    prep = sales_preparation().fit(reports)
    root = output_dir or scratch_path(spark, "sales-features")
    model_store.save_new(prep, f"{root}/preparation")
    table = prep.transform(reports).select(*FEATURE_TABLE_COLUMNS[:-1], F.col("item_outlet_sales").alias("label"))
    table.write.mode("errorifexists").parquet(f"{root}/table")
    return spark.read.parquet(f"{root}/table")


def _sales_feature_sql() -> str:
    groups = {k: v for k, v in codes.ITEM_TYPE_GROUP.items() if v != 0}

    def case(mapping: dict, col: str, default: str = "NULL") -> str:
        return "CASE " + " ".join(f"WHEN {col} = '{k}' THEN {v}" for k, v in mapping.items()) + f" ELSE {default} END"

    def z(v: str, name: str) -> str:
        return (f"CASE WHEN {v} IS NULL THEN NULL WHEN sd_{name} = 0 THEN 0.0 "
                f"ELSE ({v} - m_{name}) / sd_{name} END AS {name}_z")

    return f"""
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY loaded_at DESC) AS rn
                          FROM outlet_sales WHERE report_id IS NOT NULL) WHERE rn = 1),
     tm AS (SELECT item_type, avg(CASE WHEN isnan(item_weight) THEN NULL ELSE item_weight END) AS tmean
            FROM r GROUP BY item_type),
     w AS (SELECT r.*, coalesce(CASE WHEN isnan(item_weight) THEN NULL ELSE item_weight END, tm.tmean) AS weight,
                  CAST(item_visibility AS DOUBLE) AS visibility, CAST(item_mrp AS DOUBLE) AS mrp,
                  CAST(outlet_establishment_year AS DOUBLE) AS year
           FROM r LEFT JOIN tm USING (item_type)),
     o AS (SELECT outlet_identifier, CAST(row_number() OVER (ORDER BY outlet_identifier) - 1 AS INTEGER) AS outlet_code
           FROM (SELECT DISTINCT outlet_identifier FROM w)),
     s AS (SELECT avg(weight) AS m_weight, stddev_pop(weight) AS sd_weight, avg(visibility) AS m_visibility,
                  stddev_pop(visibility) AS sd_visibility, avg(mrp) AS m_mrp, stddev_pop(mrp) AS sd_mrp,
                  avg(year) AS m_year, stddev_pop(year) AS sd_year FROM w)
SELECT report_id, CAST({case(codes.FAT_CODE, 'lower(trim(item_fat_content))')} AS INTEGER) AS fat_code,
       {z('weight', 'weight')}, {z('visibility', 'visibility')},
       CAST({case(groups, 'item_type', '0')} AS INTEGER) AS type_code, {z('mrp', 'mrp')}, o.outlet_code,
       {z('year', 'year')}, CAST({case(codes.OUTLET_SIZE_CODE, 'outlet_size', '-1')} AS INTEGER) AS size_code,
       CAST({case(codes.LOCATION_TIER_CODE, 'outlet_location_type')} AS INTEGER) AS tier_code,
       CAST({case(codes.OUTLET_TYPE_CODE, 'outlet_type')} AS INTEGER) AS outlet_type_code,
       item_outlet_sales AS label
FROM w LEFT JOIN o USING (outlet_identifier), s
"""


SALES_FEATURES_SQL = _sales_feature_sql()


def outlet_sales_forest_regression(spark: SparkSession, table_dir: str, output_dir: str | None = None) -> DataFrame:
    """Item sales at outlets from the dirty report feed with a 100-tree forest; MSE, MAE, R².

    Latest delivery per report, reports without sales dropped; the
    preparation (weight filled by item type before the types are
    collapsed, category codes, z-scores) is fitted on all kept rows; the
    test part is exactly ceil(10%) of the reports, first in seeded-hash
    order.  The fitted preparation and forest are saved together, and the
    actual-versus-predicted grid (20 shared equal-width bins) is written
    beside the model.
    """
    # The preparation and the forest read their input several times; reliable
    # checkpoints in the shared folder run the dedupe and the split once each
    # and survive lost executors.
    checkpoint_root(spark)
    reports = latest_reports(spark, table_dir).where(F.col("item_outlet_sales").isNotNull()).checkpoint()
    prep = sales_preparation(fat_default=-1).fit(reports)
    prepared = prep.transform(reports)
    parted = exact_split(prepared, "report_id", seed=SALES_SPLIT_SEED, test_fraction=SALES_TEST_FRACTION)
    parted = (parted.repartition(forest_tasks(spark), "report_id").select(*SALES_FEATURES, "item_outlet_sales", "part").checkpoint())
    train = parted.where(F.col("part") == "train")
    test = parted.where(F.col("part") == "test")
    forest = RandomForestRegressor(featuresCol="features", labelCol="item_outlet_sales", numTrees=100, maxDepth=10,
                                   seed=SALES_SPLIT_SEED, featureSubsetStrategy="all", maxMemoryInMB=1024,
                                   cacheNodeIds=True)
    stages = [assembler(SALES_FEATURES, "features").setHandleInvalid("keep"), forest]
    fitted = Pipeline(stages=stages).fit(train)
    root = output_dir or scratch_path(spark, "sales-forest")
    model_store.save_new(PipelineModel(stages=[*prep.stages, *fitted.stages]), f"{root}/model")
    scored = fitted.transform(test).select("item_outlet_sales", "prediction")
    actual_vs_predicted(scored, "item_outlet_sales", "prediction", n_bins=20).write.mode(
        "errorifexists").parquet(f"{root}/actual_vs_predicted")
    m = regression_metrics(scored, "item_outlet_sales", "prediction")
    n_train = train.count()
    return m.select("mse", "mae", "r2", _lit(n_train, "bigint").alias("n_train"),
                    F.col("n_rows").cast("bigint").alias("n_test"))
