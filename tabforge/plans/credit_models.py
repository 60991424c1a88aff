"""Running the default model: quarterly refresh of the saved model, and risk bands for new applications."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.models import assembler, logistic_pipeline, penalised_logistic
from tabforge.operators.relational import global_positions, one_row
from tabforge.queries.modelling import LOAN_FEATURES, complete
from tabforge.session import checkpoint_root, scratch_path
from tabforge.sources import model_store
from tabforge.sources.tables import load_table

# Applications from this day on are sorted into bands; earlier ones train the model.
NEW_SINCE = dt.date(2025, 1, 1)
BANDS = 10

# The first model knows the applications before this day.
FIRST_MODEL = dt.date(2023, 1, 1)
QUARTERS = [dt.date(year, month, 1) for year in (2023, 2024, 2025) for month in (1, 4, 7, 10)][2:]
STRENGTH = 0.001
# Model fits that run at the same time; each is many short jobs.
FITS_AT_ONCE = 8


def _applications(spark: SparkSession, table_dir: str) -> DataFrame:
    """Applications with all model inputs, and the outcome as ``label``."""
    loans = load_table(spark, table_dir, "loan_applications")
    return loans.where(complete(LOAN_FEATURES, loans)).withColumn("label", F.col("defaulted").cast("double"))


def _received(start: dt.date | None, end: dt.date | None) -> Column:
    inside = F.lit(True)
    if start:
        inside &= F.col("received_at") >= F.lit(start)
    if end:
        inside &= F.col("received_at") < F.lit(end)
    return inside


def risk_bands(scored: DataFrame, bands: int) -> DataFrame:
    """Expected and real defaults of ``application_id, probability, label, loan`` in bands of equal size, riskiest first."""
    placed = global_positions(scored, [F.desc("probability"), F.asc("application_id")])
    n = placed.count()  # of the stored, numbered rows
    found = placed.groupBy(F.expr(f"cast(({bands} * position + {n} - 1) div {n} as int)").alias("band") if n else
                           F.lit(1).alias("band")).agg(
        F.count(F.lit(1)).alias("n_applications"), F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"), F.avg("probability").alias("mean_probability"),
        F.count_if(F.col("label") == 1).alias("n_defaults"), F.sum("loan").alias("total_loan"))
    # One row per band from here on.
    caught, every = (f"sum(n_defaults) OVER (ORDER BY band ROWS BETWEEN UNBOUNDED PRECEDING AND {end})"
                     for end in ("CURRENT ROW", "UNBOUNDED FOLLOWING"))
    return found.select("band", "n_applications", "min_probability", "max_probability", "mean_probability", "n_defaults",
                        (F.col("n_defaults") / F.col("n_applications")).alias("default_rate"),
                        F.expr(f"try_divide({caught}, {every})").alias("caught_share"), "total_loan")


def loan_risk_bands(spark: SparkSession, table_dir: str, since: dt.date = NEW_SINCE) -> DataFrame:
    """Ten risk bands of the applications since ``since``, by a default model fitted on the earlier ones."""
    loans = _applications(spark, table_dir)
    model = logistic_pipeline(LOAN_FEATURES, "label").fit(loans.where(_received(None, since)))
    scored = model.transform(loans.where(_received(since, None)))
    return risk_bands(scored.select("application_id", vector_to_array("probability")[1].alias("probability"), "label", "loan"),
                      BANDS)


def _months_before(day: dt.date, months: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, 1)


def mean_log_loss(model: PipelineModel, rows: DataFrame) -> float | None:
    """Mean log loss of the model's probabilities; None without rows."""
    margin = vector_to_array("rawPrediction")[1]
    against = F.when(F.col("label") == 1, -margin).otherwise(margin)
    # log(1 + e^x), written so that a large x does not overflow.
    loss = F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))
    return one_row(model.transform(rows).agg(F.avg(loss).alias("loss")))["loss"]


def refresh_models(applications: DataFrame, first: dt.date, quarters: list[dt.date], models_dir: str) -> list[tuple]:
    """Try a new model before each quarter and score the quarter with the better one; one tuple per quarter.

    A candidate knows everything up to three months before the quarter and
    is tried on those three months, beside the saved model.  If it does
    better it is saved to a folder of its own, named for the day until which
    it was trained; replaced models stay.  Quarters are scored with the
    model as loaded from its folder.
    """
    until = {q: _months_before(q, 3) for q in quarters}
    pipeline = Pipeline(stages=[assembler(LOAN_FEATURES), penalised_logistic(STRENGTH)])
    days = sorted({first, *until.values()})
    # Which candidates win does not matter to their training, so all are fitted side by side.
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        models = dict(zip(days, pool.map(lambda day: pipeline.fit(applications.where(_received(None, day))), days)))

    def save(day: dt.date) -> PipelineModel:
        return model_store.load(model_store.save_new(models[day], f"{models_dir}/until-{day}"))

    trained_until, saved, report = first, save(first), []
    for quarter in quarters:
        trial = applications.where(_received(until[quarter], quarter))
        saved_loss, candidate_loss = mean_log_loss(saved, trial), mean_log_loss(models[until[quarter]], trial)
        replaced = saved_loss is not None and candidate_loss < saved_loss
        if replaced:
            trained_until, saved = until[quarter], save(until[quarter])
        scored = saved.transform(applications.where(_received(quarter, _months_before(quarter, -3))))
        result = one_row(scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("defaults"),
                                    F.coalesce(F.sum(vector_to_array("probability")[1]), F.lit(0.0)).alias("expected")))
        report.append((quarter, saved_loss, candidate_loss, replaced, trained_until, result["n"], result["expected"],
                       result["defaults"]))
    return report


def loan_model_refresh(spark: SparkSession, table_dir: str, models_dir: str | None = None) -> DataFrame:
    """The default model's refresh for every quarter: losses on trial, the model in use, expected and real defaults."""
    checkpoint_root(spark)
    # Every fit and trial reads the same few columns: store them once.
    rows = _applications(spark, table_dir).select("received_at", *LOAN_FEATURES, "label").checkpoint()
    report = refresh_models(rows, FIRST_MODEL, QUARTERS, models_dir or scratch_path(spark, "default-models"))
    return spark.createDataFrame(report, "quarter_start date, saved_loss double, candidate_loss double, replaced boolean, "
                                         "trained_until date, n_scored bigint, expected_defaults double, n_defaults bigint")
