"""Scoring of credit applications as they arrive, with a saved default model.

The stream reads new files of a delivery folder, scores them with the
loaded model and appends them to a Parquet folder.  Progress lives in the
checkpoint, and the file sink lists in its own log which files count, so a
stop, a crash or a repeated batch neither loses nor doubles an application.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabforge.operators.models import logistic_pipeline
from tabforge.queries.modelling import LOAN_FEATURES, complete
from tabforge.sources import model_store
from tabforge.sources.tables import LOAN_APPLICATIONS

SCORES_SCHEMA = "application_id bigint, received_at timestamp_ntz, probability double, prediction int"


def train_default_model(applications: DataFrame, model_path: str) -> str:
    """Fit the default model on the complete applications and save it to the new folder ``model_path``."""
    rows = applications.where(complete([*LOAN_FEATURES, "defaulted"], applications))
    model = logistic_pipeline(LOAN_FEATURES, "label").fit(rows.withColumn("label", F.col("defaulted").cast("double")))
    return model_store.save_new(model, model_path)


def score_applications(applications: DataFrame, model: PipelineModel) -> DataFrame:
    """Probability of default and class of every application, batch or stream; both NULL where a feature is missing."""
    known = complete(LOAN_FEATURES, applications)
    # The model can't take missing features: such rows are scored as zeros, and the score is dropped.
    filled = applications.select("application_id", "received_at", known.alias("known"),
                                 *[F.when(known, F.col(c)).otherwise(0.0).alias(c) for c in LOAN_FEATURES])
    probability = vector_to_array("probability")[1]
    scored = model.transform(filled).select("application_id", "received_at",
                                            F.when(F.col("known"), probability).alias("probability"))
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def start_scoring(spark: SparkSession, source_dir: str, model_path: str, scores_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score all applications that have arrived in ``source_dir`` since the last start (``availableNow``)."""
    reader = spark.readStream.schema(LOAN_APPLICATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    scored = score_applications(reader.parquet(source_dir), model_store.load(model_path))
    return (scored.writeStream.format("parquet").option("path", scores_dir)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_scores(spark: SparkSession, scores_dir: str) -> DataFrame:
    """All applications scored so far."""
    return spark.read.schema(SCORES_SCHEMA).parquet(scores_dir)
