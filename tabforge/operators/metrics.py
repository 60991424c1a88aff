"""Model evaluation as one-pass aggregates over (label, prediction) tables.

Each metric takes any DataFrame with a label and a prediction column and
returns a small DataFrame, so metrics compose with other queries and are
computed where the data lives.  Several metrics share one aggregate
instead of one job each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.bins import equal_width_bin
from tabforge.operators.relational import one_row
from tabforge.session import checkpoint_root


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_errors(label: Column | str, prediction: Column | str) -> tuple[Column, Column]:
    """Absolute error, and that error over the signed label (NULL for a zero label)."""
    y, p = _c(label), _c(prediction)
    abs_err = F.abs(p - y)
    rel = F.when(y != 0, abs_err / y)
    return abs_err, rel


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """mse, rmse, mae, mape (percent, zero labels skipped), r2 and counts in one aggregate.

    ``r2`` is ``1 - mse / var_pop(label)`` (NULL for a constant label), which
    can be negative; it is not the squared correlation.
    """
    y, p = F.col(label), F.col(prediction)
    err = p - y
    abs_err, rel = row_errors(y, p)
    agg = df.agg(
        F.avg(err * err).alias("mse"),
        F.avg(abs_err).alias("mae"),
        (F.lit(100.0) * F.avg(rel)).alias("mape"),
        F.count(rel).alias("n_used"),
        F.count_if(y == 0).alias("n_zero_skipped"),
        F.var_pop(y).alias("_var"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        "mse", F.sqrt("mse").alias("rmse"), "mae", "mape", "n_used", "n_zero_skipped",
        F.when(F.col("_var") != 0, F.lit(1.0) - F.col("mse") / F.col("_var")).alias("r2"), "n_rows",
    )


def binary_outcomes(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """tp, tn, fp, fn with 1 as the positive class, in one aggregate."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def binary_report(outcomes: DataFrame) -> DataFrame:
    """Precision, recall and F1 from an outcomes table; each is 0 when undefined."""
    tp, fp, fn = F.col("tp").cast("double"), F.col("fp").cast("double"), F.col("fn").cast("double")
    prec = _ratio(tp, tp + fp)
    rec = _ratio(tp, tp + fn)
    return (
        outcomes.withColumn("precision", prec).withColumn("recall", rec)
        .withColumn("f1", _ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    )


def confusion_long(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Count of each observed (label, prediction) pair."""
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("count"))


def confusion_wide(df: DataFrame, label: str, prediction: str, classes: list) -> DataFrame:
    """One row per label; one zero-filled ``pred_<class>`` column per given class.

    The class list is passed in, so no extra job discovers pivot values and
    a class that is never predicted still has its column.
    """
    aggs = [F.count_if(F.col(prediction) == F.lit(k)).alias(f"pred_{k}") for k in classes]
    return df.groupBy(F.col(label).alias("label")).agg(*aggs)


def multiclass_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """accuracy, weighted precision, recall and F1 and the row count, from one grouped count.

    The per-pair counts are small (classes squared), so the class
    arithmetic runs on that table.  A class never predicted has precision 0;
    F1 is 0 when precision and recall are both 0.
    """
    pairs = confusion_long(df, label, prediction)
    per_label = pairs.groupBy("label").agg(
        F.sum("count").alias("n_label"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0)).alias("n_correct"),
    )
    per_pred = pairs.groupBy(F.col("prediction").alias("label")).agg(F.sum("count").alias("n_pred"))
    cls = per_label.join(per_pred, "label", "left").select(
        "label", F.col("n_label").cast("double").alias("nl"), F.col("n_correct").cast("double").alias("nc"),
        F.coalesce(F.col("n_pred"), F.lit(0)).cast("double").alias("np"),
    )
    cls = cls.withColumn("prec", _ratio(F.col("nc"), F.col("np"))).withColumn("rec", _ratio(F.col("nc"), F.col("nl")))
    cls = cls.withColumn("f1", _ratio(F.lit(2.0) * F.col("prec") * F.col("rec"), F.col("prec") + F.col("rec")))
    return cls.agg(
        (F.sum("nc") / F.sum("nl")).alias("accuracy"),
        (F.sum(F.col("prec") * F.col("nl")) / F.sum("nl")).alias("weighted_precision"),
        (F.sum(F.col("rec") * F.col("nl")) / F.sum("nl")).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("nl")) / F.sum("nl")).alias("weighted_f1"),
        F.sum("nl").cast("bigint").alias("n_rows"),
    )


def roc_auc(df: DataFrame, label: str, score: str, n_partitions: int | None = None) -> DataFrame:
    """Exact area under the ROC curve; a tied (positive, negative) pair counts one half.

    AUC = sum over positives of (negatives with a lower score + half the
    negatives with an equal score) / (P * N).  Rows are first reduced to one
    row per distinct score (partial aggregate), then the distinct scores are
    range-partitioned, and the running count of negatives is the sum of a
    per-partition offset (from a table with one row per partition) and a
    running sum inside the partition.  No step sorts all rows in one task.
    NULL when either class is absent.
    """
    spark = df.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_score = df.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    # Range bounds are re-sampled by every job that runs the exchange; the
    # checkpoint fixes each score's partition once for the offsets and the sums.
    checkpoint_root(spark)
    ranged = per_score.repartitionByRange(n, "s").withColumn("_pid", F.spark_partition_id()).checkpoint()
    inner = Window.partitionBy("_pid").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_below_in", F.coalesce(F.sum("neg").over(inner), F.lit(0)))
    offsets = ranged.groupBy("_pid").agg(F.sum("neg").alias("_pneg")).withColumn(
        "_below_before",
        F.coalesce(F.sum("_pneg").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_below_before")
    scored = ranged.join(F.broadcast(offsets), "_pid")
    credit = F.col("pos").cast("double") * (
        (F.col("_below_before") + F.col("_below_in")).cast("double") + F.lit(0.5) * F.col("neg").cast("double"))
    tot = scored.agg(F.sum(credit).alias("_num"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return tot.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0),
               F.col("_num") / (F.col("_p").cast("double") * F.col("_n").cast("double"))).alias("roc_auc"))


def actual_vs_predicted(df: DataFrame, label: str, prediction: str, n_bins: int = 20) -> DataFrame:
    """Counts on a grid of equal-width bins shared by both axes (the scatter plot's data)."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    b = one_row(df.agg(F.least(F.min(y), F.min(p)).alias("lo"), F.greatest(F.max(y), F.max(p)).alias("hi")))
    lo, hi = F.lit(b["lo"]).cast("double"), F.lit(b["hi"]).cast("double")
    return (
        df.select(equal_width_bin(y, lo, hi, n_bins).alias("actual_bin"),
                  equal_width_bin(p, lo, hi, n_bins).alias("predicted_bin"))
        .groupBy("actual_bin", "predicted_bin").agg(F.count(F.lit(1)).alias("count"))
    )
