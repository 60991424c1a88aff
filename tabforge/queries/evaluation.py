"""Evaluation queries over fixed forecasts and rules.

The forecasts here are fixed formulas (no training), so each metric can be
checked on its own: a temperature-based revenue forecast for parlour days,
a loan-to-income default rule and a type-based outlet-size rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions import sales_codes as codes
from tabforge.functions.recode import lookup
from tabforge.operators import metrics
from tabforge.sources.tables import load_table

# Loan-to-income above this share is predicted to default.
DEFAULT_RULE_THRESHOLD = 0.2


def revenue_forecast(temperature: Column) -> Column:
    """The fixed parlour revenue forecast: 50 + 20 per degree."""
    return F.lit(50.0) + F.lit(20.0) * temperature


def _complete_days(spark: SparkSession, table_dir: str) -> DataFrame:
    days = load_table(spark, table_dir, "parlour_days")
    ok = (F.col("temperature").isNotNull() & ~F.isnan("temperature")
          & F.col("revenue").isNotNull() & ~F.isnan("revenue"))
    return days.where(ok).select("reading_id", "temperature", F.col("revenue").alias("y"),
                                 revenue_forecast(F.col("temperature")).alias("p"))


_DAYS_SQL = """(SELECT reading_id, revenue AS y, 50.0 + 20.0 * temperature AS p FROM parlour_days
  WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND revenue IS NOT NULL AND NOT isnan(revenue))"""


def row_errors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Absolute error and error over the signed revenue of the forecast, for every parlour day."""
    days = load_table(spark, table_dir, "parlour_days")
    abs_err, rel = metrics.row_errors(F.col("revenue"), revenue_forecast(F.col("temperature")))
    return days.select("reading_id", abs_err.alias("abs_error"), rel.alias("rel_error"))


FORECAST_ROW_ERRORS_SQL = """
SELECT reading_id, abs(50.0 + 20.0 * temperature - revenue) AS abs_error,
       CASE WHEN revenue <> 0 THEN abs(50.0 + 20.0 * temperature - revenue) / revenue END AS rel_error
FROM parlour_days
"""


def _regression(spark: SparkSession, table_dir: str) -> DataFrame:
    return metrics.regression_metrics(_complete_days(spark, table_dir), "y", "p")


def metric_mse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean squared error of the revenue forecast."""
    return _regression(spark, table_dir).select("mse", "n_rows")


FORECAST_MSE_SQL = f"SELECT avg((p - y) * (p - y)) AS mse, CAST(count(*) AS BIGINT) AS n_rows FROM {_DAYS_SQL}"


def metric_rmse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Root mean squared error of the revenue forecast."""
    return _regression(spark, table_dir).select("rmse", "n_rows")


FORECAST_RMSE_SQL = f"SELECT sqrt(avg((p - y) * (p - y))) AS rmse, CAST(count(*) AS BIGINT) AS n_rows FROM {_DAYS_SQL}"


def metric_mae(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean absolute error of the revenue forecast."""
    return _regression(spark, table_dir).select("mae", "n_rows")


FORECAST_MAE_SQL = f"SELECT avg(abs(p - y)) AS mae, CAST(count(*) AS BIGINT) AS n_rows FROM {_DAYS_SQL}"


def metric_mape(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean absolute percentage error, zero revenues skipped and counted."""
    return _regression(spark, table_dir).select("mape", "n_used", "n_zero_skipped")


FORECAST_MAPE_SQL = f"""
SELECT 100 * avg(CASE WHEN y <> 0 THEN abs(p - y) / y END) AS mape,
       CAST(count(*) FILTER (WHERE y <> 0) AS BIGINT) AS n_used,
       CAST(count(*) FILTER (WHERE y = 0) AS BIGINT) AS n_zero_skipped
FROM {_DAYS_SQL}
"""


def metric_r2(spark: SparkSession, table_dir: str) -> DataFrame:
    """Coefficient of determination of the revenue forecast (can be negative)."""
    return _regression(spark, table_dir).select("r2")


FORECAST_R2_SQL = f"""
SELECT CASE WHEN var_pop(y) <> 0 THEN 1 - avg((p - y) * (p - y)) / var_pop(y) END AS r2 FROM {_DAYS_SQL}
"""


def actual_vs_predicted(spark: SparkSession, table_dir: str) -> DataFrame:
    """Twenty-by-twenty grid of actual versus forecast revenue (shared bins)."""
    return metrics.actual_vs_predicted(_complete_days(spark, table_dir), "y", "p", 20)


FORECAST_SCATTER_GRID_SQL = f"""
WITH d AS {_DAYS_SQL},
     b AS (SELECT least(min(y), min(p)) AS lo, greatest(max(y), max(p)) AS hi FROM d),
     g AS (SELECT CASE WHEN b.hi = b.lo THEN 0 WHEN y >= b.hi THEN 19
                       ELSE least(CAST(floor((y - b.lo) / ((b.hi - b.lo) / 20)) AS INTEGER), 19) END AS actual_bin,
                  CASE WHEN b.hi = b.lo THEN 0 WHEN p >= b.hi THEN 19
                       ELSE least(CAST(floor((p - b.lo) / ((b.hi - b.lo) / 20)) AS INTEGER), 19) END AS predicted_bin
           FROM d, b)
SELECT actual_bin, predicted_bin, CAST(count(*) AS BIGINT) AS count FROM g GROUP BY actual_bin, predicted_bin
"""


def _default_rule(spark: SparkSession, table_dir: str) -> DataFrame:
    loans = load_table(spark, table_dir, "loan_applications").where(F.col("loan_to_income").isNotNull())
    return loans.select(F.col("defaulted").alias("label"),
                        (F.col("loan_to_income") > DEFAULT_RULE_THRESHOLD).cast("int").alias("prediction"),
                        "loan_to_income")


_RULE_SQL = """(SELECT defaulted AS label, CASE WHEN loan_to_income > 0.2 THEN 1 ELSE 0 END AS prediction
  FROM loan_applications WHERE loan_to_income IS NOT NULL)"""


def binary_outcomes(spark: SparkSession, table_dir: str) -> DataFrame:
    """tp, tn, fp, fn of the loan-to-income default rule."""
    return metrics.binary_outcomes(_default_rule(spark, table_dir), "label", "prediction")


DEFAULT_RULE_OUTCOMES_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn
FROM {_RULE_SQL}
"""


def binary_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Precision, recall and F1 of the default rule (0 when undefined)."""
    return metrics.binary_report(binary_outcomes(spark, table_dir)).select("precision", "recall", "f1")


DEFAULT_RULE_REPORT_SQL = f"""
WITH o AS ({DEFAULT_RULE_OUTCOMES_SQL}),
     pr AS (SELECT CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
                   CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM o)
SELECT precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM pr
"""


def confusion_wide(spark: SparkSession, table_dir: str) -> DataFrame:
    """Confusion matrix of the default rule: a row per label, pred_0 and pred_1 columns."""
    return metrics.confusion_wide(_default_rule(spark, table_dir), "label", "prediction", [0, 1])


DEFAULT_RULE_CONFUSION_SQL = f"""
SELECT label, CAST(count(*) FILTER (WHERE prediction = 0) AS BIGINT) AS pred_0,
       CAST(count(*) FILTER (WHERE prediction = 1) AS BIGINT) AS pred_1
FROM {_RULE_SQL} GROUP BY label
"""


def metric_roc_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact ROC AUC of loan-to-income as a default score, ties counted half."""
    loans = load_table(spark, table_dir, "loan_applications")
    scored = loans.where(F.col("loan_to_income").isNotNull() & ~F.isnan("loan_to_income"))
    return metrics.roc_auc(scored, "defaulted", "loan_to_income")


LOAN_TO_INCOME_AUC_SQL = """
WITH d AS (SELECT defaulted AS label, loan_to_income AS s FROM loan_applications
           WHERE loan_to_income IS NOT NULL AND NOT isnan(loan_to_income)),
     r AS (SELECT label, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS avg_rank FROM d),
     t AS (SELECT sum(avg_rank) FILTER (WHERE label = 1) AS rs, count(*) FILTER (WHERE label = 1) AS np,
                  count(*) FILTER (WHERE label = 0) AS nn FROM r)
SELECT CASE WHEN np > 0 AND nn > 0 THEN (rs - np * (np + 1) / 2.0) / (np * nn) END AS roc_auc FROM t
"""


def _size_rule(spark: SparkSession, table_dir: str) -> DataFrame:
    sales = load_table(spark, table_dir, "outlet_sales").where(F.col("outlet_size").isNotNull())
    return sales.select(F.col("outlet_size").alias("label"),
                        lookup("outlet_type", codes.SIZE_FROM_OUTLET_TYPE).alias("prediction"))


_SIZE_RULE_SQL = """(SELECT outlet_size AS label,
  CASE outlet_type WHEN 'Grocery Store' THEN 'Small' WHEN 'Supermarket Type1' THEN 'Medium'
                   WHEN 'Supermarket Type2' THEN 'Medium' WHEN 'Supermarket Type3' THEN 'High' END AS prediction
  FROM outlet_sales WHERE outlet_size IS NOT NULL)"""


def confusion_long(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count of each (true size, predicted size) pair of the type-based size rule."""
    return metrics.confusion_long(_size_rule(spark, table_dir), "label", "prediction")


SIZE_RULE_PAIRS_SQL = f"""
SELECT label, prediction, CAST(count(*) AS BIGINT) AS count FROM {_SIZE_RULE_SQL} GROUP BY label, prediction
"""


def _size_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    return metrics.multiclass_metrics(_size_rule(spark, table_dir), "label", "prediction")


def metric_accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of reports whose outlet size the type-based rule predicts correctly."""
    return _size_metrics(spark, table_dir).select("accuracy")


def metric_weighted_precision(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-size precision of the rule weighted by true-size frequency."""
    return _size_metrics(spark, table_dir).select("weighted_precision")


def metric_weighted_recall(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-size recall of the rule weighted by true-size frequency (equals accuracy)."""
    return _size_metrics(spark, table_dir).select("weighted_recall")


def metric_weighted_f1(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-size F1 of the rule weighted by true-size frequency."""
    return _size_metrics(spark, table_dir).select("weighted_f1")


_SIZE_CLASS_SQL = f"""
WITH d AS {_SIZE_RULE_SQL},
     c AS (SELECT l.label, count(*)::DOUBLE AS nl,
                  (SELECT count(*) FROM d x WHERE x.label = l.label AND x.prediction = l.label)::DOUBLE AS nc,
                  (SELECT count(*) FROM d x WHERE x.prediction = l.label)::DOUBLE AS np
           FROM d l GROUP BY l.label),
     k AS (SELECT *, CASE WHEN np > 0 THEN nc / np ELSE 0.0 END AS pr, CASE WHEN nl > 0 THEN nc / nl ELSE 0.0 END AS rc
           FROM c),
     f AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0.0 END AS f1 FROM k)
"""

SIZE_RULE_ACCURACY_SQL = _SIZE_CLASS_SQL + "SELECT sum(nc) / sum(nl) AS accuracy FROM f"
SIZE_RULE_WEIGHTED_PRECISION_SQL = _SIZE_CLASS_SQL + "SELECT sum(pr * nl) / sum(nl) AS weighted_precision FROM f"
SIZE_RULE_WEIGHTED_RECALL_SQL = _SIZE_CLASS_SQL + "SELECT sum(rc * nl) / sum(nl) AS weighted_recall FROM f"
SIZE_RULE_WEIGHTED_F1_SQL = _SIZE_CLASS_SQL + "SELECT sum(f1 * nl) / sum(nl) AS weighted_f1 FROM f"
