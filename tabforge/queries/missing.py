"""Missing-value queries over the staff roster and the sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.recode import nan_to_null
from tabforge.operators.missing import fit_imputer, impute_approx_median, impute_exact_median, impute_group_mean as _impute_group_mean
from tabforge.sources.tables import load_table

STAFF_NUMBERS = ["age", "experience", "salary"]
STAFF_ATTRIBUTES = ["name", "age", "experience", "salary", "department"]


def _staff(spark: SparkSession, table_dir: str) -> DataFrame:
    return load_table(spark, table_dir, "staff_records")


def dropna_any(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staff rows without any missing value."""
    return _staff(spark, table_dir).na.drop(how="any")


STAFF_COMPLETE_ROWS_SQL = """
SELECT * FROM staff_records
WHERE employee_id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND experience IS NOT NULL
  AND salary IS NOT NULL AND department IS NOT NULL
"""


def dropna_all(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staff attributes (id left out), dropping rows where all five are missing."""
    return _staff(spark, table_dir).select(*STAFF_ATTRIBUTES).na.drop(how="all")


STAFF_NOT_ALL_MISSING_SQL = """
SELECT name, age, experience, salary, department FROM staff_records
WHERE NOT (name IS NULL AND age IS NULL AND experience IS NULL AND salary IS NULL AND department IS NULL)
"""


def dropna_thresh(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staff attributes of rows with at least three of the five present."""
    return _staff(spark, table_dir).select(*STAFF_ATTRIBUTES).na.drop(thresh=3)


STAFF_AT_LEAST_THREE_PRESENT_SQL = """
SELECT name, age, experience, salary, department FROM staff_records
WHERE (CAST(name IS NOT NULL AS INT) + CAST(age IS NOT NULL AS INT) + CAST(experience IS NOT NULL AS INT)
       + CAST(salary IS NOT NULL AS INT) + CAST(department IS NOT NULL AS INT)) >= 3
"""


def dropna_subset(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staff rows with a known experience, whatever else is missing."""
    return _staff(spark, table_dir).na.drop(subset=["experience"])


STAFF_WITH_EXPERIENCE_SQL = "SELECT * FROM staff_records WHERE experience IS NOT NULL"


def fillna_string(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing text set to 'Missing'; numeric gaps stay."""
    return _staff(spark, table_dir).na.fill("Missing")


STAFF_TEXT_FILLED_SQL = """
SELECT employee_id, coalesce(name, 'Missing') AS name, age, experience, salary,
       coalesce(department, 'Missing') AS department FROM staff_records
"""


def fillna_numeric(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing numbers set to 0 of each column's type; text gaps stay."""
    return _staff(spark, table_dir).na.fill(0)


STAFF_NUMBERS_ZERO_FILLED_SQL = """
SELECT employee_id, name, coalesce(age, 0) AS age, coalesce(experience, 0) AS experience,
       coalesce(salary, 0) AS salary, department FROM staff_records
"""


def fillna_subset(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing age and experience set to 0; other gaps untouched."""
    return _staff(spark, table_dir).na.fill(0, subset=["age", "experience"])


STAFF_AGE_EXPERIENCE_ZERO_FILLED_SQL = """
SELECT employee_id, name, coalesce(age, 0) AS age, coalesce(experience, 0) AS experience, salary, department
FROM staff_records
"""


def _imputed(spark: SparkSession, table_dir: str, strategy: str, relative_error: float = 0.001) -> DataFrame:
    staff = _staff(spark, table_dir)
    return fit_imputer(staff, STAFF_NUMBERS, strategy, relative_error).transform(staff)


def impute_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staff with ``<c>_imputed`` columns: gaps set to the column mean, truncated to int."""
    return _imputed(spark, table_dir, "mean")


STAFF_MEAN_IMPUTED_SQL = """
WITH m AS (SELECT avg(age) AS a, avg(experience) AS e, avg(salary) AS s FROM staff_records)
SELECT r.*, coalesce(age, CAST(trunc(m.a) AS INTEGER)) AS age_imputed,
       coalesce(experience, CAST(trunc(m.e) AS INTEGER)) AS experience_imputed,
       coalesce(salary, CAST(trunc(m.s) AS INTEGER)) AS salary_imputed
FROM staff_records r, m
"""


def impute_median(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staff with ``<c>_imputed`` columns: gaps set to the exact lower median."""
    return impute_exact_median(_staff(spark, table_dir), STAFF_NUMBERS)


STAFF_MEDIAN_IMPUTED_SQL = """
WITH m AS (SELECT quantile_disc(age, 0.5) AS a, quantile_disc(experience, 0.5) AS e,
                  quantile_disc(salary, 0.5) AS s FROM staff_records)
SELECT r.*, coalesce(age, m.a) AS age_imputed, coalesce(experience, m.e) AS experience_imputed,
       coalesce(salary, m.s) AS salary_imputed
FROM staff_records r, m
"""


def impute_median_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staff with ``<c>_imputed`` columns: gaps set to a median within rank error 0.001 (a sketch on large columns)."""
    return impute_approx_median(_staff(spark, table_dir), STAFF_NUMBERS, 0.001)


def impute_mode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staff with ``<c>_imputed`` columns: gaps set to the most frequent value (smallest on ties)."""
    return _imputed(spark, table_dir, "mode")


STAFF_MODE_IMPUTED_SQL = """
WITH a AS (SELECT age AS v FROM staff_records WHERE age IS NOT NULL GROUP BY age
           ORDER BY count(*) DESC, age LIMIT 1),
     e AS (SELECT experience AS v FROM staff_records WHERE experience IS NOT NULL GROUP BY experience
           ORDER BY count(*) DESC, experience LIMIT 1),
     s AS (SELECT salary AS v FROM staff_records WHERE salary IS NOT NULL GROUP BY salary
           ORDER BY count(*) DESC, salary LIMIT 1)
SELECT r.*, coalesce(age, a.v) AS age_imputed, coalesce(experience, e.v) AS experience_imputed,
       coalesce(salary, s.v) AS salary_imputed
FROM staff_records r, a, e, s
"""


def impute_group_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Item weights with gaps (NULL or NaN) filled by the mean weight of the item's type."""
    sales = load_table(spark, table_dir, "outlet_sales").select("report_id", "loaded_at", "item_type", "item_weight")
    filled = _impute_group_mean(sales, "item_weight", ["item_type"], "item_weight_filled")
    return filled.select("report_id", "loaded_at", "item_type", nan_to_null("item_weight").alias("item_weight"),
                         "item_weight_filled")


WEIGHT_FILLED_BY_ITEM_TYPE_SQL = """
WITH s AS (SELECT report_id, loaded_at, item_type,
                  CASE WHEN isnan(item_weight) THEN NULL ELSE item_weight END AS item_weight FROM outlet_sales),
     m AS (SELECT item_type, avg(item_weight) AS mw FROM s WHERE item_type IS NOT NULL GROUP BY item_type)
SELECT s.report_id, s.loaded_at, s.item_type, s.item_weight, coalesce(s.item_weight, m.mw) AS item_weight_filled
FROM s LEFT JOIN m ON s.item_type = m.item_type
"""
