"""Column selection and reshaping queries.

Each query is one projection; Spark prunes the Parquet scan to the
columns the projection needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import relational
from tabforge.sources.tables import load_table


def select_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pick the item, outlet, price and sales columns of the sales reports (features and label)."""
    sales = load_table(spark, table_dir, "outlet_sales")
    return sales.select("item_identifier", "outlet_identifier", "item_mrp", "item_outlet_sales")


SALES_ITEM_OUTLET_PRICE_SQL = """
SELECT item_identifier, outlet_identifier, item_mrp, item_outlet_sales FROM outlet_sales
"""


def select_by_position(spark: SparkSession, table_dir: str) -> DataFrame:
    """Credit feature columns picked by position: the four after the id and the timestamp."""
    loans = load_table(spark, table_dir, "loan_applications")
    return relational.select_by_position(loans, 2, 6)


LOAN_FEATURES_BY_POSITION_SQL = """
SELECT income, age, loan, loan_to_income FROM loan_applications
"""


def with_column(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staff rows plus each employee's experience two years from now."""
    staff = load_table(spark, table_dir, "staff_records")
    return staff.withColumns({"experience_after_2_years": (F.col("experience") + F.lit(2)).cast("int")})


STAFF_EXPERIENCE_IN_TWO_YEARS_SQL = """
SELECT *, CAST(experience + 2 AS INTEGER) AS experience_after_2_years FROM staff_records
"""


def cast_column(spark: SparkSession, table_dir: str) -> DataFrame:
    """Applicant age as whole years (truncated toward zero), kept in its position."""
    loans = load_table(spark, table_dir, "loan_applications")
    return loans.withColumn("age", F.col("age").cast("int"))


LOAN_AGE_WHOLE_YEARS_SQL = """
SELECT application_id, received_at, income, CAST(trunc(age) AS INTEGER) AS age, loan, loan_to_income, defaulted
FROM loan_applications
"""


def drop_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Biopsy table without its identifier and the empty unnamed trailing column."""
    biopsies = load_table(spark, table_dir, "tumor_biopsies")
    return biopsies.drop("id", "unnamed_32", "no_such_column")


BIOPSIES_WITHOUT_ID_SQL = """
SELECT * EXCLUDE (id, unnamed_32) FROM tumor_biopsies
"""


def normalize_column_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Applicant table with trimmed header names whose inner spaces became '_'."""
    return relational.normalize_column_names(load_table(spark, table_dir, "admission_applicants"))


APPLICANTS_CLEAN_NAMES_SQL = """
SELECT serial_no, gre_score, toefl_score, university_rating, sop, lor, cgpa, research, chance_of_admit
FROM admission_applicants
"""


def rename_column(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staff table with ``experience`` renamed to a display name containing spaces."""
    staff = load_table(spark, table_dir, "staff_records")
    return staff.withColumnsRenamed({"experience": "years of experience"})


STAFF_RENAMED_EXPERIENCE_SQL = """
SELECT employee_id, name, age, experience AS "years of experience", salary, department FROM staff_records
"""
