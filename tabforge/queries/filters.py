"""Row filters.

A row is kept only when its predicate is TRUE, so a NULL comparison drops
the row under a predicate and under its negation alike.  Every predicate
here reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.sources.tables import load_table


def filter_sql(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staff aged 30 or younger, with the predicate given as SQL text."""
    return load_table(spark, table_dir, "staff_records").filter("age <= 30")


STAFF_AGED_30_OR_LESS_SQL = "SELECT * FROM staff_records WHERE age <= 30"


def filter_project(spark: SparkSession, table_dir: str) -> DataFrame:
    """Item and sales of grocery-store reports; the filter column is not returned."""
    sales = load_table(spark, table_dir, "outlet_sales")
    return sales.filter(F.col("outlet_type") == "Grocery Store").select("item_identifier", "item_outlet_sales")


GROCERY_ITEM_SALES_SQL = """
SELECT item_identifier, item_outlet_sales FROM outlet_sales WHERE outlet_type = 'Grocery Store'
"""


def filter_compare(spark: SparkSession, table_dir: str) -> DataFrame:
    """Credit applications with a yearly income of at most 30,000."""
    loans = load_table(spark, table_dir, "loan_applications")
    return loans.filter(F.col("income") <= 30000)


LOW_INCOME_APPLICATIONS_SQL = "SELECT * FROM loan_applications WHERE income <= 30000"


def filter_not(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staff rows failing 'aged 30 or younger'; NULL ages fail both ways and are dropped."""
    staff = load_table(spark, table_dir, "staff_records")
    return staff.filter(~(F.col("age") <= 30))


STAFF_OVER_30_SQL = "SELECT * FROM staff_records WHERE NOT (age <= 30)"


def filter_and(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sales reports with a list price in [100, 150], both ends included."""
    sales = load_table(spark, table_dir, "outlet_sales")
    return sales.filter((F.col("item_mrp") >= 100) & (F.col("item_mrp") <= 150)).select(
        "report_id", "loaded_at", "item_identifier", "item_mrp")


MID_PRICE_REPORTS_SQL = """
SELECT report_id, loaded_at, item_identifier, item_mrp FROM outlet_sales WHERE item_mrp >= 100 AND item_mrp <= 150
"""


def filter_or(spark: SparkSession, table_dir: str) -> DataFrame:
    """Applications from the youngest (under 20, negative ages included) or oldest (over 60)."""
    loans = load_table(spark, table_dir, "loan_applications")
    return loans.filter((F.col("age") < 20) | (F.col("age") > 60)).select("application_id", "age", "defaulted")


YOUNGEST_OR_OLDEST_APPLICANTS_SQL = """
SELECT application_id, age, defaulted FROM loan_applications WHERE age < 20 OR age > 60
"""


def filter_equal_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number of reports from medium-size outlets in tier 3 locations."""
    sales = load_table(spark, table_dir, "outlet_sales")
    return sales.filter((F.col("outlet_size") == "Medium") & (F.col("outlet_location_type") == "Tier 3")).agg(
        F.count(F.lit(1)).alias("n"))


MEDIUM_TIER3_REPORT_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n FROM outlet_sales WHERE outlet_size = 'Medium' AND outlet_location_type = 'Tier 3'
"""
