"""Grouped and global aggregates, sorts and previews.

Grouped aggregates run as partial aggregate -> shuffle on the keys ->
final aggregate, so a hot key (one outlet holds a tenth of all reports) is
combined map-side before it reaches the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.missing import group_means
from tabforge.operators.profile import value_counts as _value_counts
from tabforge.operators.relational import attach_small, global_positions
from tabforge.sources.tables import load_table

# Rank error of the approximate quantile sketch: 1 / accuracy of the rank.
QUANTILE_ACCURACY = 10_000


def group_sum(spark: SparkSession, table_dir: str) -> DataFrame:
    """Total reported sales per outlet type (every delivery counted as stored)."""
    sales = load_table(spark, table_dir, "outlet_sales")
    return sales.groupBy("outlet_type").agg(F.sum("item_outlet_sales").alias("sum_item_outlet_sales"))


SALES_TOTAL_PER_OUTLET_TYPE_SQL = """
SELECT outlet_type, sum(item_outlet_sales) AS sum_item_outlet_sales FROM outlet_sales GROUP BY outlet_type
"""


def group_max(spark: SparkSession, table_dir: str) -> DataFrame:
    """Highest list price per item type."""
    sales = load_table(spark, table_dir, "outlet_sales")
    return sales.groupBy("item_type").agg(F.max("item_mrp").alias("max_item_mrp"))


MAX_PRICE_PER_ITEM_TYPE_SQL = "SELECT item_type, max(item_mrp) AS max_item_mrp FROM outlet_sales GROUP BY item_type"


def group_min(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lowest list price per item type."""
    sales = load_table(spark, table_dir, "outlet_sales")
    return sales.groupBy("item_type").agg(F.min("item_mrp").alias("min_item_mrp"))


MIN_PRICE_PER_ITEM_TYPE_SQL = "SELECT item_type, min(item_mrp) AS min_item_mrp FROM outlet_sales GROUP BY item_type"


def group_avg(spark: SparkSession, table_dir: str) -> DataFrame:
    """Average salary per department (NULL department is one group)."""
    staff = load_table(spark, table_dir, "staff_records")
    return staff.groupBy("department").agg(F.avg("salary").alias("avg_salary"))


AVG_SALARY_PER_DEPARTMENT_SQL = "SELECT department, avg(salary) AS avg_salary FROM staff_records GROUP BY department"


def group_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staff rows per department, missing department included."""
    return load_table(spark, table_dir, "staff_records").groupBy("department").count()


STAFF_PER_DEPARTMENT_SQL = """
SELECT department, CAST(count(*) AS BIGINT) AS count FROM staff_records GROUP BY department
"""


def group_count_multi(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sales reports per (location tier, outlet size); a NULL size is its own value."""
    return load_table(spark, table_dir, "outlet_sales").groupBy("outlet_location_type", "outlet_size").count()


REPORTS_PER_TIER_AND_SIZE_SQL = """
SELECT outlet_location_type, outlet_size, CAST(count(*) AS BIGINT) AS count
FROM outlet_sales GROUP BY outlet_location_type, outlet_size
"""


def global_agg(spark: SparkSession, table_dir: str) -> DataFrame:
    """Total salary of the whole staff table, from a column-to-function map."""
    staff = load_table(spark, table_dir, "staff_records")
    return staff.agg({"salary": "sum"}).toDF("total_salary").select(F.col("total_salary").cast("bigint"))


TOTAL_SALARY_SQL = "SELECT CAST(sum(salary) AS BIGINT) AS total_salary FROM staff_records"


def global_agg_sql(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean chance of admission over all applicants, as an aliased SQL expression."""
    applicants = load_table(spark, table_dir, "admission_applicants")
    return applicants.selectExpr("mean(chance_of_admit) as mean_chance_of_admit")


MEAN_CHANCE_OF_ADMIT_SQL = "SELECT avg(chance_of_admit) AS mean_chance_of_admit FROM admission_applicants"


def pivot_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Survey answers by education (rows) and purchase outcome (columns), zero-filled.

    The outcome values are given, so no job is spent discovering them and
    both columns always exist.
    """
    survey = load_table(spark, table_dir, "purchase_responses")
    wide = survey.groupBy("education").pivot("purchased", ["No", "Yes"]).count().na.fill(0, ["No", "Yes"])
    return wide.select("education", F.col("No").cast("bigint").alias("purchased_no"),
                       F.col("Yes").cast("bigint").alias("purchased_yes"))


EDUCATION_BY_PURCHASE_SQL = """
SELECT education,
       CAST(count(*) FILTER (WHERE purchased = 'No') AS BIGINT) AS purchased_no,
       CAST(count(*) FILTER (WHERE purchased = 'Yes') AS BIGINT) AS purchased_yes
FROM purchase_responses GROUP BY education
"""


def value_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Frequency of each fat-content spelling, most frequent first (rank 1), ties by value."""
    return _value_counts(load_table(spark, table_dir, "outlet_sales"), "item_fat_content")


FAT_CONTENT_SPELLING_COUNTS_SQL = """
SELECT item_fat_content, count, CAST(row_number() OVER (ORDER BY count DESC, item_fat_content) AS INTEGER) AS rank
FROM (SELECT item_fat_content, CAST(count(*) AS BIGINT) AS count FROM outlet_sales
      WHERE item_fat_content IS NOT NULL GROUP BY item_fat_content)
"""


def group_transform_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each report with its outlet's mean reported sales; the row count is unchanged.

    The means are a partial aggregate joined back as a broadcast, not a
    window over the outlet: one outlet holds a tenth of all rows and a
    window would put all of them in a single task.
    """
    sales = load_table(spark, table_dir, "outlet_sales").select(
        "report_id", "loaded_at", "outlet_identifier", "item_outlet_sales")
    means = group_means(sales, "item_outlet_sales", ["outlet_identifier"], "outlet_mean_sales")
    return attach_small(sales, means, ["outlet_identifier"]).select(
        "report_id", "loaded_at", "outlet_identifier", "item_outlet_sales", "outlet_mean_sales")


OUTLET_MEAN_ON_EVERY_REPORT_SQL = """
SELECT report_id, loaded_at, outlet_identifier, item_outlet_sales,
       avg(item_outlet_sales) OVER (PARTITION BY outlet_identifier) AS outlet_mean_sales
FROM outlet_sales WHERE outlet_identifier IS NOT NULL
UNION ALL
SELECT report_id, loaded_at, outlet_identifier, item_outlet_sales, NULL FROM outlet_sales WHERE outlet_identifier IS NULL
"""


def order_by(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staff sorted by age (missing ages first), then id, with each row's 1-based position.

    Positions come from a range-partitioned sort numbered per partition, so
    no step puts the whole table in one task.
    """
    staff = load_table(spark, table_dir, "staff_records")
    ordered = global_positions(staff, [F.col("age").asc_nulls_first(), F.col("employee_id").asc()],
                               name="sort_position")
    return ordered.select("sort_position", "employee_id", "name", "age", "experience", "salary", "department")


STAFF_BY_AGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY age NULLS FIRST, employee_id) AS BIGINT) AS sort_position,
       employee_id, name, age, experience, salary, department
FROM staff_records
"""


def head_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five credit applications with the smallest application numbers (a top-k preview)."""
    loans = load_table(spark, table_dir, "loan_applications")
    return loans.orderBy("application_id").limit(5)


FIRST_FIVE_APPLICATIONS_SQL = "SELECT * FROM loan_applications ORDER BY application_id LIMIT 5"


def staff_department_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Payroll summary per department in one pass: rows, salaries, total, mean, max and min."""
    staff = load_table(spark, table_dir, "staff_records")
    return staff.groupBy("department").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("salary").alias("n_salaries"),
        F.sum("salary").cast("bigint").alias("total_salary"),
        F.avg("salary").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
    )


PAYROLL_PER_DEPARTMENT_SQL = """
SELECT department, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(salary) AS BIGINT) AS n_salaries,
       CAST(sum(salary) AS BIGINT) AS total_salary, avg(salary) AS avg_salary,
       max(salary) AS max_salary, min(salary) AS min_salary
FROM staff_records GROUP BY department
"""


def approx_distinct_items(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct items per outlet (HyperLogLog++, about 1% error), capped by the exact row count.

    The sketch is partially aggregated per partition, so a hot outlet costs
    one small sketch per task, not a hash set of its items.
    """
    sales = load_table(spark, table_dir, "outlet_sales")
    return sales.groupBy("outlet_identifier").agg(
        F.approx_count_distinct("item_identifier", rsd=0.01).alias("_items"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select("outlet_identifier", F.least("_items", "n_rows").alias("items"), "n_rows")


def approx_sales_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate quartiles of reported sales per outlet type (rank error 1 / 10,000)."""
    sales = load_table(spark, table_dir, "outlet_sales")
    q = F.percentile_approx("item_outlet_sales", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        sales.where(F.col("item_outlet_sales").isNotNull())
        .groupBy("outlet_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("outlet_type", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p75"))
    )
