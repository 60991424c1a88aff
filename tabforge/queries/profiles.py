"""Profiling queries: schema table, summaries, quartiles, histograms and correlations."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import profile
from tabforge.operators.correlation import pairwise_correlations
from tabforge.sources.tables import TUMOR_FEATURES, load_table

QUARTILE_COLUMNS = ["item_weight", "item_visibility", "item_mrp", "outlet_establishment_year", "item_outlet_sales"]
HISTOGRAM_COLUMNS = ["item_weight", "item_visibility", "item_mrp", "item_outlet_sales"]
PAIR_COLUMNS = ["item_mrp", "item_visibility", "item_outlet_sales"]


def profile_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Position, name, type and present-value count of every sales column."""
    return profile.profile_columns(load_table(spark, table_dir, "outlet_sales"))


def describe_basic(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each staff column (text min and max for text)."""
    return profile.describe(load_table(spark, table_dir, "staff_records"))


STAFF_SUMMARY_SQL = """
SELECT 'employee_id' AS column_name, CAST(count(employee_id) AS BIGINT) AS count, avg(employee_id) AS mean,
       stddev_samp(employee_id) AS stddev, CAST(min(employee_id) AS DOUBLE) AS min_value,
       CAST(max(employee_id) AS DOUBLE) AS max_value, NULL::VARCHAR AS text_min, NULL::VARCHAR AS text_max
FROM staff_records
UNION ALL SELECT 'name', count(name), NULL, NULL, NULL, NULL, min(name), max(name) FROM staff_records
UNION ALL SELECT 'age', count(age), avg(age), stddev_samp(age), min(age), max(age), NULL, NULL FROM staff_records
UNION ALL SELECT 'experience', count(experience), avg(experience), stddev_samp(experience), min(experience),
                 max(experience), NULL, NULL FROM staff_records
UNION ALL SELECT 'salary', count(salary), avg(salary), stddev_samp(salary), min(salary), max(salary), NULL, NULL
FROM staff_records
UNION ALL SELECT 'department', count(department), NULL, NULL, NULL, NULL, min(department), max(department)
FROM staff_records
"""


def describe_quartiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, mean, std, min, interpolated quartiles and max of the numeric sales columns."""
    return profile.describe_with_quartiles(load_table(spark, table_dir, "outlet_sales"), QUARTILE_COLUMNS)


def _quartile_sql(c: str) -> str:
    v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
    return (f"SELECT '{c}' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, "
            f"min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, "
            f"quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT {v} AS v FROM outlet_sales)")


SALES_QUARTILES_SQL = "\nUNION ALL\n".join(_quartile_sql(c) for c in QUARTILE_COLUMNS)


def column_histograms(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ten equal-width bins of each numeric sales column, empty bins included."""
    return profile.column_histograms(load_table(spark, table_dir, "outlet_sales"), HISTOGRAM_COLUMNS, 10)


def pairwise_bins(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ten-by-ten joint bin counts of each pair of price, visibility and sales."""
    return profile.pairwise_bins(load_table(spark, table_dir, "outlet_sales"), PAIR_COLUMNS, 10)


def _nanfree(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _bin_expr(v: str, lo: str, hi: str) -> str:
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0 WHEN {v} >= {hi} THEN 9 "
            f"ELSE least(CAST(floor(({v} - {lo}) / (({hi} - {lo}) / 10)) AS INTEGER), 9) END")


def _histogram_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, g.bin, g.lo + g.bin * ((g.hi - g.lo) / 10) AS lower,
       g.lo + (g.bin + 1) * ((g.hi - g.lo) / 10) AS upper, CAST(count(b.bin) AS BIGINT) AS count
FROM (SELECT range::INTEGER AS bin, lo, hi FROM range(10),
      (SELECT min({_nanfree(c)}) AS lo, max({_nanfree(c)}) AS hi FROM outlet_sales)) g
LEFT JOIN (SELECT {_bin_expr('s.v', 'b.lo', 'b.hi')} AS bin
           FROM (SELECT {_nanfree(c)} AS v FROM outlet_sales) s,
                (SELECT min({_nanfree(c)}) AS lo, max({_nanfree(c)}) AS hi FROM outlet_sales) b) b
  ON b.bin = g.bin
GROUP BY g.bin, g.lo, g.hi"""


SALES_HISTOGRAMS_SQL = "\nUNION ALL\n".join(_histogram_sql(c) for c in HISTOGRAM_COLUMNS)


def _pair_sql(x: str, y: str) -> str:
    return f"""SELECT '{x}' AS x_column, '{y}' AS y_column, bx AS x_bin, b_y AS y_bin, CAST(count(*) AS BIGINT) AS count
FROM (SELECT {_bin_expr('s.xv', 'b.lox', 'b.hix')} AS bx, {_bin_expr('s.yv', 'b.loy', 'b.hiy')} AS b_y
      FROM (SELECT {_nanfree(x)} AS xv, {_nanfree(y)} AS yv FROM outlet_sales) s,
           (SELECT min({_nanfree(x)}) AS lox, max({_nanfree(x)}) AS hix,
                   min({_nanfree(y)}) AS loy, max({_nanfree(y)}) AS hiy FROM outlet_sales) b)
WHERE bx IS NOT NULL AND b_y IS NOT NULL GROUP BY bx, b_y"""


SALES_PAIR_GRID_SQL = "\nUNION ALL\n".join(
    _pair_sql(PAIR_COLUMNS[i], PAIR_COLUMNS[j]) for i in range(3) for j in range(i + 1, 3)
)


def biopsy_correlations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Correlation of every pair of biopsy measurements, and of each with the diagnosis (malignant is 1)."""
    biopsies = load_table(spark, table_dir, "tumor_biopsies")
    malignant = F.when(F.col("diagnosis") == "M", 1.0).when(F.col("diagnosis") == "B", 0.0)
    return pairwise_correlations(biopsies.withColumn("diagnosis", malignant), ["diagnosis", *TUMOR_FEATURES])


def _correlation_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND NOT isnan({x}) AND {y} IS NOT NULL AND NOT isnan({y})"
    return (f"SELECT '{x}' AS first_column, '{y}' AS second_column, count(*) AS n_rows, "
            f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END AS correlation "
            f"FROM b WHERE {both}")


BIOPSY_CORRELATIONS_SQL = (
    "WITH b AS (SELECT * REPLACE (CASE diagnosis WHEN 'M' THEN 1.0::DOUBLE WHEN 'B' THEN 0.0::DOUBLE END AS diagnosis) "
    "FROM tumor_biopsies)\n"
    + "\nUNION ALL ".join(_correlation_sql(x, y) for x, y in combinations(["diagnosis", *TUMOR_FEATURES], 2)))
