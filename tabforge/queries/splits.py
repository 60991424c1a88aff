"""Repeatable train / test splits of the credit applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforge.operators.split import exact_split, weighted_split
from tabforge.sources.tables import load_table


def split_weighted(spark: SparkSession, table_dir: str) -> DataFrame:
    """80 / 20 split of applications by a seeded hash of the application id (seed 42)."""
    loans = load_table(spark, table_dir, "loan_applications").select("application_id")
    return weighted_split(loans, "application_id", seed=42, test_percent=20)


def _hash_sql(seed: int, key: str) -> str:
    return f"('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT"


LOAN_SPLIT_80_20_SQL = f"""
SELECT application_id, CASE WHEN {_hash_sql(42, 'application_id')} % 100 >= 80 THEN 'test' ELSE 'train' END AS part
FROM loan_applications
"""


def split_exact(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exactly ceil(n / 10) applications in the test part: the first in seeded-hash order (seed 12529)."""
    loans = load_table(spark, table_dir, "loan_applications").select("application_id")
    return exact_split(loans, "application_id", seed=12529, test_fraction=0.1)


LOAN_SPLIT_EXACT_TENTH_SQL = f"""
SELECT application_id,
       CASE WHEN row_number() OVER (ORDER BY {_hash_sql(12529, 'application_id')}, application_id)
                 <= (SELECT ceil(0.1 * count(*)) FROM loan_applications) THEN 'test' ELSE 'train' END AS part
FROM loan_applications
"""
