"""Shared operators on small tables built here, with one key holding a third of the rows.

Each result is checked against a brute-force answer computed with pandas
from the same rows; the inputs include NULL keys, exact copies and ties.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from tabforge.operators.relational import global_positions, latest_per_key

N = 3000
HOT = 7


def _deliveries(spark):
    """Made-up deliveries: key HOT has a third of the rows, some rows repeat, some keys are NULL."""
    rows = []
    for i in range(N):
        key = HOT if i % 3 == 0 else (None if i % 97 == 0 else i % 500)
        rows.append((key, i % 41, f"v{i % 13}"))
    rows += rows[:50]
    return spark.createDataFrame(rows, "k bigint, t int, v string")


def test_latest_per_key_keeps_the_latest_row_of_every_key(spark):
    df = _deliveries(spark)
    got = latest_per_key(df, "k", "t", tie_break=["v"]).toPandas().sort_values("k").reset_index(drop=True)
    pdf = df.toPandas().dropna(subset=["k"])
    want = (pdf.sort_values(["k", "t", "v"], ascending=[True, False, False])
            .drop_duplicates("k").sort_values("k").reset_index(drop=True))
    assert len(got) == pdf["k"].nunique()
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_global_positions_number_rows_in_sort_order_despite_a_hot_value(spark):
    df = _deliveries(spark).withColumn("row", F.monotonically_increasing_id())
    got = global_positions(df, [F.col("k").asc_nulls_first(), F.col("row")], n_partitions=8, name="pos").toPandas()
    assert sorted(got["pos"]) == list(range(1, len(got) + 1))
    ordered = got.sort_values("pos")
    keys = ordered["k"].fillna(-1).tolist()
    assert keys == sorted(keys)
    hot = ordered[ordered["k"] == HOT]
    assert hot["row"].is_monotonic_increasing
