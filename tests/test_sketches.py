"""Sketch-based and schema queries against brute force over the same rows.

The approximate queries promise a bound, not a value: a quantile must be a
present value whose rank run comes within the stated rank error of the
target rank, and a distinct-count estimate must lie within its relative
error of the exact count and never exceed the row count.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from tabforge.queries import aggregates, missing, profiles
from tests.helpers import duck

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _within_rank(values: np.ndarray, v: float, q: float, tol: float) -> bool:
    """True when ``v`` occurs in ``values`` and some rank of its run is within ``tol * n`` of ``ceil(q * n)``."""
    values = np.sort(values)
    n = len(values)
    lo = int(np.searchsorted(values, v, side="left"))
    hi = int(np.searchsorted(values, v, side="right"))
    if hi == lo:
        return False
    target = math.ceil(q * n)
    nearest = min(max(target, lo + 1), hi)
    return abs(nearest - target) <= tol * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_sales_quartiles_are_within_their_rank_error(spark, data_root, folder):
    table_dir = os.path.join(data_root, folder)
    got = aggregates.approx_sales_quantiles(spark, table_dir).toPandas()
    sales = duck(table_dir).execute(
        "SELECT outlet_type, item_outlet_sales AS v FROM outlet_sales WHERE item_outlet_sales IS NOT NULL").df()
    groups = {k: g["v"].to_numpy(dtype=float) for k, g in sales.groupby("outlet_type", dropna=False)}
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        values = groups[row.outlet_type]
        assert row.n == len(values)
        assert row.p25 <= row.p50 <= row.p75
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert _within_rank(values, v, q, 0.01), (row.outlet_type, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_items_are_within_ten_percent(spark, data_root, folder):
    table_dir = os.path.join(data_root, folder)
    got = {r.outlet_identifier: r for r in aggregates.approx_distinct_items(spark, table_dir).toPandas().itertuples()}
    want = duck(table_dir).execute(
        "SELECT outlet_identifier, count(DISTINCT item_identifier) AS d, count(*) AS n "
        "FROM outlet_sales GROUP BY outlet_identifier").df()
    assert len(got) == len(want)
    for w in want.itertuples(index=False):
        g = got[w.outlet_identifier]
        assert g.n_rows == w.n
        assert g.items <= g.n_rows
        assert abs(g.items - w.d) <= 0.1 * w.d


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.1"])
def test_approx_median_fill_is_within_its_rank_error(spark, data_root, folder):
    table_dir = os.path.join(data_root, folder)
    got = missing.impute_median_approx(spark, table_dir).toPandas()
    staff = duck(table_dir).execute("SELECT * FROM staff_records").df()
    assert len(got) == len(staff)
    for c in ["age", "experience", "salary"]:
        present = staff[c].dropna().to_numpy(dtype=float)
        kept = got[got[c].notna()]
        assert (kept[c] == kept[f"{c}_imputed"]).all()
        fills = got.loc[got[c].isna(), f"{c}_imputed"].unique()
        assert len(fills) <= 1
        if len(fills):
            assert _within_rank(present, float(fills[0]), 0.5, 0.001), (c, fills[0])


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_columns_lists_every_column_with_present_counts(spark, data_root, folder):
    table_dir = os.path.join(data_root, folder)
    got = profiles.profile_columns(spark, table_dir).toPandas()
    table = spark.read.parquet(os.path.join(table_dir, "outlet_sales.parquet"))
    assert list(got["column_name"]) == table.columns
    assert list(got["position"]) == list(range(1, len(table.columns) + 1))
    assert list(got["data_type"]) == [f.dataType.simpleString() for f in table.schema.fields]
    con = duck(table_dir)
    for row in got.itertuples(index=False):
        present = f"{row.column_name} IS NOT NULL"
        if row.data_type == "double":
            present += f" AND NOT isnan({row.column_name})"
        want = con.execute(f"SELECT count(*) FROM outlet_sales WHERE {present}").fetchone()[0]
        assert row.non_missing == want, row.column_name
