"""Outlet trends, item records and the monthly audit against plain versions, on rows built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from tabforge.plans.sales_reports import item_records, monthly_feed_audit, weekly_trend
from tabforge.sources.tables import OUTLET_SALES

MONDAY = dt.datetime(2024, 1, 1)
FIXED = {"period_start": MONDAY, "loaded_at": MONDAY + dt.timedelta(days=8), "item_identifier": "FDA15", "item_weight": 5.0,
         "item_fat_content": "LF", "item_visibility": 0.1, "item_type": "Dairy", "item_mrp": 10.0,
         "outlet_identifier": "OUT1", "outlet_establishment_year": 1999, "outlet_size": "Small",
         "outlet_location_type": "Tier 1", "outlet_type": "Grocery Store", "item_outlet_sales": 1.0}


def reports(spark, rows):
    """Sales reports numbered from 0; columns that a row doesn't name hold fixed values."""
    full = [{"report_id": i, **FIXED, **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r[f.name] for f in OUTLET_SALES.fields) for r in full], OUTLET_SALES)


def test_trend_takes_missing_weeks_for_gaps(spark):
    rng = random.Random(5)
    weeks = sorted(rng.sample(range(120), 70))
    sales = {("OUT1", w): rng.choice([None, 0.0, -3.0, 10.0 * w]) for w in weeks} | {("OUT2", w): 7.0 for w in (0, 52)}
    found = weekly_trend(reports(spark, [
        {"outlet_identifier": o, "period_start": MONDAY + dt.timedelta(weeks=w), "item_outlet_sales": v}
        for (o, w), v in sales.items()])).collect()
    assert len(found) == len(sales)
    for r in found:
        week = (r.period_start - MONDAY).days // 7
        recent = [v for back in range(1, 5) if (v := sales.get((r.outlet_identifier, week - back))) is not None]
        year_ago = sales.get((r.outlet_identifier, week - 52))
        total = sales[r.outlet_identifier, week]
        assert (r.total_sales, r.year_ago_sales) == (total, year_ago)
        assert r.recent_mean == (pytest.approx(sum(recent) / len(recent)) if recent else None)
        assert r.year_ratio == (total / year_ago if total is not None and year_ago and year_ago > 0 else None)


def test_item_records_settle_ties_and_gaps(spark):
    nan = float("nan")
    rows = [{"item_weight": 7.0, "item_fat_content": "reg", "item_type": "Meat"},
            {"item_weight": 5.0, "item_fat_content": " LOW FAT", "item_type": "Dairy"},
            {"item_weight": None, "item_fat_content": "Regular ", "item_type": None},
            {"item_weight": nan, "item_fat_content": "?", "item_type": "Dairy", "item_mrp": 12.0},
            {"item_identifier": "B", "item_weight": nan, "item_fat_content": "none", "item_type": None, "item_mrp": 3.0},
            {"item_identifier": "b", "period_start": MONDAY + dt.timedelta(weeks=1), "item_mrp": 4.0},
            {"item_identifier": "b", "item_mrp": 5.0}]
    found = {r.item_identifier: tuple(r)[1:] for r in item_records(reports(spark, rows)).collect()}
    assert found == {"FDA15": ("Dairy", "Regular", 5.0, 12.0, 4, True), "B": (None, None, None, 3.0, 1, False),
                     "b": ("Dairy", "Low Fat", 5.0, 4.0, 2, False)}


def test_audit_tells_repeats_corrections_and_late_rows_apart(spark):
    at = lambda days: {"loaded_at": MONDAY + dt.timedelta(days=days)}
    rows = [{"report_id": 1, **at(8)}, {"report_id": 1, **at(8)},
            {"report_id": 1, **at(40), "item_outlet_sales": -2.0},
            {"report_id": 2, **at(10), "item_weight": None}, {"report_id": 2, **at(10), "item_weight": None},
            {"report_id": 3, **at(11), "item_fat_content": "fat", "item_outlet_sales": None}]
    table = reports(spark, rows)
    found = {r.month: r.asDict() for r in monthly_feed_audit(table).collect()}
    assert {m: [v for k, v in r.items() if k != "month"] for m, r in found.items()} == {
        "2024-01": [5, 2, 0, 1, 1, 1, 0, 1], "2024-02": [1, 0, 1, 1, 0, 0, 1, 0]}
    assert sum(r["n_rows"] - r["n_repeats"] for r in found.values()) == table.distinct().count()
