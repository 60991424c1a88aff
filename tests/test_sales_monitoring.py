"""Corrections that move reports, months without a base, and outlets that carry everything, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from tabforge.plans.sales_monitoring import assortment_gaps, feature_drift, total_completeness
from tests.test_sales_reports import MONDAY, reports


def at(days):
    return {"loaded_at": MONDAY + dt.timedelta(days=days)}


def test_completeness_follows_a_report_to_another_week(spark):
    later = {"period_start": MONDAY + dt.timedelta(weeks=1)}
    rows = [{"report_id": 1, **at(8), "item_outlet_sales": 10.0}, {"report_id": 1, **at(8), "item_outlet_sales": 10.0},
            {"report_id": 2, **at(8.5), "item_outlet_sales": 4.0}, {"report_id": 2, **at(20), "item_outlet_sales": 5.0, **later},
            {"report_id": 3, **at(12), "item_outlet_sales": float("nan")}, {"report_id": 4, **at(30), "item_outlet_sales": None}]
    found = {(r.period_start, r.days_after): tuple(r)[2:] for r in total_completeness(reports(spark, rows), [1, 2, 7, 30]).collect()}
    second = later["period_start"]
    assert found == {(MONDAY, 1): (1, 10.0, 10.0, 1.0), (MONDAY, 2): (2, 14.0, 10.0, 1.4), (MONDAY, 7): (3, 14.0, 10.0, 1.4),
                     (second, 1): (0, 0.0, 5.0, 0.0), (second, 2): (0, 0.0, 5.0, 0.0), (second, 7): (1, 5.0, 5.0, 1.0)}


def test_drift_of_new_values_and_gaps(spark):
    old = MONDAY - dt.timedelta(weeks=3)
    base = [{"period_start": old, "item_mrp": float(i), "outlet_size": ["Small", "High", None][i % 3]} for i in range(30)]
    new = [{"item_mrp": v, "outlet_size": s} for v, s in
           [(float("nan"), None), (100.0, "Small"), (100.0, "Huge"), (-1.0, "Huge")]]
    drift = lambda rows: feature_drift(reports(spark, rows), MONDAY.date(), ["item_mrp", "outlet_size"], ["item_mrp"]).collect()
    found = {r.feature: tuple(r) for r in drift(base + new)}
    assert found["outlet_size"] == ("2024-01", "outlet_size", 4, pytest.approx(0.5), 0.5)
    # A quarter is missing (new), half lies above the last decile and a quarter below the first: 0.1 of the base each.
    assert found["item_mrp"] == ("2024-01", "item_mrp", 4, pytest.approx(0.25 + 0.4 + 0.15), 0.25)
    assert {tuple(r)[2:] for r in drift(new)} == {(4, None, None)}


def test_gaps_are_the_items_peers_carry_most(spark):
    carried = {"A": "pqrs", "B": "pq", "C": "q", "D": "t", "E": "z"}
    rows = [{"outlet_identifier": o, "item_identifier": i, "outlet_type": "Kiosk" if o == "E" else "Grocery Store",
             "item_outlet_sales": {"r": 9.0, "t": None}.get(i, 1.0)} for o, items in carried.items() for i in items]
    found = {(r["outlet_identifier"], r["rank"]): tuple(r)[2:] for r in assortment_gaps(reports(spark, rows), 2).collect()}
    p, q, r, t = ("p", 2, 2.0), ("q", 3, 3.0), ("r", 1, 9.0), ("t", 1, 0.0)
    assert found == {("A", 1): t, ("B", 1): r, ("B", 2): ("s", 1, 1.0), ("C", 1): p, ("C", 2): r, ("D", 1): q, ("D", 2): p}
