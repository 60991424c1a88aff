"""The report feed: corrections that move reports, restarts with a new checkpoint, deliveries of only bad rows."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from tabforge.operators.missing import impute_approx_median
from tabforge.operators.profile import exact_lower_medians, exact_quantiles, ranked_values
from tabforge.plans import ingest
from tabforge.plans.ingest import (
    SALES_COLUMNS,
    completed_versions,
    ingest_sales_feed,
    merge_newer_deliveries,
    read_current,
    upsert_reports,
)
from tabforge.sources.tables import OUTLET_SALES
from tabforge.streaming.report_feed import TOTALS_SCHEMA, ReportFeedSink, read_latest, start_report_feed, weekly_totals


def reports(spark, rows):
    """Reports from (report_id, week, hour of arrival, outlet, sales); other columns hold fixed values."""
    monday = dt.datetime(2024, 1, 1)
    fixed = {"item_identifier": "FDA15", "item_mrp": 10.0, "item_visibility": 0.1}
    full = [tuple({**fixed, "report_id": i, "period_start": None if week is None else monday + dt.timedelta(weeks=week),
                   "loaded_at": monday + dt.timedelta(hours=hour), "outlet_identifier": outlet,
                   "item_outlet_sales": sales}.get(f.name) for f in OUTLET_SALES.fields)
            for i, week, hour, outlet, sales in rows]
    return spark.createDataFrame(full, OUTLET_SALES)


def same_totals(a, b):
    rows = lambda df: sorted(map(tuple, df.select("outlet_identifier", "period_start", "n_reports", "total_sales",
                                                  "n_unreported").collect()), key=repr)
    return rows(a) == rows(b)


def test_totals_follow_a_report_that_moves(spark, scratch):
    sink = ReportFeedSink(f"{scratch}/current", f"{scratch}/bad", f"{scratch}/weekly")
    sink(reports(spark, [(1, 0, 1, "OUT1", 10.0), (2, 0, 1, "OUT1", 7.0), (3, 1, 1, "OUT2", 1.0)]), 0)
    sink(reports(spark, [(1, 5, 2, "OUT9", 11.0), (3, 1, 0, "OUT2", 99.0)]), 1)
    totals = read_latest(spark, f"{scratch}/weekly", TOTALS_SCHEMA)
    assert same_totals(totals, weekly_totals(read_current(spark, f"{scratch}/current")))
    assert {(r.outlet_identifier, r.n_reports, r.total_sales) for r in totals.collect()} == {
        ("OUT1", 1, 7.0), ("OUT9", 1, 11.0), ("OUT2", 1, 1.0)}


def test_totals_count_later_reports_without_outlet_or_week(spark, scratch):
    sink = ReportFeedSink(f"{scratch}/current", f"{scratch}/bad", f"{scratch}/weekly")
    sink(reports(spark, [(1, 0, 1, "OUT1", 10.0), (2, 0, 1, None, 7.0)]), 0)
    sink(reports(spark, [(2, 0, 2, None, 8.0), (3, 0, 2, None, 1.0), (4, None, 2, "OUT1", 2.0)]), 1)
    totals = read_latest(spark, f"{scratch}/weekly", TOTALS_SCHEMA)
    assert same_totals(totals, weekly_totals(read_current(spark, f"{scratch}/current")))
    assert {(r.outlet_identifier, r.n_reports, r.total_sales) for r in totals.collect()} == {
        ("OUT1", 1, 10.0), (None, 2, 9.0), ("OUT1", 1, 2.0)}


def test_a_new_checkpoint_loses_no_delivery(spark, scratch):
    source = f"{scratch}/deliveries"
    for turn in range(3):
        reports(spark, [(turn, turn, turn, "OUT1", 1.0), (None, 0, turn, "OUT1", 1.0)]).write.mode("append").parquet(source)
        start_report_feed(spark, source, f"{scratch}/current", f"{scratch}/bad", f"{scratch}/checkpoint{turn}",
                          f"{scratch}/weekly").awaitTermination()
    current = read_current(spark, f"{scratch}/current")
    assert sorted(r.report_id for r in current.collect()) == [0, 1, 2]
    assert same_totals(read_latest(spark, f"{scratch}/weekly", TOTALS_SCHEMA), weekly_totals(current))
    assert len(os.listdir(f"{scratch}/bad")) == 3


def test_a_delivery_of_only_bad_rows_gives_an_empty_table(spark, scratch):
    bad = reports(spark, [(None, 0, 1, "OUT1", 1.0), (4, 0, 1, None, 1.0)])
    assert ingest_sales_feed(bad, f"{scratch}/clean", f"{scratch}/bad").count() == 0
    assert {r.reason for r in spark.read.parquet(f"{scratch}/bad").collect()} == {
        "missing report_id", "missing outlet_identifier"}


def month_folders(spark, root):
    return {r.period_month: r.folder for r in spark.read.parquet(completed_versions(spark, root)[max(
        completed_versions(spark, root))]).collect()}


def test_a_merge_rewrites_only_the_months_it_touches(spark, scratch):
    root = f"{scratch}/current"
    upsert_reports(spark, root, reports(spark, [(i, 5 * i, 1, "OUT1", 1.0) for i in range(6)]))
    before = month_folders(spark, root)
    # Report 1 moves from February to May; an older delivery of report 3 changes nothing, so April stays too.
    upsert_reports(spark, root, reports(spark, [(1, 20, 2, "OUT1", 5.0), (3, 15, 0, "OUT1", 9.0)]))
    after = month_folders(spark, root)
    assert {m for m in before if before[m] == after.get(m)} == {"2024-01", "2024-03", "2024-04", "2024-06"}
    assert "2024-02" not in after
    assert {r.report_id: r.item_outlet_sales for r in read_current(spark, root).collect()} == {
        0: 1.0, 1: 5.0, 2: 1.0, 3: 1.0, 4: 1.0, 5: 1.0}


def test_a_merge_writes_rows_to_the_table_only(spark, scratch, monkeypatch):
    def no_scratch(*_):
        raise AssertionError("rows were written outside the table")

    monkeypatch.setattr(ingest, "scratch_path", no_scratch)
    root = f"{scratch}/current"
    upsert_reports(spark, root, reports(spark, [(1, 0, 1, "OUT1", 1.0)]))
    upsert_reports(spark, root, reports(spark, [(1, 0, 2, "OUT1", 2.0), (2, 9, 2, "OUT1", 3.0)]))
    assert {r.report_id: r.item_outlet_sales for r in read_current(spark, root).collect()} == {1: 2.0, 2: 3.0}


def test_a_merge_shuffles_new_reports_once(spark, scratch):
    spark.sparkContext.setJobGroup("first merge", "")
    try:
        upsert_reports(spark, f"{scratch}/current", reports(spark, [(i, i, 1, "OUT1", 1.0) for i in range(20)]))
    finally:
        spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    stages = [len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup("first merge")]
    # One stage finds the rows, one keeps the latest of each report and writes them.
    assert max(stages) == 2


def test_copies_of_merged_reports_do_not_write_the_new_ones_again(spark, scratch):
    root = f"{scratch}/current"
    upsert_reports(spark, root, reports(spark, [(1, 0, 1, "OUT1", 1.0), (2, 0, 1, "OUT1", 2.0)]))
    # Report 1 comes again as it was. Report 2 comes with the same arrival time and a later week, which wins.
    upsert_reports(spark, root, reports(spark, [(1, 0, 1, "OUT1", 1.0), (2, 10, 1, "OUT1", 5.0), (3, 10, 2, "OUT1", 3.0),
                                                (4, 20, 2, "OUT1", 4.0)]))
    stored = spark.read.schema(OUTLET_SALES).option("recursiveFileLookup", "true").parquet(*glob.glob(f"{root}/months-*"))
    assert stored.where("report_id = 4").count() == 1
    assert {r.report_id: r.item_outlet_sales for r in read_current(spark, root).collect()} == {1: 1.0, 2: 5.0, 3: 3.0, 4: 4.0}
    assert set(month_folders(spark, root)) == {"2024-01", "2024-03", "2024-05"}


def test_batches_merge_to_one_table_in_any_order_and_twice(spark, scratch):
    batches = [reports(spark, [(1, 0, 1, "OUT1", 1.0), (None, 0, 1, "OUT1", 1.0), (2, 9, 4, "OUT1", 2.0)]),
               reports(spark, [(1, 5, 3, "OUT2", 3.0), (2, 0, 2, "OUT1", None)]),
               reports(spark, [(1, 9, 2, "OUT1", 4.0)])]
    tables = []
    for name, order in {"a": [0, 1, 2], "b": [2, 1, 0, 1], "c": [1, 1, 0, 2]}.items():
        for i in order:
            upsert_reports(spark, f"{scratch}/{name}", batches[i])
        tables.append(sorted(map(tuple, read_current(spark, f"{scratch}/{name}").select(SALES_COLUMNS).collect())))
    assert [r[0] for r in tables[0]] == [1, 2]
    assert tables[0] == tables[1] == tables[2]


def changes(df):
    return {r.report_id: (r.item_outlet_sales, r.change) for r in df.collect()}


def test_an_incremental_merge_takes_newer_deliveries_and_tells_what_changed(spark, scratch):
    root = f"{scratch}/current"
    first = reports(spark, [(1, 0, 1, "OUT1", 1.0), (2, 5, 2, "OUT1", 2.0), (3, 9, 3, "OUT1", 3.0)])
    assert set(changes(merge_newer_deliveries(spark, root, first)).values()) == {(float(i), "inserted") for i in (1, 2, 3)}
    before = month_folders(spark, root)
    # Report 1 is corrected and moves to April; report 4 is new, comes twice and at the time of the last merge.
    newer = reports(spark, [(1, 14, 8, "OUT2", 1.5), (4, 9, 3, "OUT1", 4.0), (4, 9, 3, "OUT1", 4.0)])
    # An old delivery that was never merged is not newer than the last version.
    feed = first.unionByName(newer).unionByName(reports(spark, [(5, 0, 1, "OUT1", 5.0)]))
    assert changes(merge_newer_deliveries(spark, root, feed)) == {
        1: (1.5, "updated"), 2: (2.0, "unchanged"), 3: (3.0, "unchanged"), 4: (4.0, "inserted")}
    after = month_folders(spark, root)
    assert set(after) == {"2024-02", "2024-03", "2024-04"}
    assert {m for m in after if after[m] == before.get(m)} == {"2024-02"}
    # The same rows again change nothing and rewrite no month.
    assert {c for _, c in changes(merge_newer_deliveries(spark, root, feed)).values()} == {"unchanged"}
    assert month_folders(spark, root) == after


@pytest.mark.parametrize("n", [1, 4, 5, 1001])
def test_quantiles_of_a_column_half_filled_by_one_value(spark, n):
    values = sorted([7.0 if i % 2 else float(i) for i in range(n)])
    long = spark.createDataFrame([("a", v) for v in values] + [("b", 1.0)], "g string, v double").repartition(5)
    assert {r.g: r["median"] for r in exact_lower_medians(long, "g", "v").collect()} == {"a": values[(n - 1) // 2], "b": 1.0}
    got = {(r.g, r.qi): r["quantile"] for r in exact_quantiles(long, "g", "v", [0.25, 0.9]).collect()}
    for i, q in enumerate([0.25, 0.9]):
        at = q * (n - 1)
        low = values[int(at)]
        assert got["a", i] == pytest.approx(low + (at % 1) * (values[min(int(at) + 1, n - 1)] - low))
    assert ranked_values(long, "g", "v").count() == len(set(values)) + 1
    filled = impute_approx_median(long.where("g = 'a'"), ["v"]).first()
    assert filled.v_imputed == filled.v
