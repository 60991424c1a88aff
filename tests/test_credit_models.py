"""Risk bands and the quarterly model refresh against plain versions on rows built here."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from tabforge.plans.credit_models import refresh_models, risk_bands
from tests.helpers import newton_fit


def test_bands_equal_a_sorted_list(spark):
    rng = np.random.default_rng(6)
    rows = [(i, float(rng.integers(0, 12)) / 12, float(rng.random() < 0.3), 10.0 * i) for i in range(103)]
    schema = "application_id long, probability double, label double, loan double"
    found = {r.band: r for r in risk_bands(spark.createDataFrame(rows, schema).repartition(5), 10).collect()}
    rows.sort(key=lambda r: (-r[1], r[0]))
    caught = 0
    for band in range(1, 11):
        own = [r for place, r in enumerate(rows, 1) if -(-10 * place // len(rows)) == band]
        defaults = sum(r[2] for r in own)
        caught += defaults
        assert tuple(found[band])[1:] == pytest.approx((
            len(own), own[-1][1], own[0][1], np.mean([r[1] for r in own]), defaults, defaults / len(own),
            caught / sum(r[2] for r in rows), sum(r[3] for r in own)))
    few = risk_bands(spark.createDataFrame([(1, 0.5, 0.0, 1.0), (2, 0.7, 0.0, 2.0)], schema), 10).collect()
    assert [(r.band, r.n_applications, r.caught_share) for r in sorted(few)] == [(5, 1, None), (10, 1, None)]
    assert risk_bands(spark.createDataFrame([], schema), 10).count() == 0


def test_refresh_keeps_the_better_model(spark, scratch):
    """Who defaults turns around in 2023, so later candidates beat the saved model."""
    rng = np.random.default_rng(9)
    start, quarters = dt.date(2023, 1, 1), [dt.date(2023, 7, 1), dt.date(2023, 10, 1), dt.date(2024, 1, 1), dt.date(2024, 4, 1)]
    day = np.sort(rng.integers(0, 730, 900))  # from 2022-01-01 to the end of 2023
    x = rng.normal(size=(900, 4)) * [1e4, 10, 1e3, 0.1] + [5e4, 40, 5e3, 0.2]
    risk = np.where(day < 365, 1, -1) * (x[:, 1] - 40) / 5
    y = (rng.random(900) < 1 / (1 + np.exp(-risk))).astype(float)
    at = [dt.datetime(2022, 1, 1) + dt.timedelta(days=int(d)) for d in day]
    table = spark.createDataFrame([(t, *map(float, r), float(v)) for t, r, v in zip(at, x, y)],
                                  "received_at timestamp_ntz, income double, age double, loan double, loan_to_income double, "
                                  "label double").cache()
    found = refresh_models(table, start, quarters, f"{scratch}/models")

    when = np.array([t.date() for t in at])
    fits = {}

    def chances(until, rows):
        if until not in fits:
            fits[until] = newton_fit(x[when < until], y[when < until], 0.001)
        return 1 / (1 + np.exp(-(x[rows] @ fits[until][:-1] + fits[until][-1])))

    def loss(until, rows):
        p = chances(until, rows)
        return -np.log(np.where(y[rows] == 1, p, 1 - p)).mean() if rows.any() else None

    saved, bounds = start, [dt.date(2023, 4, 1), *quarters, dt.date(2024, 7, 1)]
    for i, quarter in enumerate(quarters):
        trial, scored = (when >= bounds[i]) & (when < quarter), (when >= quarter) & (when < bounds[i + 2])
        losses = loss(saved, trial), loss(bounds[i], trial)
        replaced = losses[0] is not None and losses[1] < losses[0]
        saved = bounds[i] if replaced else saved
        assert found[i][0] == quarter and found[i][3:6] == (replaced, saved, scored.sum())
        assert found[i][1:3] == (pytest.approx(losses, rel=1e-4) if trial.any() else (None, None))
        assert found[i][6:] == pytest.approx((chances(saved, scored).sum(), y[scored].sum()), rel=1e-4)
    used = {f"until-{start}"} | {f"until-{r[4]}" for r in found}
    assert set(os.listdir(f"{scratch}/models")) == used and len(used) > 2
    assert found[-1][1:4] == (None, None, False)  # nothing arrived to try the last candidate on
