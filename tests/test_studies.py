"""Correlations, tuning, partial dependence and stream scoring against plain NumPy versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tabforge.operators.correlation import pairwise_correlations
from tabforge.operators.models import forest_classifier_pipeline
from tabforge.plans.studies import cross_validated_areas, partial_dependence, sample_size_study
from tabforge.sources.tables import LOAN_APPLICATIONS
from tabforge.streaming.scoring import read_scores, start_scoring, train_default_model
from tests.helpers import newton_fit


def test_correlations_with_gaps_equal_numpy(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(500, 5)) * [1, 10, 1e-3, 1, 1] + [0, 1e6, 5, 0, 7]
    data[:, 1] += 8 * data[:, 0]
    data[rng.random(data.shape) < 0.2] = np.nan
    data[:, 4] = np.where(np.isnan(data[:, 4]), np.nan, 7.0)  # constant
    data[3:, 3] = np.where(np.isnan(data[3:, 0]), data[3:, 3], np.nan)  # hardly ever present with the first
    names = list("abcde")
    rows = [[None if np.isnan(v) and i % 2 else float(v) for v in row] for i, row in enumerate(data)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names)).repartition(4)
    found = {(r.first_column, r.second_column): (r.n_rows, r.correlation) for r in pairwise_correlations(df, names).collect()}
    assert len(found) == 10
    for i in range(5):
        for j in range(i + 1, 5):
            both = data[~np.isnan(data[:, i]) & ~np.isnan(data[:, j])][:, [i, j]]
            n, value = found[names[i], names[j]]
            assert n == len(both)
            if n < 2 or j == 4:
                assert value is None
            else:
                assert value == pytest.approx(np.corrcoef(both.T)[0, 1], abs=1e-9)
    assert {tuple(r)[2:] for r in pairwise_correlations(df.where("false"), names).collect()} == {(0, None)}


def area(score, y):
    good, bad = score[y == 1][:, None], score[y == 0][None]
    return ((good > bad) + 0.5 * (good == bad)).mean() if good.size and bad.size else None


def test_cross_validated_areas_equal_newton_fits(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(240, 3)) @ np.array([[1, 0.9, 0], [0, 0.4, 0], [0, 0, 5.0]])
    y = (x[:, 0] + rng.normal(size=240) > 0.5).astype(float)
    fold = np.arange(240) % 4  # fold 3 is the test part
    y[fold == 2] = 1.0  # a fold of one class has no area
    df = spark.createDataFrame([(r.tolist(), float(v), int(f) if f < 3 else None) for r, v, f in zip(x, y, fold)],
                               "x array<double>, label double, fold int")
    df = df.select(array_to_vector("x").alias("features"), "label", "fold").cache()
    found, models = cross_validated_areas(df, [0.01, 1.0], folds=3)
    for strength, mean, least, test in found:
        score = lambda rows, part: x[part] @ (w := newton_fit(x[rows], y[rows], strength))[:-1] + w[-1]
        areas = [area(score((fold < 3) & (fold != f), fold == f), y[fold == f]) for f in (0, 1)]
        assert (mean, least) == (pytest.approx(np.mean(areas), abs=1e-9), pytest.approx(min(areas), abs=1e-9))
        assert test == pytest.approx(area(score(fold < 3, fold == 3), y[fold == 3]), abs=1e-9)
        assert models[strength].coefficients.toArray() == pytest.approx(
            newton_fit(x[fold < 3], y[fold < 3], strength)[:-1], rel=1e-3, abs=1e-5)


def test_partial_dependence_equals_scoring_every_row_for_every_value(spark):
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 6, 400), rng.integers(0, 3, 400)
    df = spark.createDataFrame([(int(i), int(j), float(i > 2) if j else 0.0) for i, j in zip(a, b)], "a int, b int, label double")
    model = forest_classifier_pipeline(["a", "b"], "label", trees=5).fit(df)
    counted = df.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate"))
    found = {(r.feature, r.value): r for r in partial_dependence(model, counted, ["a", "b"], "rate").collect()}
    assert len(found) == 9
    for (feature, value), r in found.items():
        all_set = df.withColumn(feature, F.lit(int(value)))
        plain = model.transform(all_set).agg(F.avg(vector_to_array("probability")[1])).first()[0]
        own = df.where(F.col(feature) == int(value)).agg(F.count(F.lit(1)), F.avg("label")).first()
        assert r.modelled_rate == pytest.approx(plain)
        assert (r.n_rows, r.observed_rate) == (own[0], pytest.approx(own[1]))


def test_a_restarted_stream_scores_every_application_once(spark, scratch):
    rng = np.random.default_rng(4)
    day = dt.datetime(2025, 1, 1)

    def applications(ids):
        rows = []
        for i in ids:
            income, age, loan = (float(v) for v in rng.uniform([2e4, 20, 1e3], [7e4, 60, 1e4]))
            rows.append((i, day, income, None if i % 7 == 3 else float("nan") if i % 7 == 5 else age, loan, loan / income,
                         int(rng.random() < (0.8 if age < 35 else 0.2))))
        return spark.createDataFrame(rows, LOAN_APPLICATIONS)

    model = train_default_model(applications(range(400)), f"{scratch}/model")
    for turn in range(3):
        if turn < 2:  # the last start finds nothing new
            applications(range(1000 + 50 * turn, 1050 + 50 * turn)).write.mode("append").parquet(f"{scratch}/arrived")
        start_scoring(spark, f"{scratch}/arrived", model, f"{scratch}/scores", f"{scratch}/progress", 1).awaitTermination()
    found = read_scores(spark, f"{scratch}/scores").collect()
    assert sorted(r.application_id for r in found) == list(range(1000, 1100))
    for r in found:
        if r.application_id % 7 in (3, 5):
            assert (r.probability, r.prediction) == (None, None)
        else:
            assert 0 < r.probability < 1 and r.prediction == int(r.probability > 0.5)


def test_accuracy_by_sample_size(spark):
    """What someone buys follows from the review alone, except that one training answer in five is wrong."""
    def answers(n, noisy):
        reviews = ["Poor", "Average", "Good"]
        return spark.createDataFrame(
            [(i, 20 + i % 40, "FM"[i % 2], "UG", reviews[i % 3], float((i % 3 == 2) != (noisy and i % 5 == 0))) for i in range(n)],
            "id int, age int, gender string, education string, review string, label double")

    train = answers(600, True)
    found = sample_size_study(train, answers(90, False), "id", [30, 300, 600, 1000], 3)
    assert [r[0] for r in found] == [30, 300, 600]
    for _, mean, least, most, own, majority, n_test in found:
        assert 0 <= least <= mean <= most <= 1 and 0 < own <= 1 and (majority, n_test) == (pytest.approx(2 / 3), 90)
    assert found[-1][1] > 0.95 and found[-1][4] >= 0.79
    untested = sample_size_study(train.limit(40), answers(0, False), "id", [30], 1)
    assert [(r[0], r[1], r[2], r[3], r[5], r[6]) for r in untested] == [(n, None, None, None, None, 0) for n in (30, 40)]
