"""Modelling jobs against NumPy fits of the same rows, and the laws their reports obey."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest

from tabforge.plans import workflows
from tabforge.queries import modelling


def _is_test(key: int, seed: int = 42) -> bool:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 100 >= 80


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _ols(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    a = np.column_stack([np.ones(len(x)), x])
    return np.linalg.lstsq(a, y, rcond=None)[0]


def _report(df) -> dict:
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_fish_weight_regression_matches_least_squares(spark, mid_dir, scratch):
    fish = pd.read_parquet(os.path.join(mid_dir, "fish_catch.parquet"))
    cols = [*modelling.FISH_FEATURES, "weight"]
    fish = fish.dropna(subset=cols)
    test = fish["catch_id"].map(_is_test)
    beta = _ols(fish.loc[~test, modelling.FISH_FEATURES].to_numpy(float), fish.loc[~test, "weight"].to_numpy(float))
    r = _report(workflows.fish_weight_regression(spark, mid_dir, model_dir=f"{scratch}/m"))
    got = [r["intercept"]] + [r[f"coef_{f}"] for f in modelling.FISH_FEATURES]
    np.testing.assert_allclose(got, beta, rtol=1e-5, atol=1e-6)
    pred = np.column_stack([np.ones(test.sum()), fish.loc[test, modelling.FISH_FEATURES].to_numpy(float)]) @ beta
    y = fish.loc[test, "weight"].to_numpy(float)
    assert r["n_train"] == (~test).sum() and r["n_test"] == test.sum()
    assert math.isclose(r["mse"], float(np.mean((pred - y) ** 2)), rel_tol=1e-6)
    assert math.isclose(r["mae"], float(np.mean(np.abs(pred - y))), rel_tol=1e-6)
    nz = y != 0
    assert math.isclose(r["mape"], float(100 * np.mean(np.abs(pred - y)[nz] / y[nz])), rel_tol=1e-6)
    assert r["n_zero_skipped"] == int((~nz).sum())


def test_admission_regression_matches_least_squares(spark, mid_dir, scratch):
    apps = pd.read_parquet(os.path.join(mid_dir, "admission_applicants.parquet")).dropna()
    test = apps["serial_no"].map(_is_test)
    feats = workflows.ADMISSION_FEATURES
    beta = _ols(apps.loc[~test, feats].to_numpy(float), apps.loc[~test, "chance_of_admit"].to_numpy(float))
    r = _report(workflows.admission_chance_regression(spark, mid_dir, model_dir=f"{scratch}/m"))
    np.testing.assert_allclose([r["intercept"]] + [r[f"coef_{f}"] for f in feats], beta, rtol=1e-5, atol=1e-7)
    assert r["n_train"] + r["n_test"] == len(apps)


def _newton_logistic(x: np.ndarray, y: np.ndarray, iters: int = 50) -> np.ndarray:
    a = np.column_stack([np.ones(len(x)), x])
    mu, sd = a[:, 1:].mean(0), a[:, 1:].std(0)
    a[:, 1:] = (a[:, 1:] - mu) / sd
    beta = np.zeros(a.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ beta))
        grad = a.T @ (y - p)
        hess = (a * (p * (1 - p))[:, None]).T @ a
        beta += np.linalg.solve(hess, grad)
    coef = beta[1:] / sd
    return np.concatenate([[beta[0] - (coef * mu).sum()], coef])


def test_logistic_fit_is_maximum_likelihood(spark, mid_dir):
    loans = pd.read_parquet(os.path.join(mid_dir, "loan_applications.parquet"))
    loans = loans.dropna(subset=[*modelling.LOAN_FEATURES, "defaulted"])
    want = _newton_logistic(loans[modelling.LOAN_FEATURES].to_numpy(float), loans["defaulted"].to_numpy(float))
    got = modelling.logistic_fit(spark, mid_dir).toPandas()
    assert list(got["term"]) == ["intercept", *modelling.LOAN_FEATURES]
    np.testing.assert_allclose(got["coefficient"].to_numpy(), want, rtol=1e-3, atol=1e-6)


@pytest.mark.parametrize("job", [workflows.loan_default_classifier, workflows.tumor_diagnosis_classifier])
def test_binary_classifier_reports_are_consistent(spark, mid_dir, scratch, job):
    r = _report(job(spark, mid_dir, model_dir=f"{scratch}/m"))
    assert 0.0 <= r["roc_auc"] <= 1.0
    assert r["tp"] + r["tn"] + r["fp"] + r["fn"] == r["n_test"]
    tp, fp, fn = r["tp"], r["fp"], r["fn"]
    assert math.isclose(r["precision"], tp / (tp + fp) if tp + fp else 0.0, abs_tol=1e-12)
    assert math.isclose(r["recall"], tp / (tp + fn) if tp + fn else 0.0, abs_tol=1e-12)
    assert r["roc_auc"] > 0.5


def test_loan_classifier_counts_every_complete_row(spark, mid_dir, scratch):
    loans = pd.read_parquet(os.path.join(mid_dir, "loan_applications.parquet")).dropna()
    r = _report(workflows.loan_default_classifier(spark, mid_dir, model_dir=f"{scratch}/m"))
    assert r["n_train"] + r["n_test"] == len(loans)
    assert r["n_test"] == int(loans["application_id"].map(_is_test).sum())


def test_purchase_forest_laws(spark, mid_dir, scratch):
    answers = pd.read_parquet(os.path.join(mid_dir, "purchase_responses.parquet")).dropna()
    test = answers["respondent_id"].map(_is_test)
    majority = answers.loc[test, "purchased"].value_counts(normalize=True).max()
    r = _report(workflows.purchase_forest_classifier(spark, mid_dir, model_dir=f"{scratch}/m"))
    assert math.isclose(r["weighted_recall"], r["accuracy"], rel_tol=1e-9)
    for k in ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1"):
        assert 0.0 <= r[k] <= 1.0
    assert r["accuracy"] >= majority - 0.01
    assert r["n_test"] == int(test.sum()) and r["n_train"] == int((~test).sum())


def test_sales_forest_laws(spark, small_dir, scratch):
    r = _report(workflows.outlet_sales_forest_regression(spark, small_dir, output_dir=f"{scratch}/f"))
    assert r["mse"] >= r["mae"] ** 2
    assert r["r2"] > 0
    grid = spark.read.parquet(f"{scratch}/f/actual_vs_predicted")
    assert grid.agg({"count": "sum"}).first()[0] == r["n_test"]
    assert r["n_test"] == math.ceil(0.1 * (r["n_train"] + r["n_test"]))


def test_forest_queries_score_every_held_out_row(spark, mid_dir):
    scored = modelling.forest_classify(spark, mid_dir).toPandas()
    assert set(scored["predicted"]) <= {"B", "M"}
    np.testing.assert_allclose(scored["probability_b"] + scored["probability_m"], 1.0, atol=1e-9)
    biopsies = pd.read_parquet(os.path.join(mid_dir, "tumor_biopsies.parquet"))
    assert len(scored) == int(biopsies["id"].map(_is_test).sum())
    fish = modelling.forest_regress(spark, mid_dir).toPandas()
    assert fish["prediction"].notna().all() and len(fish) > 0


def test_saving_never_replaces_an_existing_model(spark, small_dir, scratch):
    target = f"{scratch}/model"
    workflows.parlour_revenue_regression(spark, small_dir, model_dir=target)
    before = sorted(os.listdir(target))
    with pytest.raises(Exception):
        workflows.parlour_revenue_regression(spark, small_dir, model_dir=target)
    assert sorted(os.listdir(target)) == before


def test_saved_pipelines_score_raw_rows(spark, small_dir, scratch):
    from pyspark.ml import PipelineModel

    workflows.purchase_forest_classifier(spark, small_dir, model_dir=f"{scratch}/p")
    model = PipelineModel.load(f"{scratch}/p")
    # Made-up survey answers for the test, one with an unseen gender spelling.
    rows = spark.createDataFrame([(1, 30, "Male", "UG", "Good"), (2, 55, "unknown", "PG", "Poor")],
                                 "respondent_id long, age int, gender string, education string, review string")
    out = model.transform(rows).select("predicted_purchase").toPandas()
    assert set(out["predicted_purchase"]) <= {"Yes", "No"} and len(out) == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linear_fit_multiple_matches_least_squares(spark, data_root, folder):
    table_dir = os.path.join(data_root, folder)
    fish = pd.read_parquet(os.path.join(table_dir, "fish_catch.parquet"))
    fish = fish.dropna(subset=[*modelling.FISH_FEATURES, "weight"])
    beta = _ols(fish[modelling.FISH_FEATURES].to_numpy(float), fish["weight"].to_numpy(float))
    got = modelling.linear_fit_multiple(spark, table_dir).toPandas()
    assert list(got["term"]) == ["intercept", *modelling.FISH_FEATURES]
    np.testing.assert_allclose(got["coefficient"].to_numpy(), beta, rtol=1e-5, atol=1e-6)


def test_logistic_predict_scores_held_out_rows_with_the_train_fit(spark, mid_dir):
    loans = pd.read_parquet(os.path.join(mid_dir, "loan_applications.parquet"))
    loans = loans.dropna(subset=[*modelling.LOAN_FEATURES, "defaulted"])
    test = loans["application_id"].map(_is_test)
    beta = _newton_logistic(loans.loc[~test, modelling.LOAN_FEATURES].to_numpy(float),
                            loans.loc[~test, "defaulted"].to_numpy(float))
    held = loans[test].sort_values("application_id")
    want_margin = np.column_stack([np.ones(len(held)), held[modelling.LOAN_FEATURES].to_numpy(float)]) @ beta
    got = modelling.logistic_predict(spark, mid_dir).toPandas().sort_values("application_id")
    assert list(got["application_id"]) == list(held["application_id"])
    np.testing.assert_allclose(got["margin"].to_numpy(), want_margin, rtol=1e-3, atol=1e-4)
    np.testing.assert_allclose(got["probability"].to_numpy(), 1 / (1 + np.exp(-got["margin"].to_numpy())), rtol=1e-12)
    assert ((got["probability"] > 0.5).astype(int) == got["prediction"]).all()


def test_forest_regress_obeys_its_laws(spark, mid_dir):
    fish = pd.read_parquet(os.path.join(mid_dir, "fish_catch.parquet"))
    fish = fish.dropna(subset=[*modelling.FISH_FEATURES, "weight"])
    test = fish["catch_id"].map(_is_test)
    train_weights = fish.loc[~test, "weight"]
    got = modelling.forest_regress(spark, mid_dir).toPandas()
    assert sorted(got["catch_id"]) == sorted(fish.loc[test, "catch_id"])
    assert (got["prediction"] >= train_weights.min() - 1e-9).all()
    assert (got["prediction"] <= train_weights.max() + 1e-9).all()
    assert float(np.mean((got["prediction"] - got["weight"]) ** 2)) < float(np.var(got["weight"]))
