"""The logistic workflows against a maximum-likelihood fit by Newton's method."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from tabforge.plans import workflows


def newton_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    beta = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        step = np.linalg.lstsq((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p), rcond=None)[0]
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return beta


@pytest.mark.parametrize("job, table, key, label, positive", [
    (workflows.loan_default_classifier, "loan_applications", "application_id", "defaulted", 1),
    (workflows.tumor_diagnosis_classifier, "tumor_biopsies", "id", "diagnosis", "M"),
])
def test_report_equals_that_of_a_newton_fit(spark, data_root, job, table, key, label, positive):
    table_dir = os.path.join(data_root, "sf0.01")
    df = spark.read.parquet(f"{table_dir}/{table}.parquet").drop("unnamed_32").toPandas()
    features = list(df.columns[2:6]) if table == "loan_applications" else workflows.TUMOR_FEATURES
    df = df.dropna(subset=[*features, label])
    test = np.array([int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) % 100 >= 80 for k in df[key]])
    x = df[features].to_numpy(float)
    x = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0)])
    y = (df[label] == positive).to_numpy(float)
    margin, truth = x[test] @ newton_fit(x[~test], y[~test]), y[test] == 1
    pairs = np.sign(margin[truth][:, None] - margin[~truth][None, :])
    got = job(spark, table_dir).first()
    assert (got.n_train, got.n_test) == ((~test).sum(), test.sum())
    assert (got.tp, got.fp) == ((truth & (margin > 0)).sum(), (~truth & (margin > 0)).sum())
    assert got.roc_auc == pytest.approx((1 + pairs.mean()) / 2, abs=1e-4)
