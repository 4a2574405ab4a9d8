"""The linear forecast against separate fits in NumPy, and how its results are stored."""

import numpy as np
import pandas as pd
import pytest

from frames import scale_dir
from queuecast.plans import jobs as J
from queuecast.plans import registry
from queuecast.storage import entries, publish


def plain_fit(X, y, penalty):
    """(predictor) of ridge regression on standardized columns, constant ones left out."""
    live = X.max(axis=0) > X.min(axis=0)
    mean, std = X[:, live].mean(axis=0), X[:, live].std(axis=0)
    Z = (X[:, live] - mean) / std
    w = np.linalg.solve(Z.T @ Z / len(y) + penalty * np.eye(Z.shape[1]), Z.T @ (y - y.mean()) / len(y))
    return lambda A: y.mean() + (A[:, live] - mean) / std @ w


def rmse(predict, X, y):
    return float(np.sqrt(np.mean((predict(X) - y) ** 2)))


@pytest.fixture(scope="module")
def training(spark):
    return J.build_training_features_job(spark, scale_dir("sf0.001")).toPandas()


def test_two_writers_leave_one_complete_version(spark, tmp_path):
    path = str(tmp_path / "models" / "version")

    def write(value):
        return lambda aside: spark.createDataFrame([(value,)], "v int").coalesce(1).write.parquet(aside)

    def slow(aside):
        assert publish(spark, path, write(1))  # another process finishes first
        write(2)(aside)

    assert not publish(spark, path, slow)
    assert [r["v"] for r in spark.read.parquet(path).collect()] == [1]
    assert "_SUCCESS" in entries(spark, path)


def test_changed_definitions_are_fitted_again(spark, tmp_path, monkeypatch):
    source = str(tmp_path / "input.parquet")
    spark.range(3).write.parquet(source)
    monkeypatch.setattr(registry, "checkpoint_root", lambda spark: str(tmp_path))
    fits = []

    def run():
        save = lambda model, path: spark.createDataFrame([(model,)], "v int").write.parquet(path)
        load = lambda path: spark.read.parquet(path).first()[0]
        fit = lambda: fits.append(1) or len(fits)
        return registry.fit_or_load(spark, "test", [source], "same", fit, save, load)[0]

    assert (run(), run()) == (1, 1)
    monkeypatch.setattr(registry, "definitions_version", lambda: "changed")
    assert (run(), run()) == (2, 2)
