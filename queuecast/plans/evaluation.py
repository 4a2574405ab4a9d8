"""Model checks on a later period, and cross-validation of the network.

The hold-out is the latest fifth of the dates that hold labelled readings.
Peer features use every reading (cross-sections are complete on both sides),
but medians, codes, scalers and models are fitted on the training dates only.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast import config as C
from queuecast.functions.metrics import rmse
from queuecast.models.gbt import TreeSettings, fit_trees
from queuecast.models.mlp import AdamSettings, ReluNetwork, ScaledNetwork, train_folds
from queuecast.operators.encode import EntityDictionary
from queuecast.operators.folds import assign_folds, split_by_date
from queuecast.operators.panel import drop_sparse_columns
from queuecast.operators.scale import PopulationScaler
from queuecast.plans import features as FE
from queuecast.plans.forecast import usable_features

KEY = FE.KEY


def naive_baselines(readings: DataFrame) -> DataFrame:
    """RMSE on the hold-out of predicting the training mean label, and of predicting the current wait."""
    labelled = readings.filter(F.col(C.LABEL).isNotNull())
    train, hold = split_by_date(labelled)
    mu = train.agg(F.avg(C.LABEL)).first()[0]
    y = F.col(C.LABEL)
    a = hold.agg(F.lit("training_mean").alias("predictor"), F.count(F.lit(1)).alias("n"),
                 rmse(F.lit(mu).cast("double"), y).alias("rmse"))
    b = hold.filter(F.col(C.WAIT).isNotNull()).agg(F.lit("current_wait").alias("predictor"), F.count(F.lit(1)).alias("n"),
                                                   rmse(F.col(C.WAIT), y).alias("rmse"))
    return a.unionByName(b)


@dataclass
class HoldoutFeatures:
    train: DataFrame
    hold: DataFrame
    state: FE.FeatureState


def holdout_features(readings: DataFrame, weather: DataFrame) -> HoldoutFeatures:
    """Filled training-date and hold-out feature rows, with state fitted on training dates."""
    derived = drop_sparse_columns(FE.derive_features(readings, weather))
    labelled = derived.filter(F.col(C.LABEL).isNotNull())
    train_rows, hold_rows = split_by_date(labelled)
    dictionary = EntityDictionary.fit(train_rows)
    unfilled_train = FE.feature_projection(dictionary.transform(train_rows)).persist(StorageLevel.MEMORY_AND_DISK)
    unfilled_hold = FE.feature_projection(dictionary.transform(hold_rows))
    state = FE.fit_feature_state(unfilled_train, dictionary)
    return HoldoutFeatures(FE.fill_features(unfilled_train, state), FE.fill_features(unfilled_hold, state), state)


def _score_table(spark: SparkSession, hold_pred: DataFrame, train: DataFrame) -> DataFrame:
    mu = train.agg(F.avg(C.LABEL)).first()[0]
    y = F.col(C.LABEL)
    return hold_pred.agg(
        F.count(F.lit(1)).alias("n"), rmse(F.col("y_pred"), y).alias("rmse"),
        rmse(F.lit(mu).cast("double"), y).alias("baseline_rmse"),
    )


def gbt_holdout(readings: DataFrame, weather: DataFrame, settings: TreeSettings | None = None) -> DataFrame:
    hf = holdout_features(readings, weather)
    trees = fit_trees(hf.train, usable_features(hf.state), C.LABEL, settings)
    return _score_table(readings.sparkSession, trees.predict(hf.hold), hf.train)


def mlp_holdout(readings: DataFrame, weather: DataFrame, settings: AdamSettings | None = None) -> DataFrame:
    hf = holdout_features(readings, weather)
    feats = usable_features(hf.state)
    train = hf.train.persist(StorageLevel.MEMORY_AND_DISK)
    result = train_folds(train, feats, C.LABEL, None, [-1], settings)[0]
    return _score_table(readings.sparkSession, result.network.predict(hf.hold), train)


@dataclass
class CrossValidation:
    """Per-fold networks and scalers, hold-out sizes and errors, and learning curves."""

    folds: list[dict]

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(f["fold"], f["n_hold"], f["hold_rmse"]) for f in self.folds]
        return spark.createDataFrame(rows, "fold int, n bigint, rmse double")

    def curve(self, spark: SparkSession) -> DataFrame:
        rows = [(f["fold"], int(e), r) for f in self.folds for e, r in f["curve"]]
        return spark.createDataFrame(rows, "fold int, epoch int, rmse double")

    def network(self, fold: int) -> ScaledNetwork:
        f = next(x for x in self.folds if x["fold"] == fold)
        return ScaledNetwork(PopulationScaler.from_json(f["scaler"]), ReluNetwork.from_json(f["network"]))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(self.folds),)], "state string").coalesce(1).write.mode("overwrite").text(f"{path}/cv")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CrossValidation":
        return cls(json.loads(spark.read.text(f"{path}/cv").first()[0]))


def cross_validate(features: DataFrame, feature_names: list[str], k: int = 5, seed: int = 42,
                   settings: AdamSettings | None = None) -> CrossValidation:
    """k-fold cross-validation of the network; each fold scales and trains on the other folds."""
    folded = assign_folds(features, k, seed).persist(StorageLevel.MEMORY_AND_DISK)
    results = train_folds(folded, feature_names, C.LABEL, "fold", list(range(k)), settings)
    folded.unpersist()
    out = []
    for r in results:
        out.append({
            "fold": r.fold, "n_train": r.n_train, "n_hold": r.n_hold, "hold_rmse": r.hold_rmse,
            "curve": [[int(e), v] for e, v in r.curve],
            "scaler": r.network.scaler.to_json(), "network": r.network.network.to_json(),
        })
    return CrossValidation(out)


def gradient_check(network: ReluNetwork, X: np.ndarray, y: np.ndarray, h: float = 1e-6) -> float:
    """Largest gap between the analytic RMSE gradient and central finite differences."""
    from queuecast.models.mlp import _kernels

    fold_sums, _, fold_weights, gradient, *_ = _kernels()
    nf = X.shape[1]
    hidden = len(network.b)
    theta = network.flat()
    a, d = np.ones(nf), np.zeros(nf)

    def loss(t):
        net = ReluNetwork.from_flat(t, hidden, nf)
        return float(np.sqrt(np.mean((net.predict_numpy(X) - y) ** 2)))

    W, b, v, c = fold_weights(theta, a, d, hidden, nf)
    _, g = gradient(fold_sums(X, y, W, b, v, c), a, d, hidden, nf)
    worst = 0.0
    for i in range(theta.size):
        e = np.zeros_like(theta)
        e[i] = h
        worst = max(worst, abs((loss(theta + e) - loss(theta - e)) / (2 * h) - g[i]))
    return worst
