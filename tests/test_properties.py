"""Peer features and fills against brute-force pandas on a random panel with odd rows."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from fixtures import READING_SCHEMA
from queuecast import config as C
from queuecast.operators.impute import MedianImputer
from queuecast.operators.peers import add_peer_features


def _random_panel(seed=11, slots=60):
    # Invented panel: 1-7 attractions per slot, ties, missing waits and capacities, lone readings.
    rng = np.random.default_rng(seed)
    rows = []
    t0 = datetime(2025, 6, 1, 9, 0)
    for s in range(slots):
        park = int(rng.integers(1, 4))
        t = t0 + timedelta(minutes=15 * s)
        for e in range(int(rng.integers(1, 8))):
            wait = None if rng.random() < 0.2 else float(rng.choice([5, 10, 10, 20, 35, 60]))
            cap = None if rng.random() < 0.15 else float(rng.integers(0, 3) * 100)
            down = None if rng.random() < 0.1 else float(rng.choice([0, 0, 5]))
            rows.append((t, park, f"ride{e}", cap, down, wait, None, None, None, None, t))
    return rows


def _brute(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in pdf.groupby(["PARK_ID", "DATETIME"]):
        x = g["CURRENT_WAIT_TIME"]
        vals = x.dropna()
        mean = vals.mean() if len(vals) else np.nan
        std = vals.std(ddof=1) if len(vals) > 1 else 0.0
        cap_sum = g["ADJUST_CAPACITY"].sum(min_count=1)
        cap_sum = 0.0 if np.isnan(cap_sum) else cap_sum
        for _, r in g.iterrows():
            w = r["CURRENT_WAIT_TIME"]
            if np.isnan(w):
                rank = np.nan
            else:
                lo = (vals < w).sum() + 1
                hi = (vals <= w).sum()
                rank = (lo + hi) / 2 / len(vals)
            out.append({
                "PARK_ID": r["PARK_ID"], "ENTITY_DESCRIPTION_SHORT": r["ENTITY_DESCRIPTION_SHORT"], "DATETIME": r["DATETIME"],
                "park_cwt_mean_t": mean, "park_cwt_median_t": vals.median() if len(vals) else np.nan,
                "park_cwt_std_t": std, "cwt_rank_within_time": rank, "cwt_dev_from_mean": w - mean,
                "cwt_zscore_in_time": (w - mean) / (std + 1e-6), "park_capacity_sum_t": cap_sum,
                "ride_share_of_capacity_t": r["ADJUST_CAPACITY"] / (cap_sum + 1e-6),
                "cap_times_cwt": r["ADJUST_CAPACITY"] * w, "downtime_flag": int(r["DOWNTIME"] > 0),
            })
    return pd.DataFrame(out)


def test_peer_features_match_brute_force(spark):
    rows = _random_panel()
    df = spark.createDataFrame(rows, READING_SCHEMA).repartition(5)
    got = add_peer_features(df).select(*C.DEFAULT_COLUMNS.key, *C.PEER_FEATURES).toPandas()
    pdf = pd.DataFrame(rows, columns=[f.split()[0] for f in READING_SCHEMA.split(", ")]).astype({"ADJUST_CAPACITY": float, "DOWNTIME": float, "CURRENT_WAIT_TIME": float})
    expected = _brute(pdf)
    key = ["PARK_ID", "ENTITY_DESCRIPTION_SHORT", "DATETIME"]
    merged = got.merge(expected, on=key, suffixes=("", "_e"))
    assert len(merged) == len(got) == len(expected)
    for c in C.PEER_FEATURES:
        a, b = merged[c].astype(float).to_numpy(), merged[c + "_e"].astype(float).to_numpy()
        assert np.array_equal(np.isnan(a), np.isnan(b)), c
        np.testing.assert_allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=1e-9, atol=1e-9, err_msg=c)
    ranks = merged["cwt_rank_within_time"].dropna()
    assert ((ranks > 0) & (ranks <= 1)).all()
    dev = merged.groupby(["PARK_ID", "DATETIME"])["cwt_dev_from_mean"].sum(min_count=1).dropna()
    assert np.allclose(dev, 0.0, atol=1e-9)


def test_fill_is_idempotent(spark):
    df = spark.createDataFrame([(1.0, None), (None, 2.0), (3.0, None), (None, None)], "a double, rain_1h double")
    imputer = MedianImputer.fit(df, ["a"])
    once = imputer.transform(df)
    twice = imputer.transform(once)
    assert once.collect() == twice.collect()
    assert [r["a"] for r in once.collect()] == [1.0, 2.0, 3.0, 2.0]
    assert [r["rain_1h"] for r in once.collect()] == [0.0, 2.0, 0.0, 0.0]
