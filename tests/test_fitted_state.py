"""Medians, dictionary, scaler and folds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from queuecast.operators import encode, medians
from queuecast.operators.encode import EntityDictionary
from queuecast.operators.folds import assign_folds
from queuecast.operators.medians import approx_medians, exact_medians


def _frame(spark, n=4000, seed=3):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({
        "cont": rng.normal(size=n),
        "ties": rng.integers(0, 3, n).astype(float),
        "few": np.where(rng.random(n) < 0.999, np.nan, rng.normal(size=n)),
        "empty": np.full(n, np.nan),
        "ints": rng.integers(0, 100, n),
    })
    df = spark.createDataFrame(pdf).select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in pdf.columns])
    return pdf, df


@pytest.mark.parametrize("band", [10, 1_000_000])
def test_exact_medians_match_numpy(spark, band):
    pdf, df = _frame(spark)
    got = {r["column_name"]: (r["n"], r["median"]) for r in exact_medians(df.repartition(5), list(pdf.columns), max_band_rows=band).collect()}
    for c in pdf.columns:
        vals = pdf[c].dropna().to_numpy(dtype=float)
        n, m = got[c]
        assert n == len(vals)
        if len(vals) == 0:
            assert m is None
        else:
            assert m == pytest.approx(float(np.median(vals)), abs=1e-12)


def test_even_count_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert exact_medians(df, ["x"]).first()["median"] == 2.5


def test_only_columns_with_several_values_in_their_band_are_ranked(spark, monkeypatch):
    ranked, rank = [], medians._rank_bands
    monkeypatch.setattr(medians, "_rank_bands", lambda df, cols: ranked.extend(c.name for c in cols) or rank(df, cols))
    pdf, df = _frame(spark)
    got = {r["column_name"]: r["median"] for r in exact_medians(df, ["ties", "cont"], max_band_rows=100).collect()}
    assert ranked == ["cont"]
    assert got == {c: pytest.approx(float(np.median(pdf[c])), abs=1e-12) for c in got}


def test_medians_stay_exact_when_bands_are_guessed_from_few_rows(spark, monkeypatch):
    monkeypatch.setattr(medians, "GUESS_ROWS", 20)
    pdf, df = _frame(spark)
    got = {r["column_name"]: r["median"] for r in exact_medians(df, ["cont", "ints", "few"], max_band_rows=50).collect()}
    assert got == {c: pytest.approx(float(np.nanmedian(pdf[c])), abs=1e-12) for c in got}


def test_one_guess_is_enough_for_a_table_far_larger_than_a_band(spark, monkeypatch):
    guessed, refine = [], medians._refine
    monkeypatch.setattr(medians, "_refine", lambda df, cols, *more: guessed.append(len(cols)) or refine(df, cols, *more))
    monkeypatch.setattr(medians, "GUESS_ROWS", 100)
    pdf, df = _frame(spark)
    assert exact_medians(df, ["cont"], max_band_rows=400).first()["median"] == pytest.approx(float(np.median(pdf.cont)), abs=1e-12)
    assert guessed == [1]


def test_approx_medians_within_one_percent_rank(spark):
    pdf, df = _frame(spark, n=20000)
    got = {r["column_name"]: r["median"] for r in approx_medians(df, ["cont", "ints"]).collect()}
    for c in ["cont", "ints"]:
        vals = np.sort(pdf[c].to_numpy(dtype=float))
        n = len(vals)
        lo, hi = vals[max(int(np.floor(0.49 * n)), 1) - 1], vals[min(int(np.ceil(0.51 * n)), n) - 1]
        assert lo <= got[c] <= hi


def test_dictionary_is_code_point_ordered_and_dense(spark):
    names = ["b", "Z", "a", "é", "Carousel", "Carousel", "z", "Ärger"]
    df = spark.createDataFrame([(n,) for n in names], "ENTITY_DESCRIPTION_SHORT string").repartition(4)
    d = EntityDictionary.fit(df)
    got = [(r[0], r[1]) for r in d.table.orderBy("entity_code").collect()]
    expected = sorted(set(names))
    assert [n for n, _ in got] == expected
    assert [c for _, c in got] == list(range(len(expected)))
    assert d.size == len(expected)


def test_rows_stay_where_they_are_when_names_get_codes(spark, monkeypatch):
    df = spark.createDataFrame([(f"ride {i % 7}", i) for i in range(100)], "ENTITY_DESCRIPTION_SHORT string, i int")
    d = EntityDictionary.fit(df)
    plan = lambda rows: rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan(d.transform(df)) + plan(d.unknown(df))
    sent = sorted(d.transform(df).collect())
    monkeypatch.setattr(encode, "SENT_NAMES", 6)
    assert "SortMergeJoin" in plan(d.transform(df)) and sorted(d.transform(df).collect()) == sent


def test_folds_reproducible_and_partition_free(spark):
    from datetime import datetime, timedelta

    rows = [(i % 3, f"r{i % 11}", datetime(2025, 1, 1) + timedelta(minutes=15 * i)) for i in range(6000)]
    df = spark.createDataFrame(rows, "PARK_ID bigint, ENTITY_DESCRIPTION_SHORT string, DATETIME timestamp_ntz")
    a = {tuple(r[:3]): r["fold"] for r in assign_folds(df.repartition(1)).collect()}
    b = {tuple(r[:3]): r["fold"] for r in assign_folds(df.repartition(9)).collect()}
    assert a == b
    counts = np.bincount(list(a.values()), minlength=5)
    assert set(a.values()) == {0, 1, 2, 3, 4}
    assert all(0.18 <= c / len(a) <= 0.22 for c in counts)
