"""Jobs that prepare or use model inputs, against plain counts over the training features."""

import numpy as np
import pandas as pd
import pytest

from frames import assert_same_rows, duck, scale_dir
from queuecast import config as C
from queuecast.plans import expected_sql as E
from queuecast.plans import jobs as J

KEY = ["PARK_ID", "ENTITY_DESCRIPTION_SHORT", "DATETIME"]
FEATURES = list(C.FEATURES)


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.001")


@pytest.fixture(scope="module")
def training(folder):
    return duck(folder, E.BUILD_TRAINING_FEATURES_SQL).sort_values(KEY).reset_index(drop=True)


@pytest.fixture(scope="module")
def scaled(training):
    x = training[FEATURES].astype(float)
    # A constant feature counts as average.
    return ((x - x.mean()) / x.std(ddof=0)).mask(np.tile(x.nunique() == 1, (len(x), 1)), 0.0)


def by_key(rows):
    return rows.toPandas().sort_values(KEY).reset_index(drop=True)


def assert_same_keys(got, expected):
    pd.testing.assert_frame_equal(got[KEY], expected[KEY], check_dtype=False)


def test_moments(spark, folder, training):
    x = training[FEATURES].astype(float)
    expected = pd.DataFrame({"column_name": FEATURES, "n": x.count().values, "mean": x.mean().values, "std": x.std(ddof=0).values})
    assert_same_rows(J.column_moments_job(spark, folder), expected, ["column_name"], tol=1e-7)


def test_standardized_features(spark, folder, training, scaled):
    got = by_key(J.standardize_features_job(spark, folder))
    assert_same_keys(got, training)
    np.testing.assert_allclose(got[FEATURES].astype(float), scaled, atol=1e-6)
    np.testing.assert_allclose(got[C.LABEL], training[C.LABEL])


def test_feature_vectors(spark, folder, training):
    got = by_key(J.assemble_feature_vector_job(spark, folder))
    assert_same_keys(got, training)
    np.testing.assert_allclose(np.array(got["features"].tolist(), float), training[FEATURES].astype(float), atol=1e-9)
    np.testing.assert_allclose(got["label"], training[C.LABEL])


def test_folds_are_disjoint_even_and_reproducible(spark, training, folder):
    got = by_key(J.kfold_assign_job(spark, folder))
    assert_same_keys(got, training)
    sizes = got["fold"].value_counts()
    assert set(sizes.index) == set(range(5)) and sizes.min() > 0.7 * len(got) / 5
    assert got.equals(by_key(J.kfold_assign_job(spark, folder)))


def test_approximate_fill_changes_only_gaps(spark, folder, training):
    got = by_key(J.approx_impute_all_numeric_job(spark, folder))
    assert_same_keys(got, training)
    medians = duck(folder, E.COLUMN_MEDIANS_SQL).set_index("column_name")["median"]
    for c in FEATURES:
        # An approximate median of few rows is one of the two middle values.
        differs = ~np.isclose(got[c].astype(float), training[c].astype(float), atol=1e-9, equal_nan=True)
        assert np.allclose(training[c][differs].astype(float), medians.get(c, np.nan)), c


def test_drift_report(spark, folder):
    got = J.feature_drift_report_job(spark, folder).toPandas().set_index("column_name")
    medians = duck(folder, E.COLUMN_MEDIANS_SQL).set_index("column_name").drop(C.LABEL)
    assert set(got.index) == set(medians.index)
    np.testing.assert_allclose(got["train_median"].astype(float), medians["median"].reindex(got.index).astype(float))
    known = set(duck(folder, E.ENTITY_DICTIONARY_SQL).iloc[:, 0]) | set(duck(folder, E.ENTITY_DICTIONARY_SQL).iloc[:, 1])
    scoring = duck(folder, E.INGEST_SCORING_TEXT_SQL)
    scoring = scoring[scoring["ENTITY_DESCRIPTION_SHORT"].isin(known)]
    for c in ("CURRENT_WAIT_TIME", "ADJUST_CAPACITY", "DOWNTIME"):
        assert got.loc[c, "scoring_n"] == scoring[c].count()
        assert got.loc[c, "scoring_median"] == pytest.approx(scoring[c].median())


def test_finished_jobs_leave_nothing_cached(spark, folder):
    kept = lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    before = kept()
    for job in (J.column_medians_job, J.standardize_features_job, J.build_scoring_features_job, J.ingest_scoring_text_job):
        job(spark, folder).count()
    assert kept() <= before
