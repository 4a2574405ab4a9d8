"""The feature job: clean inputs in, one filled feature row per reading out.

Order matters and follows the feature definitions:

1. readings (one per key) left-join weather at the exact slot;
2. calendar features (a projection) and peer features (windows over complete
   cross-sections, so every reading counts, labelled or not);
3. entity codes from the dictionary, the sparse second-parade column dropped;
4. the row filter (labelled rows for training);
5. fill: rain and snow with 0, every other gap with that column's median over
   the rows of step 4, taken before any fill.  Derived columns use their own
   median; nothing is recomputed from filled inputs.

The medians and the dictionary are the fitted state; scoring reuses them and
never refits.  The join and the windows share the (site, time) partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast import config as C
from queuecast.functions.calendar import add_calendar_features
from queuecast.operators.encode import EntityDictionary
from queuecast.operators.impute import MedianImputer
from queuecast.operators.joins import join_weather
from queuecast.operators.panel import drop_sparse_columns
from queuecast.operators.peers import add_peer_features
from queuecast.sources.scoring import LINE_NO, SOURCE_FILE
from queuecast.storage import KeptRows

KEY = [C.SITE, C.ENTITY, C.TIME]
MEDIAN_COLUMNS = [c for c in C.FEATURES if c != C.ENTITY_CODE]


@dataclass
class FeatureState:
    """Fitted state of the feature job: fill values and the entity dictionary."""

    imputer: MedianImputer
    dictionary: EntityDictionary

    def save(self, spark: SparkSession, path: str) -> None:
        self.imputer.save(spark, f"{path}/imputer")
        self.dictionary.save(f"{path}/dictionary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureState":
        return cls(MedianImputer.load(spark, f"{path}/imputer"), EntityDictionary.load(spark, f"{path}/dictionary"))


def derive_features(readings: DataFrame, weather: DataFrame, cols: C.PanelColumns = C.DEFAULT_COLUMNS) -> DataFrame:
    """Steps 1-2: joined weather, calendar and peer features for every reading (unfilled)."""
    joined = join_weather(readings, weather, cols)
    return add_peer_features(add_calendar_features(joined, cols.time), cols)


def feature_projection(df: DataFrame, extra_front: list[str] = (), label: bool = True, further: tuple[str, ...] = ()) -> DataFrame:
    cols = list(extra_front) + KEY + list(C.FEATURES) + list(further) + ([C.LABEL] if label else [])
    return df.select(*cols)


def unfilled_training_features(readings: DataFrame, weather: DataFrame, dictionary: EntityDictionary,
                               further: tuple[str, ...] = ()) -> DataFrame:
    """Labelled readings with every feature, before any fill."""
    derived = drop_sparse_columns(derive_features(readings, weather))
    coded = dictionary.transform(derived)
    return feature_projection(coded.filter(F.col(C.LABEL).isNotNull()), further=further)


def fit_feature_state(unfilled: DataFrame, dictionary: EntityDictionary, exact: bool = True,
                      further: tuple[str, ...] = ()) -> FeatureState:
    imputer = MedianImputer.fit(unfilled, [*MEDIAN_COLUMNS, *further, C.LABEL], exact=exact)
    return FeatureState(imputer, dictionary)


def fill_features(df: DataFrame, state: FeatureState, include_label: bool = False, further: tuple[str, ...] = ()) -> DataFrame:
    """Apply the fitted fills to the 39 features, to ``further`` ones, and to the label when asked."""
    columns = [*C.FEATURES, *further, *([C.LABEL] if include_label else [])]
    return state.imputer.transform(df, columns)


@dataclass
class TrainingFeatures:
    features: DataFrame
    unfilled: KeptRows
    state: FeatureState

    def release(self) -> None:
        """Remove the unfilled rows once the features have been written or consumed."""
        self.unfilled.release()


def build_training_features(readings: DataFrame, weather: DataFrame, exact_medians: bool = True,
                            dictionary: EntityDictionary | None = None, further: tuple[str, ...] = ()) -> TrainingFeatures:
    """Training feature rows (key, 39 features, ``further`` numeric columns of the inputs, label) and the fitted state.

    ``readings`` are clean readings (``ingest_wait_readings``) and ``weather``
    passing weather slots (``ingest_weather``).  The dictionary is fitted on
    every reading's name unless one is given.
    """
    dictionary = dictionary or EntityDictionary.fit(readings)
    # The median fit reads these rows a few times; keep them rather than recompute the windows.
    unfilled = KeptRows(unfilled_training_features(readings, weather, dictionary, further), "unfilled_features")
    state = fit_feature_state(unfilled.rows, dictionary, exact=exact_medians, further=further)
    return TrainingFeatures(fill_features(unfilled.rows, state, further=further), unfilled, state)


@dataclass
class ScoringFeatures:
    features: DataFrame
    unknown: DataFrame


def build_scoring_features(scoring: DataFrame, weather: DataFrame, state: FeatureState) -> ScoringFeatures:
    """Scoring feature rows with the training fit; names unseen in training go to ``unknown``.

    ``scoring`` holds typed, valid scoring lines (``ingest_scoring_text``).
    Cross-sections are formed from all of these lines, known names or not,
    before unknown names are set aside.
    """
    derived = drop_sparse_columns(derive_features(scoring, weather))
    coded = state.dictionary.transform(derived)
    unknown = state.dictionary.unknown(derived).select(SOURCE_FILE, LINE_NO, *KEY).withColumn("reason", F.lit("unknown_name"))
    filled = fill_features(coded, state)
    return ScoringFeatures(feature_projection(filled, [SOURCE_FILE, LINE_NO], label=False), unknown)


def build_features_reference_mode(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Features fitted and filled on the same rows, labels included, no row dropped.

    Medians come from every joined reading, labelled or not, and a missing
    label is filled with the label's median; the dictionary comes from these
    same readings.  This reproduces a one-shot batch feature function and is
    meant for comparisons, not for training with a later scoring step.
    """
    dictionary = EntityDictionary.fit(readings)
    derived = drop_sparse_columns(derive_features(readings, weather))
    rows = KeptRows(feature_projection(dictionary.transform(derived)), "unfilled_features").rows
    state = fit_feature_state(rows, dictionary)
    return fill_features(rows, state, include_label=True)
