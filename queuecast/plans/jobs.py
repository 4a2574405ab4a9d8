"""Named jobs over a folder of landed tables, each returning a DataFrame.

Every job takes ``(spark, folder)``: the folder holds ``wait_readings``,
``weather_readings`` and ``wait_scoring_raw`` as Parquet.  Jobs that write
state (clean tables, models, submissions) write under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast import config as C
from queuecast.functions.calendar import calendar_columns, cyclical_columns, daypart_columns, weekend_column
from queuecast.operators import peers as P
from queuecast.operators.encode import EntityDictionary
from queuecast.operators.folds import assign_folds
from queuecast.operators.impute import MedianImputer
from queuecast.operators.joins import join_weather
from queuecast.operators.lags import extended_readings, lagged_waits, repaired_labels, usual_waits
from queuecast.operators.medians import approx_medians, exact_medians
from queuecast.operators.panel import drop_sparse_columns, sort_panel
from queuecast.operators.profile import column_null_ratios, duplicate_key_report, weather_match_report
from queuecast.operators.scale import PopulationScaler
from queuecast.plans import features as FE
from queuecast.plans.tables import READINGS, WEATHER, clean_readings, clean_scoring, clean_weather, landed
from queuecast.session import job_folder, output_folder
from queuecast.sources.readings import write_clean_readings
from queuecast.sources.scoring import parse_timestamps
from queuecast.sources.weather import write_clean_weather
from queuecast.storage import KeptRows

KEY = FE.KEY


# ---------------------------------------------------------------- ingest

def ingest_wait_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean readings table (one current row per key) and return it as written."""
    out = job_folder(spark, "clean_readings")
    report = write_clean_readings(landed(spark, folder, READINGS), f"{out}/table")
    spark.createDataFrame([(report.input_rows, report.output_rows, report.superseded_rows)],
                          "input_rows bigint, output_rows bigint, superseded_rows bigint").write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/table")


def ingest_weather_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write passing weather slots and the conflict quarantine; return the passing slots."""
    out = job_folder(spark, "clean_weather")
    result = write_clean_weather(landed(spark, folder, WEATHER), f"{out}/table", f"{out}/quarantine")
    return result.clean


def ingest_scoring_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the scoring-line quarantine and return the typed lines, one per reading key."""
    out = job_folder(spark, "clean_scoring")
    result = clean_scoring(spark, folder)
    result.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    result.valid.write.parquet(f"{out}/table")
    result.release()
    return spark.read.parquet(f"{out}/table")


def parse_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_timestamps(landed(spark, folder, "wait_scoring_raw"))


# ---------------------------------------------------------------- calendar

def calendar_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    cols = calendar_columns()
    return clean_readings(spark, folder).select(*KEY, *[cols[c].alias(c) for c in C.CALENDAR_PARTS])


def cyclical_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    cols = cyclical_columns()
    return clean_readings(spark, folder).select(*KEY, *[cols[c].alias(c) for c in C.CYCLICAL])


def weekend_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_readings(spark, folder).select(*KEY, weekend_column().alias("is_weekend"))


def daypart_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    cols = daypart_columns()
    return clean_readings(spark, folder).select(*KEY, *[cols[c].alias(c) for c in C.DAYPART_FLAGS])


def calendar_features_job(spark: SparkSession, folder: str) -> DataFrame:
    cols = calendar_columns()
    return clean_readings(spark, folder).select(*KEY, *[cols[c].alias(c) for c in C.CALENDAR_FEATURES])


# ---------------------------------------------------------------- peers

def _peer_job(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    readings = clean_readings(spark, folder)
    return P.add_peer_features(readings, only=names).select(*KEY, *names)


def downtime_flag_job(spark, folder):
    return _peer_job(spark, folder, ["downtime_flag"])


def peer_mean_job(spark, folder):
    return _peer_job(spark, folder, ["park_cwt_mean_t"])


def peer_median_job(spark, folder):
    return _peer_job(spark, folder, ["park_cwt_median_t"])


def peer_stddev_job(spark, folder):
    return _peer_job(spark, folder, ["park_cwt_std_t"])


def peer_pct_rank_job(spark, folder):
    return _peer_job(spark, folder, ["cwt_rank_within_time"])


def peer_capacity_sum_job(spark, folder):
    return _peer_job(spark, folder, ["park_capacity_sum_t"])


def peer_deviation_job(spark, folder):
    return _peer_job(spark, folder, ["cwt_dev_from_mean"])


def peer_zscore_job(spark, folder):
    return _peer_job(spark, folder, ["cwt_zscore_in_time"])


def capacity_share_job(spark, folder):
    return _peer_job(spark, folder, ["ride_share_of_capacity_t"])


def capacity_wait_interaction_job(spark, folder):
    return _peer_job(spark, folder, ["cap_times_cwt"])


def peer_features_job(spark, folder):
    return _peer_job(spark, folder, list(C.PEER_FEATURES))


def cross_section_summary_job(spark, folder):
    return P.cross_section_summary(clean_readings(spark, folder))


def peer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """How busy each attraction is against the rest of its park right now, and in what weather."""
    joined = join_weather(clean_readings(spark, folder), clean_weather(spark, folder).clean)
    names = ["park_cwt_mean_t", "park_cwt_std_t", "cwt_rank_within_time", "cwt_dev_from_mean", "cwt_zscore_in_time"]
    return P.add_peer_features(joined, only=names).select(*KEY, C.WAIT, "temp", "rain_1h", *names)


# ---------------------------------------------------------------- panel shaping and profiles

def join_weather_job(spark, folder):
    return join_weather(clean_readings(spark, folder), clean_weather(spark, folder).clean)


def drop_sparse_columns_job(spark, folder):
    readings = clean_readings(spark, folder)
    return drop_sparse_columns(readings)


def sort_panel_job(spark, folder):
    return sort_panel(clean_readings(spark, folder))


def column_null_ratios_job(spark, folder):
    return column_null_ratios(clean_readings(spark, folder))


def weather_match_report_job(spark, folder):
    return weather_match_report(clean_readings(spark, folder), clean_weather(spark, folder).clean)


def duplicate_key_report_job(spark, folder):
    return duplicate_key_report(landed(spark, folder, READINGS), landed(spark, folder, WEATHER))


# ---------------------------------------------------------------- training features and fitted state

def name_codes(spark: SparkSession, folder: str) -> EntityDictionary:
    """Codes of the training readings' names; re-sent rows bring no new name, so the landed table is read as it is."""
    return EntityDictionary.fit(landed(spark, folder, READINGS))


def training_features(spark: SparkSession, folder: str, exact_medians: bool = True) -> FE.TrainingFeatures:
    readings, weather = clean_readings(spark, folder), clean_weather(spark, folder).clean
    return FE.build_training_features(readings, weather, exact_medians, name_codes(spark, folder))


def _state_inputs(folder: str) -> list[str]:
    return [f"{folder.rstrip('/')}/{READINGS}.parquet", f"{folder.rstrip('/')}/{WEATHER}.parquet"]


def build_training_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and write the training feature table and its fitted state; return the table.

    The fitted state (medians, dictionary) is registered for these inputs, so
    scoring jobs load it instead of refitting.
    """
    from queuecast.plans.registry import saved_path
    from queuecast.storage import publish

    out = job_folder(spark, "training_features")
    tf = training_features(spark, folder)
    tf.features.write.mode("overwrite").parquet(f"{out}/table")
    publish(spark, saved_path(spark, "features", _state_inputs(folder), "exact"), lambda aside: tf.state.save(spark, aside))
    tf.release()
    return spark.read.parquet(f"{out}/table")


def feature_state(spark: SparkSession, folder: str) -> FE.FeatureState:
    """The fitted feature state for this folder's training tables, fitting it on first use."""
    from queuecast.plans.registry import fit_or_load

    def fit():
        tf = training_features(spark, folder)
        tf.release()
        return tf.state

    state, _ = fit_or_load(spark, "features", _state_inputs(folder), "exact", fit=fit,
                           save=lambda st, p: st.save(spark, p), load=lambda p: FE.FeatureState.load(spark, p))
    return state


def build_scoring_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring features with the training fit; unknown names and bad lines are quarantined."""
    out = job_folder(spark, "scoring_features")
    state = feature_state(spark, folder)
    weather = clean_weather(spark, folder).clean
    scoring = clean_scoring(spark, folder)
    sf = FE.build_scoring_features(scoring.valid, weather, state)
    scoring.quarantine.unionByName(sf.unknown.select("SOURCE_FILE", "LINE_NO", "reason")).write.mode("overwrite").parquet(f"{out}/quarantine")
    sf.features.write.parquet(f"{out}/table")
    scoring.release()
    return spark.read.parquet(f"{out}/table")


def build_features_reference_mode_job(spark, folder):
    return FE.build_features_reference_mode(clean_readings(spark, folder), clean_weather(spark, folder).clean)


def _unfilled(spark, folder):
    return FE.unfilled_training_features(clean_readings(spark, folder), clean_weather(spark, folder).clean, name_codes(spark, folder))


def column_medians_job(spark, folder):
    kept = KeptRows(_unfilled(spark, folder), "unfilled_features")
    medians = exact_medians(kept.rows, FE.MEDIAN_COLUMNS + [C.LABEL])
    kept.release()
    return medians


def approx_column_medians_job(spark, folder):
    return approx_medians(_unfilled(spark, folder), FE.MEDIAN_COLUMNS + [C.LABEL])


def _labelled(readings: DataFrame) -> DataFrame:
    """The readings that training rows come from."""
    return readings.where(F.col(C.LABEL).isNotNull())


def impute_show_times_job(spark, folder):
    times = _labelled(clean_readings(spark, folder)).select(*KEY, *C.SHOW_TIMES)
    return MedianImputer.fit(times, list(C.SHOW_TIMES), zero_fill=[]).transform(times)


def impute_precipitation_job(spark, folder):
    joined = join_weather(_labelled(clean_readings(spark, folder)), clean_weather(spark, folder).clean)
    return MedianImputer({}, {}, list(C.ZERO_FILL)).transform(joined.select(*KEY, *C.ZERO_FILL))


def impute_all_numeric_job(spark, folder):
    return training_features(spark, folder).features


def approx_impute_all_numeric_job(spark, folder):
    return training_features(spark, folder, exact_medians=False).features


def entity_dictionary_job(spark, folder):
    return EntityDictionary.fit(clean_readings(spark, folder)).table


def label_encode_entity_job(spark, folder):
    readings = clean_readings(spark, folder)
    return EntityDictionary.fit(readings).transform(readings).select(*KEY, C.ENTITY_CODE)


def column_moments_job(spark, folder):
    tf = training_features(spark, folder)
    moments = PopulationScaler.fit(tf.features, list(C.FEATURES)).table(spark)
    tf.release()
    return moments


def standardize_features_job(spark, folder):
    feats = training_features(spark, folder).features
    scaler = PopulationScaler.fit(feats, list(C.FEATURES))
    return scaler.transform(feats).select(*KEY, *C.FEATURES, C.LABEL)


def assemble_feature_vector_job(spark, folder):
    feats = training_features(spark, folder).features
    return feats.select(*KEY, F.array(*[F.col(c).cast("double") for c in C.FEATURES]).alias("features"), F.col(C.LABEL).alias("label"))


def kfold_assign_job(spark, folder):
    return assign_folds(_labelled(clean_readings(spark, folder)).select(*KEY)).select(*KEY, "fold")


def lagged_wait_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Momentum features: each attraction's posted wait 15, 30 and 60 minutes before every reading."""
    return lagged_waits(clean_readings(spark, folder))


def usual_wait_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """The attraction's usual wait at the hour being forecast, learned from earlier days only."""
    return usual_waits(clean_readings(spark, folder))


def repair_training_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean readings with labels taken from the waits really posted; return what changed for each reading."""
    out = job_folder(spark, "repaired_readings")
    repaired_labels(clean_readings(spark, folder)).write.parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table").select(*KEY, "supplied_label", "posted_wait", C.LABEL, "status")


def feature_drift_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact medians of every feature over the training rows and over the scoring rows, before any fill."""
    readings, weather = clean_readings(spark, folder), clean_weather(spark, folder).clean
    dictionary = name_codes(spark, folder)
    scoring = clean_scoring(spark, folder)
    sides = {
        "train": FE.unfilled_training_features(readings, weather, dictionary),
        "scoring": dictionary.transform(drop_sparse_columns(FE.derive_features(scoring.valid, weather))).select(*FE.MEDIAN_COLUMNS),
    }
    medians = {}
    for side, rows in sides.items():
        kept = KeptRows(rows, "unfilled_features")
        medians[side] = exact_medians(kept.rows, FE.MEDIAN_COLUMNS).select(
            "column_name", F.col("n").alias(f"{side}_n"), F.col("median").alias(f"{side}_median"))
        kept.release()
    scoring.release()
    return medians["train"].join(medians["scoring"], "column_name")


def extend_training_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean readings extended by past scoring readings, labelled with the wait two hours later."""
    out = job_folder(spark, "extended_readings")
    scoring = clean_scoring(spark, folder)
    scoring.quarantine.write.parquet(f"{out}/quarantine")
    extended_readings(clean_readings(spark, folder), scoring.valid).write.parquet(f"{out}/table")
    scoring.release()
    return spark.read.parquet(f"{out}/table")


# ---------------------------------------------------------------- trees and forecasts

def _tree(spark, folder):
    from queuecast.plans.forecast import tree_forecast

    return tree_forecast(spark, folder)


def gbt_fit_predict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees fitted on every training row; a forecast for every valid, known scoring reading."""
    from queuecast.plans.forecast import score_folder

    forecast, _ = _tree(spark, folder)
    pred, _ = score_folder(spark, folder, forecast)
    return pred.select(*KEY, "y_pred")


def forecast_gbt_job(spark: SparkSession, folder: str) -> DataFrame:
    """The tree job: fit (or reuse the saved fit), score the scoring files, write the submission."""
    from queuecast.plans.forecast import score_folder, submission_rows
    from queuecast.sources.submission import write_submission

    out = output_folder(spark, "forecast_gbt", folder)
    forecast, _ = _tree(spark, folder)
    pred, quarantine = score_folder(spark, folder, forecast)
    pred.write.mode("overwrite").parquet(f"{out}/predictions")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    rows = submission_rows(spark.read.parquet(f"{out}/predictions"))
    write_submission(rows, f"{out}/submission")
    return rows


def write_submission_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast rows written as a header CSV (overwriting), returned as the text read back."""
    from queuecast.sources.submission import read_submission_text, write_submission

    out = output_folder(spark, "submission", folder)
    write_submission(forecast_gbt_job(spark, folder), f"{out}/submission")
    return read_submission_text(spark, f"{out}/submission")


def attach_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    from queuecast.plans.forecast import attach_to_lines, landed_scoring, score_folder

    forecast, _ = _tree(spark, folder)
    pred, _ = score_folder(spark, folder, forecast)
    return attach_to_lines(landed_scoring(spark, folder), pred)


def reload_and_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved tree forecast in a new session and score without refitting.

    Raises when any reloaded prediction differs from the fitted model's.
    """
    from queuecast.plans.forecast import TreeForecast, score_folder, submission_rows

    forecast, path = _tree(spark, folder)
    fresh = spark.newSession()
    reloaded = TreeForecast.load(fresh, path)
    out = job_folder(spark, "reload_and_score")
    in_memory, _ = score_folder(spark, folder, forecast)
    again, _ = score_folder(fresh, folder, reloaded)
    again.write.mode("overwrite").parquet(f"{out}/predictions")
    again = fresh.read.parquet(f"{out}/predictions")
    diff = again.alias("a").join(in_memory.alias("b"), KEY, "full_outer").filter(
        ~F.col("a.y_pred").eqNullSafe(F.col("b.y_pred"))).count()
    if diff:
        raise RuntimeError(f"{diff} reloaded predictions differ from the fitted model")
    return submission_rows(spark.read.parquet(f"{out}/predictions"))


def naive_baseline_rmse_job(spark, folder):
    from queuecast.plans.evaluation import naive_baselines

    return naive_baselines(clean_readings(spark, folder))


def gbt_holdout_rmse_job(spark, folder):
    from queuecast.plans.evaluation import gbt_holdout

    return gbt_holdout(clean_readings(spark, folder), clean_weather(spark, folder).clean)


# ---------------------------------------------------------------- the small network

def _cross_validation(spark, folder):
    from queuecast.models.mlp import AdamSettings
    from queuecast.plans.evaluation import CrossValidation, cross_validate
    from queuecast.plans.forecast import usable_features
    from queuecast.plans.registry import fit_or_load

    settings = AdamSettings()

    def fit():
        tf = training_features(spark, folder)
        feats = tf.features.persist(StorageLevel.MEMORY_AND_DISK)
        cv = cross_validate(feats, usable_features(tf.state), 5, 42, settings)
        feats.unpersist()
        tf.release()
        return cv

    from queuecast.plans.forecast import training_inputs

    cv, _ = fit_or_load(spark, "mlp-cv", training_inputs(folder), repr(settings), fit=fit,
                        save=lambda m, p: m.save(spark, p), load=lambda p: CrossValidation.load(spark, p))
    return cv


def cross_validate_mlp_job(spark, folder):
    return _cross_validation(spark, folder).table(spark)


def mlp_learning_curve_job(spark, folder):
    return _cross_validation(spark, folder).curve(spark)


def forecast_mlp_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate, keep the last fold's network and scaler, save, reload and forecast."""
    from queuecast.models.mlp import ScaledNetwork
    from queuecast.plans.forecast import network_predictions, submission_rows
    from queuecast.sources.submission import write_submission

    out = job_folder(spark, "forecast_mlp")
    cv = _cross_validation(spark, folder)
    cv.table(spark).write.mode("overwrite").parquet(f"{out}/cross_validation")
    cv.curve(spark).write.mode("overwrite").parquet(f"{out}/learning_curve")
    cv.network(4).save(spark, f"{out}/network")
    network = ScaledNetwork.load(spark, f"{out}/network")
    scoring = clean_scoring(spark, folder)
    sf = FE.build_scoring_features(scoring.valid, clean_weather(spark, folder).clean, feature_state(spark, folder))
    network_predictions(network, sf.features).write.mode("overwrite").parquet(f"{out}/predictions")
    rows = submission_rows(spark.read.parquet(f"{out}/predictions"))
    write_submission(rows, f"{out}/submission")
    return rows


def mlp_holdout_rmse_job(spark, folder):
    from queuecast.plans.evaluation import mlp_holdout

    return mlp_holdout(clean_readings(spark, folder), clean_weather(spark, folder).clean)


def mlp_predict_job(spark, folder):
    """Standardized training rows scored by the seeded initial network (weights given, not fitted)."""
    from queuecast.models.mlp import ReluNetwork

    std = standardize_features_job(spark, folder)
    net = ReluNetwork.initial(len(C.FEATURES), 5, 42)
    # A feature that no row has a value for counts as average.
    inputs = [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in C.FEATURES]
    return net.predict(std.select(*KEY, *inputs), list(C.FEATURES)).select(*KEY, "y_pred")


def mlp_fit_job(spark, folder):
    """Fit the network on every standardized training row; return its parameters as rows."""
    from queuecast.models.mlp import train_folds
    from queuecast.plans.forecast import usable_features

    tf = training_features(spark, folder)
    feats = tf.features.persist(StorageLevel.MEMORY_AND_DISK)
    result = train_folds(feats, usable_features(tf.state), C.LABEL, None, [-1])[0]
    rows = result.network.network.parameter_rows()
    return spark.createDataFrame(rows, "parameter string, i int, j int, value double")


def upsert_daily_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each scoring file's forecasts, file by file in name order, into a keyed prediction table."""
    from queuecast.plans.forecast import landed_scoring
    from queuecast.plans.merge import merge_files_in_order

    forecast, _ = _tree(spark, folder)
    root = output_folder(spark, "daily_predictions", folder)
    return merge_files_in_order(spark, landed_scoring(spark, folder), root, forecast, clean_weather(spark, folder).clean)
