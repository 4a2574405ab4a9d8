"""Every exactly stated job against its DuckDB statement, on the small and the odd tables."""

import pytest

from frames import assert_same_rows, duck, scale_dir
from queuecast.plans import expected_sql as E
from queuecast.plans import jobs as J

CASES = [
    ("calendar_features_job", "CALENDAR_FEATURES_SQL"),
    ("calendar_parts_job", "CALENDAR_PARTS_SQL"),
    ("cyclical_encode_job", "CYCLICAL_ENCODE_SQL"),
    ("weekend_flag_job", "WEEKEND_FLAG_SQL"),
    ("daypart_flags_job", "DAYPART_FLAGS_SQL"),
    ("peer_features_job", "PEER_FEATURES_SQL"),
    ("peer_pct_rank_job", "PEER_PCT_RANK_SQL"),
    ("cross_section_summary_job", "CROSS_SECTION_SUMMARY_SQL"),
    ("peer_snapshot", "PEER_SNAPSHOT_SQL"),
    ("ingest_wait_readings_job", "INGEST_WAIT_READINGS_SQL"),
    ("ingest_weather_job", "INGEST_WEATHER_SQL"),
    ("parse_timestamp_job", "PARSE_TIMESTAMP_SQL"),
    ("ingest_scoring_text_job", "INGEST_SCORING_TEXT_SQL"),
    ("join_weather_job", "JOIN_WEATHER_SQL"),
    ("drop_sparse_columns_job", "DROP_SPARSE_COLUMNS_SQL"),
    ("column_null_ratios_job", "COLUMN_NULL_RATIOS_SQL"),
    ("weather_match_report_job", "WEATHER_MATCH_REPORT_SQL"),
    ("duplicate_key_report_job", "DUPLICATE_KEY_REPORT_SQL"),
    ("entity_dictionary_job", "ENTITY_DICTIONARY_SQL"),
    ("label_encode_entity_job", "LABEL_ENCODE_ENTITY_SQL"),
    ("column_medians_job", "COLUMN_MEDIANS_SQL"),
    ("impute_show_times_job", "IMPUTE_SHOW_TIMES_SQL"),
    ("impute_precipitation_job", "IMPUTE_PRECIPITATION_SQL"),
    ("build_training_features_job", "BUILD_TRAINING_FEATURES_SQL"),
    ("build_features_reference_mode_job", "BUILD_FEATURES_REFERENCE_MODE_SQL"),
    ("build_scoring_features_job", "BUILD_SCORING_FEATURES_SQL"),
    ("lagged_wait_features_job", "LAGGED_WAIT_FEATURES_SQL"),
    ("usual_wait_features_job", "USUAL_WAIT_FEATURES_SQL"),
    ("repair_training_labels_job", "REPAIR_TRAINING_LABELS_SQL"),
    ("naive_baseline_rmse_job", "NAIVE_BASELINE_RMSE_SQL"),
]

KEYS = ["PARK_ID", "ENTITY_DESCRIPTION_SHORT", "DATETIME", "column_name", "table_name", "SOURCE_FILE", "LINE_NO", "predictor"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, folder, job, sql):
    path = scale_dir(folder)
    expected = duck(path, getattr(E, sql))
    got = getattr(J, job)(spark, path)
    assert_same_rows(got, expected, [k for k in KEYS if k in expected.columns], tol=1e-9)


def test_sort_panel_order(spark):
    path = scale_dir("odd")
    expected = duck(path, E.SORT_PANEL_SQL)
    assert_same_rows(J.sort_panel_job(spark, path), expected, [], ordered=True)
