"""Cleaning of landed readings, weather and scoring text."""

from datetime import datetime

from fixtures import READING_SCHEMA, WEATHER_SCHEMA
from queuecast import config as C
from queuecast.sources.readings import clustered, ingest_wait_readings
from queuecast.sources.weather import ingest_weather

T = datetime(2025, 3, 1, 10, 0)
NAN = float("nan")


def test_latest_arrival_wins_and_nan_is_null(spark):
    # Invented readings: a re-send, a later correction and a NaN wait.
    rows = [
        (T, 1, "A", 10.0, 0.0, 5.0, None, None, None, 7.0, datetime(2025, 3, 1, 10, 1)),
        (T, 1, "A", 10.0, 0.0, 5.0, None, None, None, 7.0, datetime(2025, 3, 1, 10, 1)),
        (T, 1, "A", 10.0, 0.0, 25.0, None, None, None, 7.0, datetime(2025, 3, 2, 8, 0)),
        (T, 1, "a", 10.0, 0.0, NAN, None, None, None, NAN, datetime(2025, 3, 1, 10, 1)),
    ]
    out = ingest_wait_readings(spark.createDataFrame(rows, READING_SCHEMA)).orderBy(C.ENTITY).collect()
    assert len(out) == 2
    assert out[0][C.ENTITY] == "A" and out[0][C.WAIT] == 25.0
    assert out[1][C.ENTITY] == "a" and out[1][C.WAIT] is None and out[1][C.LABEL] is None
    assert list(ingest_wait_readings(spark.createDataFrame(rows, READING_SCHEMA)).columns)[:3] == [C.SITE, C.ENTITY, C.TIME]


def test_partitions_grow_with_the_number_of_readings(spark):
    raw = spark.range(3000).selectExpr("id % 7 AS PARK_ID", "timestamp_ntz'2025-03-01 10:00:00' + make_dt_interval(0, 0, cast(id AS int)) AS DATETIME")
    assert clustered(raw, C.DEFAULT_COLUMNS, rows_per_task=10).rdd.getNumPartitions() >= 300


def test_weather_conflicts_are_quarantined(spark):
    base = (1.0, 1.0, 1.0, 1000.0, 50.0, 1.0, 10.0)
    rows = [
        (T, 1, *base, None, None),
        (T, 1, *base, None, None),  # exact copy: passes once
        (T, 2, *base, 0.5, None),
        (T, 2, *base, 0.7, None),  # conflict
        (T, 3, *base, NAN, None),
        (T, 3, *base, None, None),  # NaN read as null: a copy
    ]
    result = ingest_weather(spark.createDataFrame(rows, WEATHER_SCHEMA))
    clean = sorted(r[C.SITE] for r in result.clean.collect())
    assert clean == [1, 3]
    assert sorted(r[C.SITE] for r in result.quarantine.collect()) == [2, 2]


SCORING_SCHEMA = (
    "SOURCE_FILE string, LINE_NO bigint, DATETIME string, PARK_ID string, ENTITY_DESCRIPTION_SHORT string, "
    "ADJUST_CAPACITY string, DOWNTIME string, CURRENT_WAIT_TIME string, TIME_TO_PARADE_1 string, "
    "TIME_TO_PARADE_2 string, TIME_TO_NIGHT_SHOW string"
)


def _line(no, ts, park="7", name="Ride", cap=" 35", file="p/w.csv", wait="NA"):
    return (file, no, ts, park, name, cap, "0", wait, "", "null", "NaN")
