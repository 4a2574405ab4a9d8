"""Small hand-built panels.  The rows are invented for the tests, deliberately unsorted."""

from __future__ import annotations

from datetime import datetime

READING_SCHEMA = (
    "DATETIME timestamp_ntz, PARK_ID bigint, ENTITY_DESCRIPTION_SHORT string, ADJUST_CAPACITY double, "
    "DOWNTIME double, CURRENT_WAIT_TIME double, TIME_TO_PARADE_1 double, TIME_TO_PARADE_2 double, "
    "TIME_TO_NIGHT_SHOW double, WAIT_TIME_IN_2H double, INGESTED_AT timestamp_ntz"
)

WEATHER_SCHEMA = (
    "DATETIME timestamp_ntz, PARK_ID bigint, temp double, feels_like double, dew_point double, pressure double, "
    "humidity double, wind_speed double, clouds_all double, rain_1h double, snow_1h double"
)

T1 = datetime(2024, 1, 6, 12, 0)
T2 = datetime(2024, 1, 8, 18, 45)
T3 = datetime(2024, 12, 1, 9, 0)
ING = datetime(2024, 12, 31, 0, 0)

# (time, park, name, capacity, downtime, wait, parade1, parade2, show, label)
HAND_READINGS = [
    (T1, 1, "C", 200.0, 0.0, 40.0, 60.0, None, 600.0, 45.0),
    (T1, 1, "A", 100.0, 5.0, 10.0, 30.0, 15.0, None, 15.0),
    (T1, 1, "B", 100.0, 0.0, 10.0, None, None, 300.0, 20.0),
    (T2, 1, "A", 300.0, None, 20.0, -30.0, None, None, None),
    (T2, 1, "B", 100.0, 0.0, None, None, None, 120.0, 30.0),
    (T3, 1, "C", 0.0, 0.0, 30.0, 90.0, None, None, 10.0),
]

HAND_WEATHER = [
    (T1, 1, 4.0, 1.0, 1.0, 1000.0, 50.0, 1.0, 10.0, 1.5, None),
    (T2, 1, 10.0, 1.0, 1.0, 1000.0, 50.0, 1.0, 10.0, None, 0.5),
    (datetime(2024, 1, 9, 10, 0), 1, 99.0, 1.0, 1.0, 1000.0, 50.0, 1.0, 10.0, 9.0, 9.0),
]

# Expected peer features before imputation, in the order of HAND_READINGS:
# (mean, median, std, pct rank, deviation, zscore, capacity sum, share, cap*wait, downtime flag)
HAND_PEERS = [
    (20.0, 10.0, 17.320508, 1.0, 20.0, 1.1547, 400.0, 0.5, 8000.0, 0),
    (20.0, 10.0, 17.320508, 0.5, -10.0, -0.57735, 400.0, 0.25, 1000.0, 1),
    (20.0, 10.0, 17.320508, 0.5, -10.0, -0.57735, 400.0, 0.25, 1000.0, 0),
    (20.0, 20.0, 0.0, 1.0, 0.0, 0.0, 400.0, 0.75, 6000.0, 0),
    (20.0, 20.0, 0.0, None, None, None, 400.0, 0.25, None, 0),
    (30.0, 30.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0),
]

# Expected calendar parts and flags: (hour, dow, month, weekend, lunch, dinner, opening, closing)
HAND_CALENDAR = [
    (12, 5, 1, 1, 1, 0, 0, 0),
    (12, 5, 1, 1, 1, 0, 0, 0),
    (12, 5, 1, 1, 1, 0, 0, 0),
    (18, 0, 1, 0, 0, 1, 0, 1),
    (18, 0, 1, 0, 0, 1, 0, 1),
    (9, 6, 12, 1, 0, 0, 1, 0),
]


def readings_df(spark, rows=HAND_READINGS, ingested=ING):
    return spark.createDataFrame([r + (ingested,) for r in rows], READING_SCHEMA)


def weather_df(spark, rows=HAND_WEATHER):
    return spark.createDataFrame(rows, WEATHER_SCHEMA)
