"""DuckDB statements that state what the jobs in ``jobs.py`` return.

Each constant is a complete query over the landed tables registered as views
under their own names (``wait_readings``, ``weather_readings``,
``wait_scoring_raw``).  They are independent, row-at-a-time restatements of
the definitions, used by the tests to check the Spark jobs.
"""

# Landed readings reduced to the latest arrival per key, NaN read as null.
CLEAN_READINGS_CTE = """
clean AS (
  SELECT PARK_ID, ENTITY_DESCRIPTION_SHORT, DATETIME,
    CASE WHEN isnan(ADJUST_CAPACITY) THEN NULL ELSE ADJUST_CAPACITY END AS ADJUST_CAPACITY,
    CASE WHEN isnan(DOWNTIME) THEN NULL ELSE DOWNTIME END AS DOWNTIME,
    CASE WHEN isnan(CURRENT_WAIT_TIME) THEN NULL ELSE CURRENT_WAIT_TIME END AS CURRENT_WAIT_TIME,
    CASE WHEN isnan(TIME_TO_PARADE_1) THEN NULL ELSE TIME_TO_PARADE_1 END AS TIME_TO_PARADE_1,
    CASE WHEN isnan(TIME_TO_PARADE_2) THEN NULL ELSE TIME_TO_PARADE_2 END AS TIME_TO_PARADE_2,
    CASE WHEN isnan(TIME_TO_NIGHT_SHOW) THEN NULL ELSE TIME_TO_NIGHT_SHOW END AS TIME_TO_NIGHT_SHOW,
    CASE WHEN isnan(WAIT_TIME_IN_2H) THEN NULL ELSE WAIT_TIME_IN_2H END AS WAIT_TIME_IN_2H,
    INGESTED_AT
  FROM wait_readings
  QUALIFY row_number() OVER (PARTITION BY PARK_ID, ENTITY_DESCRIPTION_SHORT, DATETIME ORDER BY INGESTED_AT DESC) = 1
)"""

# Weather slots with exactly one distinct row (NaN read as null).
CLEAN_WEATHER_CTE = """
wn AS (
  SELECT DATETIME, PARK_ID,
    CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
    CASE WHEN isnan(feels_like) THEN NULL ELSE feels_like END AS feels_like,
    CASE WHEN isnan(dew_point) THEN NULL ELSE dew_point END AS dew_point,
    CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
    CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
    CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
    CASE WHEN isnan(clouds_all) THEN NULL ELSE clouds_all END AS clouds_all,
    CASE WHEN isnan(rain_1h) THEN NULL ELSE rain_1h END AS rain_1h,
    CASE WHEN isnan(snow_1h) THEN NULL ELSE snow_1h END AS snow_1h
  FROM weather_readings
),
wd AS (SELECT DISTINCT * FROM wn),
wk AS (SELECT PARK_ID AS k_park, DATETIME AS k_time FROM wd GROUP BY PARK_ID, DATETIME HAVING count(*) = 1),
weather AS (SELECT wd.* FROM wd JOIN wk ON wd.PARK_ID = wk.k_park AND wd.DATETIME = wk.k_time)"""

CALENDAR_SELECT = """
  CAST(hour(DATETIME) AS INTEGER) AS hour,
  CAST(isodow(DATETIME) - 1 AS INTEGER) AS dow,
  CAST(month(DATETIME) AS INTEGER) AS month,
  sin(2 * pi() * hour(DATETIME) / 24) AS hour_sin,
  cos(2 * pi() * hour(DATETIME) / 24) AS hour_cos,
  sin(2 * pi() * (isodow(DATETIME) - 1) / 7) AS dow_sin,
  cos(2 * pi() * (isodow(DATETIME) - 1) / 7) AS dow_cos,
  sin(2 * pi() * month(DATETIME) / 12) AS month_sin,
  cos(2 * pi() * month(DATETIME) / 12) AS month_cos,
  CAST(CASE WHEN isodow(DATETIME) - 1 >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  CAST(CASE WHEN hour(DATETIME) BETWEEN 12 AND 14 THEN 1 ELSE 0 END AS INTEGER) AS is_lunch,
  CAST(CASE WHEN hour(DATETIME) BETWEEN 18 AND 20 THEN 1 ELSE 0 END AS INTEGER) AS is_dinner,
  CAST(CASE WHEN hour(DATETIME) BETWEEN 9 AND 11 THEN 1 ELSE 0 END AS INTEGER) AS is_opening_peak,
  CAST(CASE WHEN hour(DATETIME) BETWEEN 17 AND 19 THEN 1 ELSE 0 END AS INTEGER) AS is_closing_peak"""

# Peer statistics of each reading's cross-section, from a relation named ``base``.
PEERS_CTE = """
peers AS (
  SELECT *,
    avg(CURRENT_WAIT_TIME) OVER cs AS park_cwt_mean_t,
    median(CURRENT_WAIT_TIME) OVER cs AS park_cwt_median_t,
    coalesce(stddev_samp(CURRENT_WAIT_TIME) OVER cs, 0) AS park_cwt_std_t,
    CASE WHEN CURRENT_WAIT_TIME IS NOT NULL THEN
      (rank() OVER cso + count(CURRENT_WAIT_TIME) OVER cso) / (2.0 * count(CURRENT_WAIT_TIME) OVER cs) END AS cwt_rank_within_time,
    CURRENT_WAIT_TIME - avg(CURRENT_WAIT_TIME) OVER cs AS cwt_dev_from_mean,
    (CURRENT_WAIT_TIME - avg(CURRENT_WAIT_TIME) OVER cs) / (coalesce(stddev_samp(CURRENT_WAIT_TIME) OVER cs, 0) + 0.000001) AS cwt_zscore_in_time,
    coalesce(sum(ADJUST_CAPACITY) OVER cs, 0) AS park_capacity_sum_t,
    ADJUST_CAPACITY / (coalesce(sum(ADJUST_CAPACITY) OVER cs, 0) + 0.000001) AS ride_share_of_capacity_t,
    ADJUST_CAPACITY * CURRENT_WAIT_TIME AS cap_times_cwt,
    CAST(CASE WHEN DOWNTIME > 0 THEN 1 ELSE 0 END AS INTEGER) AS downtime_flag
  FROM base
  WINDOW cs AS (PARTITION BY PARK_ID, DATETIME),
         cso AS (PARTITION BY PARK_ID, DATETIME ORDER BY CURRENT_WAIT_TIME ASC NULLS LAST)
)"""

KEY_COLS = "PARK_ID, ENTITY_DESCRIPTION_SHORT, DATETIME"

INGEST_WAIT_READINGS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT * FROM clean"""

INGEST_WEATHER_SQL = f"""WITH {CLEAN_WEATHER_CTE}
SELECT * FROM weather"""

CALENDAR_PARTS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT {KEY_COLS}, CAST(hour(DATETIME) AS INTEGER) AS hour, CAST(isodow(DATETIME) - 1 AS INTEGER) AS dow,
       CAST(month(DATETIME) AS INTEGER) AS month
FROM clean"""

CYCLICAL_ENCODE_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT {KEY_COLS},
  sin(2 * pi() * hour(DATETIME) / 24) AS hour_sin, cos(2 * pi() * hour(DATETIME) / 24) AS hour_cos,
  sin(2 * pi() * (isodow(DATETIME) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(DATETIME) - 1) / 7) AS dow_cos,
  sin(2 * pi() * month(DATETIME) / 12) AS month_sin, cos(2 * pi() * month(DATETIME) / 12) AS month_cos
FROM clean"""

WEEKEND_FLAG_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT {KEY_COLS}, CAST(CASE WHEN isodow(DATETIME) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend FROM clean"""

DAYPART_FLAGS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT {KEY_COLS},
  CAST(CASE WHEN hour(DATETIME) BETWEEN 12 AND 14 THEN 1 ELSE 0 END AS INTEGER) AS is_lunch,
  CAST(CASE WHEN hour(DATETIME) BETWEEN 18 AND 20 THEN 1 ELSE 0 END AS INTEGER) AS is_dinner,
  CAST(CASE WHEN hour(DATETIME) BETWEEN 9 AND 11 THEN 1 ELSE 0 END AS INTEGER) AS is_opening_peak,
  CAST(CASE WHEN hour(DATETIME) BETWEEN 17 AND 19 THEN 1 ELSE 0 END AS INTEGER) AS is_closing_peak
FROM clean"""

CALENDAR_FEATURES_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT {KEY_COLS}, {CALENDAR_SELECT} FROM clean"""

_PEER_BASE = f"""WITH {CLEAN_READINGS_CTE}, base AS (SELECT * FROM clean), {PEERS_CTE}
"""

DOWNTIME_FLAG_SQL = _PEER_BASE + f"SELECT {KEY_COLS}, downtime_flag FROM peers"
PEER_MEAN_SQL = _PEER_BASE + f"SELECT {KEY_COLS}, park_cwt_mean_t FROM peers"
PEER_MEDIAN_SQL = _PEER_BASE + f"SELECT {KEY_COLS}, park_cwt_median_t FROM peers"
PEER_STDDEV_SQL = _PEER_BASE + f"SELECT {KEY_COLS}, park_cwt_std_t FROM peers"
PEER_PCT_RANK_SQL = _PEER_BASE + f"SELECT {KEY_COLS}, cwt_rank_within_time FROM peers"
PEER_CAPACITY_SUM_SQL = _PEER_BASE + f"SELECT {KEY_COLS}, park_capacity_sum_t FROM peers"
PEER_DEVIATION_SQL = _PEER_BASE + f"SELECT {KEY_COLS}, cwt_dev_from_mean FROM peers"
PEER_ZSCORE_SQL = _PEER_BASE + f"SELECT {KEY_COLS}, cwt_zscore_in_time FROM peers"
CAPACITY_SHARE_SQL = _PEER_BASE + f"SELECT {KEY_COLS}, ride_share_of_capacity_t FROM peers"
CAPACITY_WAIT_INTERACTION_SQL = _PEER_BASE + f"SELECT {KEY_COLS}, cap_times_cwt FROM peers"
PEER_FEATURES_SQL = _PEER_BASE + f"""SELECT {KEY_COLS}, park_cwt_mean_t, park_cwt_median_t, park_cwt_std_t,
  cwt_rank_within_time, cwt_dev_from_mean, cwt_zscore_in_time, park_capacity_sum_t,
  ride_share_of_capacity_t, cap_times_cwt, downtime_flag FROM peers"""

CROSS_SECTION_SUMMARY_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT PARK_ID, DATETIME, count(*) AS n_readings, count(CURRENT_WAIT_TIME) AS n_waits,
  avg(CURRENT_WAIT_TIME) AS wait_mean, median(CURRENT_WAIT_TIME) AS wait_median,
  coalesce(stddev_samp(CURRENT_WAIT_TIME), 0) AS wait_std,
  coalesce(sum(ADJUST_CAPACITY), 0) AS capacity_sum,
  count(*) FILTER (WHERE DOWNTIME > 0) AS n_down
FROM clean GROUP BY PARK_ID, DATETIME"""

_JOINED = f"""{CLEAN_READINGS_CTE}, {CLEAN_WEATHER_CTE},
joined AS (
  SELECT c.PARK_ID, c.ENTITY_DESCRIPTION_SHORT, c.DATETIME, c.ADJUST_CAPACITY, c.DOWNTIME, c.CURRENT_WAIT_TIME,
    c.TIME_TO_PARADE_1, c.TIME_TO_PARADE_2, c.TIME_TO_NIGHT_SHOW, c.WAIT_TIME_IN_2H,
    w.temp, w.feels_like, w.dew_point, w.pressure, w.humidity, w.wind_speed, w.clouds_all, w.rain_1h, w.snow_1h
  FROM clean c LEFT JOIN weather w ON c.PARK_ID = w.PARK_ID AND c.DATETIME = w.DATETIME
)"""

JOIN_WEATHER_SQL = f"""WITH {_JOINED}
SELECT * FROM joined"""

PEER_SNAPSHOT_SQL = f"""WITH {_JOINED}, base AS (SELECT * FROM joined), {PEERS_CTE}
SELECT {KEY_COLS}, CURRENT_WAIT_TIME, temp, rain_1h, park_cwt_mean_t, park_cwt_std_t,
  cwt_rank_within_time, cwt_dev_from_mean, cwt_zscore_in_time FROM peers"""

DROP_SPARSE_COLUMNS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT PARK_ID, ENTITY_DESCRIPTION_SHORT, DATETIME, ADJUST_CAPACITY, DOWNTIME, CURRENT_WAIT_TIME,
  TIME_TO_PARADE_1, TIME_TO_NIGHT_SHOW, WAIT_TIME_IN_2H, INGESTED_AT FROM clean"""

SORT_PANEL_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT * FROM clean ORDER BY DATETIME, PARK_ID, ENTITY_DESCRIPTION_SHORT"""

COLUMN_NULL_RATIOS_SQL = f"""WITH {CLEAN_READINGS_CTE},
counts AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE PARK_ID IS NULL) AS c1, count(*) FILTER (WHERE ENTITY_DESCRIPTION_SHORT IS NULL) AS c2,
    count(*) FILTER (WHERE DATETIME IS NULL) AS c3, count(*) FILTER (WHERE ADJUST_CAPACITY IS NULL) AS c4,
    count(*) FILTER (WHERE DOWNTIME IS NULL) AS c5, count(*) FILTER (WHERE CURRENT_WAIT_TIME IS NULL) AS c6,
    count(*) FILTER (WHERE TIME_TO_PARADE_1 IS NULL) AS c7, count(*) FILTER (WHERE TIME_TO_PARADE_2 IS NULL) AS c8,
    count(*) FILTER (WHERE TIME_TO_NIGHT_SHOW IS NULL) AS c9, count(*) FILTER (WHERE WAIT_TIME_IN_2H IS NULL) AS c10
  FROM clean)
SELECT column_name, n AS rows, nulls, nulls / n AS null_ratio FROM (
  SELECT 'PARK_ID' AS column_name, n, c1 AS nulls FROM counts UNION ALL
  SELECT 'ENTITY_DESCRIPTION_SHORT', n, c2 FROM counts UNION ALL
  SELECT 'DATETIME', n, c3 FROM counts UNION ALL
  SELECT 'ADJUST_CAPACITY', n, c4 FROM counts UNION ALL
  SELECT 'DOWNTIME', n, c5 FROM counts UNION ALL
  SELECT 'CURRENT_WAIT_TIME', n, c6 FROM counts UNION ALL
  SELECT 'TIME_TO_PARADE_1', n, c7 FROM counts UNION ALL
  SELECT 'TIME_TO_PARADE_2', n, c8 FROM counts UNION ALL
  SELECT 'TIME_TO_NIGHT_SHOW', n, c9 FROM counts UNION ALL
  SELECT 'WAIT_TIME_IN_2H', n, c10 FROM counts)"""

WEATHER_MATCH_REPORT_SQL = f"""WITH {CLEAN_READINGS_CTE}, {CLEAN_WEATHER_CTE}
SELECT c.PARK_ID, count(*) AS readings, count(w.PARK_ID) AS matched, count(*) - count(w.PARK_ID) AS unmatched,
  count(*) FILTER (WHERE minute(c.DATETIME) % 15 <> 0 OR microsecond(c.DATETIME) <> 0) AS off_grid
FROM clean c LEFT JOIN weather w ON c.PARK_ID = w.PARK_ID AND c.DATETIME = w.DATETIME
GROUP BY c.PARK_ID"""

DUPLICATE_KEY_REPORT_SQL = """
WITH r AS (SELECT * FROM wait_readings),
r_keys AS (
  SELECT PARK_ID, ENTITY_DESCRIPTION_SHORT, DATETIME, count(*) AS n,
    count(DISTINCT (ADJUST_CAPACITY, DOWNTIME, CURRENT_WAIT_TIME, TIME_TO_PARADE_1, TIME_TO_PARADE_2,
                    TIME_TO_NIGHT_SHOW, WAIT_TIME_IN_2H)) AS variants
  FROM r GROUP BY ALL),
r_distinct AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM r)),
w AS (SELECT * FROM weather_readings),
w_keys AS (
  SELECT PARK_ID, DATETIME, count(*) AS n,
    count(DISTINCT (temp, feels_like, dew_point, pressure, humidity, wind_speed, clouds_all, rain_1h, snow_1h)) AS variants
  FROM w GROUP BY ALL),
w_distinct AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM w))
SELECT 'wait_readings' AS table_name, sum(n)::BIGINT AS rows, count(*) AS distinct_keys,
  count(*) FILTER (WHERE n >= 2) AS repeated_keys, (sum(n) - (SELECT d FROM r_distinct))::BIGINT AS exact_copies,
  count(*) FILTER (WHERE variants > 1) AS conflicting_keys
FROM r_keys
UNION ALL
SELECT 'weather_readings', sum(n)::BIGINT, count(*), count(*) FILTER (WHERE n >= 2),
  (sum(n) - (SELECT d FROM w_distinct))::BIGINT, count(*) FILTER (WHERE variants > 1)
FROM w_keys"""

ENTITY_DICTIONARY_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT ENTITY_DESCRIPTION_SHORT, CAST(row_number() OVER (ORDER BY ENTITY_DESCRIPTION_SHORT) - 1 AS INTEGER) AS entity_code
FROM (SELECT DISTINCT ENTITY_DESCRIPTION_SHORT FROM clean)"""

LABEL_ENCODE_ENTITY_SQL = f"""WITH {CLEAN_READINGS_CTE},
dict AS (
  SELECT ENTITY_DESCRIPTION_SHORT, CAST(row_number() OVER (ORDER BY ENTITY_DESCRIPTION_SHORT) - 1 AS INTEGER) AS entity_code
  FROM (SELECT DISTINCT ENTITY_DESCRIPTION_SHORT FROM clean))
SELECT c.PARK_ID, c.ENTITY_DESCRIPTION_SHORT, c.DATETIME, d.entity_code
FROM clean c JOIN dict d ON c.ENTITY_DESCRIPTION_SHORT = d.ENTITY_DESCRIPTION_SHORT"""

PARSE_TIMESTAMP_SQL = r"""
WITH t AS (
  SELECT SOURCE_FILE, LINE_NO, DATETIME AS DATETIME_TEXT, regexp_replace(DATETIME, '^\s+|\s+$', '', 'g') AS s
  FROM wait_scoring_raw),
p AS (
  SELECT *, CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
                  AND CAST(substr(s, 12, 2) AS INTEGER) <= 23 AND CAST(substr(s, 15, 2) AS INTEGER) <= 59
                  AND CAST(substr(s, 18, 2) AS INTEGER) <= 59
             THEN try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM t)
SELECT SOURCE_FILE, LINE_NO, DATETIME_TEXT, CAST(ts AS TIMESTAMP) AS DATETIME, ts IS NOT NULL AS valid FROM p"""

NAIVE_BASELINE_RMSE_SQL = f"""WITH {CLEAN_READINGS_CTE},
lab AS (SELECT *, CAST(DATETIME AS DATE) AS d FROM clean WHERE WAIT_TIME_IN_2H IS NOT NULL),
dates AS (SELECT d, row_number() OVER (ORDER BY d DESC) AS r, count(*) OVER () AS n FROM (SELECT DISTINCT d FROM lab)),
hold_dates AS (SELECT d FROM dates WHERE r <= ceil(n / 5.0)),
train AS (SELECT * FROM lab WHERE d NOT IN (SELECT d FROM hold_dates)),
hold AS (SELECT * FROM lab WHERE d IN (SELECT d FROM hold_dates)),
m AS (SELECT avg(WAIT_TIME_IN_2H) AS mu FROM train)
SELECT 'training_mean' AS predictor, count(*) AS n, sqrt(avg((m.mu - WAIT_TIME_IN_2H) ^ 2)) AS rmse FROM hold, m
UNION ALL
SELECT 'current_wait', count(*), sqrt(avg((CURRENT_WAIT_TIME - WAIT_TIME_IN_2H) ^ 2)) FROM hold WHERE CURRENT_WAIT_TIME IS NOT NULL"""

# Labelled readings with every feature before any fill; names coded from all readings.
_UNFILLED = f"""{_JOINED},
dict AS (
  SELECT ENTITY_DESCRIPTION_SHORT AS dict_name, CAST(row_number() OVER (ORDER BY ENTITY_DESCRIPTION_SHORT) - 1 AS INTEGER) AS entity_code
  FROM (SELECT DISTINCT ENTITY_DESCRIPTION_SHORT FROM clean)),
base AS (SELECT * FROM joined), {PEERS_CTE},
unfilled AS (
  SELECT p.PARK_ID, p.ENTITY_DESCRIPTION_SHORT, p.DATETIME, d.entity_code,
    ADJUST_CAPACITY, DOWNTIME, CURRENT_WAIT_TIME, TIME_TO_PARADE_1, TIME_TO_NIGHT_SHOW,
    temp, feels_like, dew_point, pressure, humidity, wind_speed, clouds_all, rain_1h, snow_1h,
    {CALENDAR_SELECT},
    park_cwt_mean_t, park_cwt_median_t, park_cwt_std_t, cwt_rank_within_time, cwt_dev_from_mean,
    cwt_zscore_in_time, park_capacity_sum_t, ride_share_of_capacity_t, cap_times_cwt, downtime_flag, WAIT_TIME_IN_2H
  FROM peers p JOIN dict d ON p.ENTITY_DESCRIPTION_SHORT = d.dict_name
  WHERE WAIT_TIME_IN_2H IS NOT NULL)"""

_MEDIAN_COLUMNS = [
    "ADJUST_CAPACITY", "DOWNTIME", "CURRENT_WAIT_TIME", "TIME_TO_PARADE_1", "TIME_TO_NIGHT_SHOW",
    "temp", "feels_like", "dew_point", "pressure", "humidity", "wind_speed", "clouds_all", "rain_1h", "snow_1h",
    "hour", "dow", "month", "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos",
    "is_weekend", "is_lunch", "is_dinner", "is_opening_peak", "is_closing_peak",
    "park_cwt_mean_t", "park_cwt_median_t", "park_cwt_std_t", "cwt_rank_within_time", "cwt_dev_from_mean",
    "cwt_zscore_in_time", "park_capacity_sum_t", "ride_share_of_capacity_t", "cap_times_cwt", "downtime_flag",
    "WAIT_TIME_IN_2H",
]
_INT_COLUMNS = {"hour", "dow", "month", "is_weekend", "is_lunch", "is_dinner", "is_opening_peak", "is_closing_peak", "downtime_flag"}

COLUMN_MEDIANS_SQL = f"WITH {_UNFILLED}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, median(CAST({c} AS DOUBLE)) AS median FROM unfilled" for c in _MEDIAN_COLUMNS
)


def _filled_select(source: str, label_fill: bool) -> str:
    parts = ["PARK_ID", "ENTITY_DESCRIPTION_SHORT", "DATETIME", "entity_code"]
    for c in _MEDIAN_COLUMNS:
        if c == "WAIT_TIME_IN_2H" and not label_fill:
            parts.append(c)
            continue
        if c in ("rain_1h", "snow_1h"):
            parts.append(f"coalesce({c}, 0.0) AS {c}")
        elif c in _INT_COLUMNS:
            parts.append(f"CAST(coalesce({c}, (SELECT median({c}) FROM {source})) AS INTEGER) AS {c}")
        else:
            parts.append(f"coalesce({c}, (SELECT median({c}) FROM {source})) AS {c}")
    return ",\n  ".join(parts)


IMPUTE_ALL_NUMERIC_SQL = f"WITH {_UNFILLED}\nSELECT {_filled_select('unfilled', False)} FROM unfilled"
BUILD_TRAINING_FEATURES_SQL = IMPUTE_ALL_NUMERIC_SQL

IMPUTE_SHOW_TIMES_SQL = f"""WITH {_UNFILLED}
SELECT PARK_ID, ENTITY_DESCRIPTION_SHORT, DATETIME,
  coalesce(TIME_TO_PARADE_1, (SELECT median(TIME_TO_PARADE_1) FROM unfilled)) AS TIME_TO_PARADE_1,
  coalesce(TIME_TO_NIGHT_SHOW, (SELECT median(TIME_TO_NIGHT_SHOW) FROM unfilled)) AS TIME_TO_NIGHT_SHOW
FROM unfilled"""

IMPUTE_PRECIPITATION_SQL = f"""WITH {_UNFILLED}
SELECT PARK_ID, ENTITY_DESCRIPTION_SHORT, DATETIME, coalesce(rain_1h, 0.0) AS rain_1h, coalesce(snow_1h, 0.0) AS snow_1h
FROM unfilled"""

_REFERENCE_ROWS = _UNFILLED.replace("  WHERE WAIT_TIME_IN_2H IS NOT NULL)", "  )")
BUILD_FEATURES_REFERENCE_MODE_SQL = f"WITH {_REFERENCE_ROWS}\nSELECT {_filled_select('unfilled', True)} FROM unfilled"


_SCORING_MEASURES = ["ADJUST_CAPACITY", "DOWNTIME", "CURRENT_WAIT_TIME", "TIME_TO_PARADE_1", "TIME_TO_PARADE_2", "TIME_TO_NIGHT_SHOW"]


def _clean_cell_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN {t} IS NULL OR lower({t}) IN ('', 'na', 'nan', 'null') THEN NULL ELSE {t} END"


_VALID_NUMBERS = " AND ".join(
    f"(m_{c} IS NULL OR regexp_matches(m_{c}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'))" for c in _SCORING_MEASURES
)

INGEST_SCORING_TEXT_SQL = f"""
WITH cells AS (
  SELECT SOURCE_FILE, LINE_NO, regexp_replace(DATETIME, '^\\s+|\\s+$', '', 'g') AS ts_text,
    {_clean_cell_sql("PARK_ID")} AS park_text,
    {_clean_cell_sql("ENTITY_DESCRIPTION_SHORT")} AS name,
    {", ".join(f"{_clean_cell_sql(c)} AS m_{c}" for c in _SCORING_MEASURES)}
  FROM wait_scoring_raw),
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(ts_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
              AND CAST(substr(ts_text, 12, 2) AS INTEGER) <= 23 AND CAST(substr(ts_text, 15, 2) AS INTEGER) <= 59
              AND CAST(substr(ts_text, 18, 2) AS INTEGER) <= 59
         THEN CAST(try_strptime(replace(ts_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS ts
  FROM cells),
valid AS (
  SELECT * FROM typed
  WHERE ts IS NOT NULL
    AND park_text IS NOT NULL AND regexp_matches(park_text, '^[+-]?[0-9]+$') AND TRY_CAST(park_text AS BIGINT) IS NOT NULL
    AND name IS NOT NULL
    AND {_VALID_NUMBERS})
SELECT SOURCE_FILE, LINE_NO, CAST(park_text AS BIGINT) AS PARK_ID, name AS ENTITY_DESCRIPTION_SHORT, ts AS DATETIME,
  {", ".join(f"CAST(m_{c} AS DOUBLE) AS {c}" for c in _SCORING_MEASURES)}
FROM valid
QUALIFY row_number() OVER (PARTITION BY CAST(park_text AS BIGINT), name, ts ORDER BY SOURCE_FILE, LINE_NO) = 1"""


_SCORING_PEERS = PEERS_CTE.replace("peers AS (", "speers AS (").replace("FROM base", "FROM sbase")


def _fill_features(source: str) -> str:
    parts = []
    for c in _MEDIAN_COLUMNS:
        if c == "WAIT_TIME_IN_2H":
            continue
        if c in ("rain_1h", "snow_1h"):
            parts.append(f"coalesce({c}, 0.0) AS {c}")
        elif c in _INT_COLUMNS:
            parts.append(f"CAST(coalesce({c}, (SELECT median({c}) FROM {source})) AS INTEGER) AS {c}")
        else:
            parts.append(f"coalesce({c}, (SELECT median({c}) FROM {source})) AS {c}")
    return ",\n  ".join(parts)


# Scoring features: cross-sections from all valid scoring lines, codes and medians from training.
BUILD_SCORING_FEATURES_SQL = f"""WITH {_UNFILLED},
sc AS ({INGEST_SCORING_TEXT_SQL}),
sjoined AS (
  SELECT s.SOURCE_FILE, s.LINE_NO, s.PARK_ID, s.ENTITY_DESCRIPTION_SHORT, s.DATETIME, s.ADJUST_CAPACITY, s.DOWNTIME,
    s.CURRENT_WAIT_TIME, s.TIME_TO_PARADE_1, s.TIME_TO_NIGHT_SHOW,
    w.temp, w.feels_like, w.dew_point, w.pressure, w.humidity, w.wind_speed, w.clouds_all, w.rain_1h, w.snow_1h
  FROM sc s LEFT JOIN weather w ON s.PARK_ID = w.PARK_ID AND s.DATETIME = w.DATETIME),
sbase AS (SELECT * FROM sjoined), {_SCORING_PEERS},
sfeat AS (
  SELECT p.SOURCE_FILE, p.LINE_NO, p.PARK_ID, p.ENTITY_DESCRIPTION_SHORT, p.DATETIME, d.entity_code,
    ADJUST_CAPACITY, DOWNTIME, CURRENT_WAIT_TIME, TIME_TO_PARADE_1, TIME_TO_NIGHT_SHOW,
    temp, feels_like, dew_point, pressure, humidity, wind_speed, clouds_all, rain_1h, snow_1h,
    {CALENDAR_SELECT},
    park_cwt_mean_t, park_cwt_median_t, park_cwt_std_t, cwt_rank_within_time, cwt_dev_from_mean,
    cwt_zscore_in_time, park_capacity_sum_t, ride_share_of_capacity_t, cap_times_cwt, downtime_flag
  FROM speers p JOIN dict d ON p.ENTITY_DESCRIPTION_SHORT = d.dict_name)
SELECT SOURCE_FILE, LINE_NO, PARK_ID, ENTITY_DESCRIPTION_SHORT, DATETIME, entity_code,
  {_fill_features("unfilled")}
FROM sfeat"""

_LAGS = ", ".join(f"l{m}.CURRENT_WAIT_TIME AS wait_lag_{m}" for m in (15, 30, 60))
_LAG_JOINS = "\n".join(
    f"LEFT JOIN clean l{m} ON l{m}.PARK_ID = r.PARK_ID AND l{m}.ENTITY_DESCRIPTION_SHORT = r.ENTITY_DESCRIPTION_SHORT "
    f"AND l{m}.DATETIME = r.DATETIME - INTERVAL {m} MINUTE"
    for m in (15, 30, 60)
)
LAGGED_WAIT_FEATURES_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT r.PARK_ID, r.ENTITY_DESCRIPTION_SHORT, r.DATETIME, {_LAGS} FROM clean r
{_LAG_JOINS}"""

USUAL_WAIT_FEATURES_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT r.PARK_ID, r.ENTITY_DESCRIPTION_SHORT, r.DATETIME, avg(e.CURRENT_WAIT_TIME) AS usual_wait_in_2h, count(e.CURRENT_WAIT_TIME) AS n_waits
FROM clean r LEFT JOIN clean e
  ON e.PARK_ID = r.PARK_ID AND e.ENTITY_DESCRIPTION_SHORT = r.ENTITY_DESCRIPTION_SHORT
  AND e.DATETIME::DATE < r.DATETIME::DATE
  AND hour(e.DATETIME) = hour(r.DATETIME + INTERVAL 2 HOUR)
  AND (isodow(e.DATETIME) >= 6) = (isodow(r.DATETIME + INTERVAL 2 HOUR) >= 6)
GROUP BY ALL"""

REPAIR_TRAINING_LABELS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT r.PARK_ID, r.ENTITY_DESCRIPTION_SHORT, r.DATETIME, r.WAIT_TIME_IN_2H AS supplied_label, p.CURRENT_WAIT_TIME AS posted_wait,
  coalesce(p.CURRENT_WAIT_TIME, r.WAIT_TIME_IN_2H) AS WAIT_TIME_IN_2H,
  CASE WHEN p.CURRENT_WAIT_TIME IS NULL OR p.CURRENT_WAIT_TIME = r.WAIT_TIME_IN_2H THEN 'kept'
    WHEN r.WAIT_TIME_IN_2H IS NULL THEN 'added' ELSE 'corrected' END AS status
FROM clean r LEFT JOIN clean p
  ON p.PARK_ID = r.PARK_ID AND p.ENTITY_DESCRIPTION_SHORT = r.ENTITY_DESCRIPTION_SHORT AND p.DATETIME = r.DATETIME + INTERVAL 2 HOUR"""
