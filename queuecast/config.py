"""Column names and constants shared by every job.

The defaults describe the theme-park wait-time panel: one reading per
(park, attraction, quarter hour), with a label holding the posted wait two
hours later.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Timestamp, site and entity columns that identify a reading.
TIME = "DATETIME"
SITE = "PARK_ID"
ENTITY = "ENTITY_DESCRIPTION_SHORT"
INGESTED_AT = "INGESTED_AT"

# Measures of a reading.
CAPACITY = "ADJUST_CAPACITY"
DOWNTIME = "DOWNTIME"
WAIT = "CURRENT_WAIT_TIME"
PARADE_1 = "TIME_TO_PARADE_1"
PARADE_2 = "TIME_TO_PARADE_2"
NIGHT_SHOW = "TIME_TO_NIGHT_SHOW"
LABEL = "WAIT_TIME_IN_2H"

READING_MEASURES = [CAPACITY, DOWNTIME, WAIT, PARADE_1, PARADE_2, NIGHT_SHOW]

# Weather columns, in table order.  rain_1h and snow_1h are null when no
# precipitation fell, so their gaps mean 0 rather than "unknown".
WEATHER_MEASURES = [
    "temp", "feels_like", "dew_point", "pressure", "humidity",
    "wind_speed", "clouds_all", "rain_1h", "snow_1h",
]
ZERO_FILL = ["rain_1h", "snow_1h"]

# Columns dropped before features are built because they are mostly empty.
SPARSE_COLUMNS = [PARADE_2]

# Show-time columns that get their training median.
SHOW_TIMES = [PARADE_1, NIGHT_SHOW]

ENTITY_CODE = "entity_code"

CALENDAR_PARTS = ["hour", "dow", "month"]
CYCLICAL = ["hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos"]
DAYPART_FLAGS = ["is_lunch", "is_dinner", "is_opening_peak", "is_closing_peak"]
CALENDAR_FEATURES = CALENDAR_PARTS + CYCLICAL + ["is_weekend"] + DAYPART_FLAGS

PEER_FEATURES = [
    "park_cwt_mean_t", "park_cwt_median_t", "park_cwt_std_t",
    "cwt_rank_within_time", "cwt_dev_from_mean", "cwt_zscore_in_time",
    "park_capacity_sum_t", "ride_share_of_capacity_t",
    "cap_times_cwt", "downtime_flag",
]

# The 39 model features, in model-input order.
FEATURES = (
    [ENTITY_CODE, CAPACITY, DOWNTIME, WAIT, PARADE_1, NIGHT_SHOW]
    + WEATHER_MEASURES
    + CALENDAR_FEATURES
    + PEER_FEATURES
)

INTEGER_FEATURES = [ENTITY_CODE] + CALENDAR_PARTS + ["is_weekend"] + DAYPART_FLAGS + ["downtime_flag"]

# Small constant added to divisors of the z-score and capacity share.
EPSILON = 1e-6

# Daypart hour ranges, both ends inclusive: (flag, first hour, last hour).
DAYPARTS = [
    ("is_lunch", 12, 14),
    ("is_dinner", 18, 20),
    ("is_opening_peak", 9, 11),
    ("is_closing_peak", 17, 19),
]

# Tag written in the KEY column of every submission row.
SUBMISSION_TAG = "Validation"


@dataclass(frozen=True)
class PanelColumns:
    """Names of the key, measure and label columns of a panel."""

    time: str = TIME
    site: str = SITE
    entity: str = ENTITY
    ingested_at: str = INGESTED_AT
    wait: str = WAIT
    capacity: str = CAPACITY
    downtime: str = DOWNTIME
    label: str = LABEL
    weather: list[str] = field(default_factory=lambda: list(WEATHER_MEASURES))

    @property
    def key(self) -> list[str]:
        """Reading key: site, entity, time."""
        return [self.site, self.entity, self.time]

    @property
    def cross_section(self) -> list[str]:
        """All readings of one site at exactly one timestamp."""
        return [self.site, self.time]


DEFAULT_COLUMNS = PanelColumns()
