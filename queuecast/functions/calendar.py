"""Calendar features of a wall-clock timestamp.

All of them depend only on the timestamp, use no time zone, and are plain
JVM expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast import config as C


def hour_of_day(t: Column) -> Column:
    """Hour 0-23; minutes and seconds are ignored."""
    return F.hour(t)


def day_of_week(t: Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(t)


def month_of_year(t: Column) -> Column:
    """Month 1-12."""
    return F.month(t)


def cyclic_pair(v: Column, period: int) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*v/period, so that the two ends of a cycle meet."""
    angle = F.lit(2.0 * math.pi / period) * v.cast("double")
    return F.sin(angle), F.cos(angle)


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 otherwise (also when it is null)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def hour_between(hour: Column, first: int, last: int) -> Column:
    """Flag for whole hours ``first`` to ``last``, both ends included."""
    return flag(hour.between(first, last))



def cyclical_columns(time_col: str = C.TIME) -> dict[str, Column]:
    """Sine/cosine encodings of hour (period 24), weekday (7) and month (12)."""
    t = F.col(time_col)
    out: dict[str, Column] = {}
    for name, part, period in (("hour", hour_of_day(t), 24), ("dow", day_of_week(t), 7), ("month", month_of_year(t), 12)):
        s, c = cyclic_pair(part, period)
        out[f"{name}_sin"] = s
        out[f"{name}_cos"] = c
    return out


def weekend_column(time_col: str = C.TIME) -> Column:
    """1 on Saturday and Sunday."""
    return flag(day_of_week(F.col(time_col)) >= 5)


def daypart_columns(time_col: str = C.TIME) -> dict[str, Column]:
    """Lunch, dinner, opening-peak and closing-peak flags on whole hours."""
    h = hour_of_day(F.col(time_col))
    return {name: hour_between(h, lo, hi) for name, lo, hi in C.DAYPARTS}


def calendar_columns(time_col: str = C.TIME) -> dict[str, Column]:
    """Every calendar feature, in feature order."""
    t = F.col(time_col)
    cols: dict[str, Column] = {"hour": hour_of_day(t), "dow": day_of_week(t), "month": month_of_year(t)}
    cols.update(cyclical_columns(time_col))
    cols["is_weekend"] = weekend_column(time_col)
    cols.update(daypart_columns(time_col))
    return cols


def add_calendar_features(df: DataFrame, time_col: str = C.TIME) -> DataFrame:
    """Add the 15 calendar features in one projection."""
    return df.withColumns(calendar_columns(time_col))
