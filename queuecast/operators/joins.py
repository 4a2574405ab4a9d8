"""Attaching covariates to readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from queuecast import config as C


def join_weather(readings: DataFrame, weather: DataFrame, cols: C.PanelColumns = C.DEFAULT_COLUMNS) -> DataFrame:
    """Left-join each reading to its site's weather at exactly the same timestamp.

    Weather grows with the panel (one row per site per slot), so the join is
    left to the planner: a shuffle join on (site, time), whose partitioning the
    cross-section windows that follow reuse without another exchange.  There is
    no nearest-time matching; an off-grid stamp finds nothing.  The weather
    table must hold one row per key (``ingest_weather`` guarantees it).
    """
    reading_cols = [c for c in readings.columns if c != cols.ingested_at]
    weather_cols = [c for c in weather.columns if c not in cols.cross_section]
    joined = readings.select(*reading_cols).join(weather, cols.cross_section, "left")
    front = cols.key
    return joined.select(*front, *[c for c in reading_cols if c not in front], *weather_cols)
