"""The landed tables of a panel folder and their cleaned forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuecast.sources.readings import ingest_wait_readings
from queuecast.sources.scoring import ScoringIngest, ingest_scoring_text
from queuecast.sources.weather import WeatherIngest, ingest_weather

READINGS = "wait_readings"
WEATHER = "weather_readings"
SCORING = "wait_scoring_raw"


def landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table ``name`` stored as Parquet under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_wait_readings(landed(spark, folder, READINGS))


def clean_weather(spark: SparkSession, folder: str) -> WeatherIngest:
    return ingest_weather(landed(spark, folder, WEATHER))


def clean_scoring(spark: SparkSession, folder: str) -> ScoringIngest:
    return ingest_scoring_text(landed(spark, folder, SCORING))
