"""Weather readings per site and time slot, validated.

A slot may be landed twice.  Exact copies count once; a slot whose rows
disagree is a conflict and is quarantined whole.  Both outcomes come from a
single hash aggregate per (site, time): the rows of a slot are copies exactly
when, in every column, the minimum equals the maximum and the values are
either all null or all present.  The buffers are fixed-width numbers, so the
aggregate combines map-side and holds a few numbers per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast import config as C
from queuecast.sources.common import normalise_missing


@dataclass
class WeatherIngest:
    clean: DataFrame
    quarantine: DataFrame


def ingest_weather(raw: DataFrame, cols: C.PanelColumns = C.DEFAULT_COLUMNS) -> WeatherIngest:
    """Split weather into passing slots (one row each) and rows of conflicting slots."""
    key = cols.cross_section
    norm = normalise_missing(raw)
    rest = [c for c in norm.columns if c not in key]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(rest):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"), F.count(c).alias(f"_n{i}")]
    per_key = norm.groupBy(*key).agg(*aggs)
    consistent = F.lit(True)
    for i in range(len(rest)):
        same = F.col(f"_lo{i}").eqNullSafe(F.col(f"_hi{i}"))
        all_or_none = (F.col(f"_n{i}") == 0) | (F.col(f"_n{i}") == F.col("_rows"))
        consistent = consistent & same & all_or_none
    passing = per_key.filter(consistent).select(*key, *[F.col(f"_lo{i}").alias(c) for i, c in enumerate(rest)])
    clean = passing.select(*[c for c in norm.columns])
    conflict_keys = per_key.filter(~consistent).select(*key)
    quarantine = norm.join(conflict_keys, key, "left_semi").withColumn("reason", F.lit("conflicting_readings"))
    return WeatherIngest(clean, quarantine)


def write_clean_weather(raw: DataFrame, path: str, quarantine_path: str, cols: C.PanelColumns = C.DEFAULT_COLUMNS) -> WeatherIngest:
    """Write passing slots and the quarantine, then return both as read back."""
    result = ingest_weather(raw, cols)
    result.clean.write.mode("overwrite").parquet(path)
    result.quarantine.write.mode("overwrite").parquet(quarantine_path)
    spark = raw.sparkSession
    return WeatherIngest(spark.read.parquet(path), spark.read.parquet(quarantine_path))
