"""Daily scoring files merged into a keyed prediction table.

Files are processed one at a time in code-point order of their names, as
they would arrive day by day.  Each file's valid lines with known names are
scored with a saved tree forecast (cross-sections formed from every line
received so far, the latest file's line counting for a key that was sent again) and merged by reading key: a key already present is
replaced, a new key inserted, other keys kept.  The table is a change log of
per-file folders (``batch=<position>``), so rerunning a file rewrites exactly
its own rows and the resolved table never holds a key twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast import config as C
from queuecast.plans.forecast import TreeForecast
from queuecast.sources.scoring import SOURCE_FILE, ingest_scoring_text
from queuecast.streaming import changelog as CL
from queuecast.streaming.scoring import score_cross_sections

KEY = [C.SITE, C.ENTITY, C.TIME]


def merge_file(spark: SparkSession, raw_file: DataFrame, position: int, root: str, forecast: TreeForecast,
               weather: DataFrame) -> None:
    """Score one file's lines and merge them into the prediction table under ``root``."""
    parsed = ingest_scoring_text(raw_file)
    parsed.quarantine.write.mode("overwrite").parquet(f"{root}/quarantine/{CL.BATCH}={position}")
    valid = parsed.valid.cache()
    CL.write_batch(valid, f"{root}/lines", position)
    dates = CL.touched_dates(valid)
    if dates:
        touched = valid.select(C.SITE, C.TIME).distinct()
        pred = score_cross_sections(spark, f"{root}/lines", position, touched, dates, forecast, weather, latest=True)
        own = pred.join(valid.select(*KEY), KEY, "left_semi")
        file_name = raw_file.select(SOURCE_FILE).first()[0]
        CL.write_batch(own.select(*KEY, "y_pred", F.lit(file_name).alias(SOURCE_FILE)), f"{root}/predictions", position)
    valid.unpersist()
    parsed.release()


def merge_files_in_order(spark: SparkSession, raw: DataFrame, root: str, forecast: TreeForecast, weather: DataFrame) -> DataFrame:
    """Process every file of ``raw`` in code-point order of its name; return the resolved table."""
    names = sorted(r[0] for r in raw.select(SOURCE_FILE).distinct().collect())
    place = F.dense_rank().over(Window.orderBy(SOURCE_FILE)) - 1
    places = raw.select(SOURCE_FILE).distinct().withColumn("position", place)
    # Written by file, so that each step reads only its own lines.
    raw.join(places, SOURCE_FILE).write.mode("overwrite").partitionBy("position").parquet(f"{root}/raw")
    weather.write.mode("overwrite").parquet(f"{root}/weather")
    by_file, weather = spark.read.parquet(f"{root}/raw"), spark.read.parquet(f"{root}/weather")
    for position in range(len(names)):
        merge_file(spark, by_file.where(F.col("position") == position).drop("position"), position, root, forecast, weather)
    return prediction_table(spark, root)


def prediction_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per scored reading key: its latest forecast and the file that wrote it."""
    log = CL.read_batches(spark, f"{root}/predictions")
    return CL.latest_per_key(log, KEY).select(*KEY, "y_pred", SOURCE_FILE)
