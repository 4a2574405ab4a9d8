"""Scoring files scored as they land, with a saved tree forecast.

Lines are validated as in batch ingest; bad lines go to a quarantine log.
Valid lines join a change log of every line received so far.  A batch then
re-scores each cross-section it touched, formed from all lines received so
far (one line per reading key, the smallest file and line number winning, as
in batch ingest), so the final table equals a batch run over every file.
Re-sent files add no rows: predictions are a keyed change log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuecast import config as C
from queuecast.plans.forecast import TreeForecast, submission_rows
from queuecast.sources.scoring import LINE_NO, SOURCE_FILE, ingest_scoring_text
from queuecast.streaming import changelog as CL

KEY = [C.SITE, C.ENTITY, C.TIME]


def score_cross_sections(spark: SparkSession, lines_log: str, upto: int, touched: DataFrame, dates: list,
                         forecast: TreeForecast, weather: DataFrame, latest: bool = False) -> DataFrame:
    """Predictions for every reading of the touched cross-sections, from the lines received up to ``upto``.

    A re-sent reading key counts by its first file and line, or by the
    ``latest`` batch that holds it.
    """
    log = CL.read_batches(spark, lines_log, upto=upto, dates=dates)
    received = log.join(touched, [C.SITE, C.TIME], "left_semi")
    if latest:
        return forecast.score(CL.latest_per_key(received, KEY), weather)[0]
    lines = received.drop(CL.BATCH, CL.DATE)
    measures = [c for c in lines.columns if c not in (SOURCE_FILE, LINE_NO, *KEY)]
    first = lines.groupBy(*KEY).agg(F.min(F.struct(SOURCE_FILE, LINE_NO, *measures)).alias("_f"))
    current = first.select(F.col(f"_f.{SOURCE_FILE}").alias(SOURCE_FILE), F.col(f"_f.{LINE_NO}").alias(LINE_NO), *KEY,
                           *[F.col(f"_f.{m}").alias(m) for m in measures])
    pred, _ = forecast.score(current, weather)
    return pred


@dataclass
class ScoringStream:
    """Scoring lines landing as files under ``landing`` (one landed file per source file)."""

    spark: SparkSession
    landing: str
    output: str
    checkpoint: str
    schema: StructType
    forecast: TreeForecast
    weather: DataFrame
    files_per_batch: int = 1

    @property
    def lines_log(self) -> str:
        return f"{self.output}/lines"

    @property
    def predictions_log(self) -> str:
        return f"{self.output}/predictions"

    @property
    def quarantine_log(self) -> str:
        return f"{self.output}/quarantine"

    def _sink(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = ingest_scoring_text(batch)
        parsed.quarantine.write.mode("overwrite").parquet(f"{self.quarantine_log}/{CL.BATCH}={batch_id}")
        valid = parsed.valid.cache()
        CL.write_batch(valid, self.lines_log, batch_id)
        dates = CL.touched_dates(valid)
        if dates:
            touched = valid.select(C.SITE, C.TIME).distinct()
            pred = score_cross_sections(spark, self.lines_log, batch_id, touched, dates, self.forecast, self.weather)
            CL.write_batch(pred, self.predictions_log, batch_id)
        valid.unpersist()
        parsed.release()

    def start(self, trigger: dict | None = None):
        stream = (self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", self.files_per_batch)
                  .parquet(self.landing))
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self._sink)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def run_available(self) -> None:
        q = self.start({"availableNow": True})
        q.awaitTermination()
        if q.exception():
            raise q.exception()

    def predictions(self) -> DataFrame:
        """Current forecast per reading key, as submission rows."""
        return submission_rows(CL.latest_per_key(CL.read_batches(self.spark, self.predictions_log), KEY))
