"""Landed wait readings: one current row per reading key.

Readings arrive more than once: whole rows are re-sent, and a correction
re-sends a key with a later ``INGESTED_AT``.  The current value of a key is
its latest arrival.  The reduction is one aggregate on the key holding, per
column, the value at the latest arrival (``max_by``): fixed-width buffers, so
it runs as a hash aggregate and no key ever holds more than one row.

By default the rows are first hash-partitioned by cross-section (site,
time).  That satisfies the grouping on the full key, and the weather join
and the peer windows downstream are keyed on the cross-section too, so the
readings cross the network once on the whole feature path.  Large tables get
partitions by their number of rows, since repetitive readings compress so well
that partitions merged by their bytes would hold too many for one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast import config as C
from queuecast.sources.common import normalise_missing


ROWS_PER_TASK = 1_000_000


def clustered(raw: DataFrame, cols: C.PanelColumns, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows partitioned by cross-section, about ``rows_per_task`` or fewer in each partition."""
    spark, key = raw.sparkSession, [F.col(c) for c in cols.cross_section]
    wanted = -(-raw.count() // rows_per_task)
    if wanted <= spark.sparkContext.defaultParallelism:
        return raw.repartition(*key)
    return raw.repartition(max(wanted, int(spark.conf.get("spark.sql.shuffle.partitions"))), *key)


def ingest_wait_readings(raw: DataFrame, cols: C.PanelColumns = C.DEFAULT_COLUMNS,
                         cluster_by_cross_section: bool = True) -> DataFrame:
    """One row per (site, entity, time), taken from the latest-arriving row; NaN becomes null.

    Rows tied on arrival time are exact copies, so taking each column at the
    latest arrival yields one consistent row and the result never depends on
    row order or partitioning.
    """
    key = cols.key
    rest = [c for c in raw.columns if c not in key and c != cols.ingested_at]
    src = clustered(raw, cols) if cluster_by_cross_section else raw
    arrived = F.col(cols.ingested_at)
    latest = src.groupBy(*key).agg(*[F.max_by(F.col(c), arrived).alias(c) for c in rest], F.max(arrived).alias(cols.ingested_at))
    return normalise_missing(latest)


@dataclass
class IngestReport:
    input_rows: int
    output_rows: int
    superseded_rows: int


def write_clean_readings(raw: DataFrame, path: str, cols: C.PanelColumns = C.DEFAULT_COLUMNS) -> IngestReport:
    """Write the clean readings table to ``path`` (overwriting) and count what was dropped.

    The counts come from one aggregate over the raw rows and one over the
    written table, never from collecting rows.
    """
    clean = ingest_wait_readings(raw, cols)
    clean.write.mode("overwrite").parquet(path)
    n_in = raw.count()
    n_out = raw.sparkSession.read.parquet(path).count()
    return IngestReport(n_in, n_out, n_in - n_out)
