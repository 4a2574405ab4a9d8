"""Landed tables and written intermediate tables shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.session import job_folder

DOC_ID = "doc_id"
TEXT = "text"


def landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    The result no longer depends on the executors that computed it, and later
    reads do not repeat the work.
    """
    path = job_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str) -> Column:
    """UTF-8 bytes of a text column; null is the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def id_remainder(column: str, modulus: int) -> Column:
    """Stable remainder of an id, for held-out splits: crc32 of its decimal text; null ids get 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(0)) % modulus


def hashed_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """At most ``size`` rows, picked by a hash of their keys.

    Rows are first thinned to a little more than ``size`` by that hash, so the
    final ordering sees few rows from each task however large the table is.
    """
    spread = F.pmod(F.xxhash64(*keys), F.lit(1 << 30))
    share = 1.2 * size / max(df.count(), 1)
    return df.where(spread < int((1 << 30) * min(share, 1.0))).orderBy(spread, *keys).limit(size)
