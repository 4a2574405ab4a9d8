"""Folders on shared storage that appear complete or not at all."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from queuecast.session import job_folder


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def entries(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if the folder is missing."""
    p, fs = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def _renamed(spark: SparkSession, source: str, target: str) -> bool:
    """Give ``source`` the name ``target`` in one step; False if something has that name already."""
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    (a, fs), (b, _) = _fs(spark, source), _fs(spark, target)
    fs.mkdirs(b.getParent())
    a, b = fs.makeQualified(a), fs.makeQualified(b)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(b.toUri(), spark._jsc.hadoopConfiguration())
    keep_existing = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(a, b, keep_existing)
        return True
    except Py4JJavaError as e:
        if fs.exists(b):
            return False
        raise e


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> bool:
    """Have ``write`` fill a folder aside and move it to ``path``, unless another process got there first.

    Readers of ``path`` find a complete folder or none, whenever a writer
    stops.  What a slower writer made stays aside under a name of its own.
    """
    aside = f"{path}.{uuid.uuid4().hex[:12]}"
    write(aside)
    return _renamed(spark, aside, path)


def publish_next(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Publish a folder under the next free number below ``root`` and return its path; earlier ones stay."""
    aside = f"{root}/.{uuid.uuid4().hex[:12]}"
    write(aside)
    number = max((int(n) for n in entries(spark, root) if n.isdigit()), default=0) + 1
    while not _renamed(spark, aside, f"{root}/{number:08d}"):
        number += 1
    return f"{root}/{number:08d}"


def latest(spark: SparkSession, root: str) -> str | None:
    """The folder last published below ``root``."""
    numbers = [n for n in entries(spark, root) if n.isdigit()]
    return f"{root}/{max(numbers, key=int)}" if numbers else None


class KeptRows:
    """Rows worked out once and read back from a folder of their own on shared storage.

    They take no executor memory, later reads fetch only the columns they need,
    and an executor that is lost takes nothing with it.
    """

    def __init__(self, rows: DataFrame, name: str):
        self._spark = rows.sparkSession
        self._folder = job_folder(self._spark, name)
        rows.write.parquet(self._folder)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._folder)

    def release(self) -> None:
        """Remove the folder; nothing that still reads these rows may be left."""
        p, fs = _fs(self._spark, self._folder)
        fs.delete(p, True)


def stored_by_key(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Write ``rows`` to ``path`` in sorted buckets of ``key`` and return them as a table.

    There are as many buckets as shuffle partitions, so a join on the whole
    key reads them in place and moves only its other side.  The table's name
    lasts as long as the session's catalog, its files as long as the folder.
    """
    spark = rows.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"by_key_{uuid.uuid4().hex}"
    rows.repartition(buckets, *key).write.bucketBy(buckets, *key).sortBy(*key).option("path", path).saveAsTable(name)
    return spark.table(name)
