"""Ordinal entity codes: a dictionary fitted on training names, applied by join.

The dictionary numbers distinct names 0, 1, 2, ... in code-point order.  It
is built without funnelling names through one task: a range-partitioned sort,
then each partition's offset from the counts of the partitions before it.
Applying it is a join on the name.  A dictionary of ordinary size is sent to
the rows, which then stay where they are: moving wide rows to their names costs
more than all else here, and the few names of a panel would share few tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast import config as C
from queuecast.session import checkpoint_root

# Up to so many names, some tens of megabytes, the dictionary is sent to the rows.
SENT_NAMES = 200_000
_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def ordinal_dictionary(df: DataFrame, column: str, code_column: str) -> DataFrame:
    """Distinct values of ``column`` numbered from 0 in ascending code-point order."""
    checkpoint_root(df.sparkSession)
    ordered = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
    # Pin the ids: they depend on partition layout, so a recomputation must not reassign them.
    tagged = ordered.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_id"), _ROW_BITS))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition, whatever the number of names.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    row_in_part = F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return tagged.join(F.broadcast(offsets), "_part").select(column, (F.col("_offset") + row_in_part).cast("int").alias(code_column))


@dataclass
class EntityDictionary:
    """Fitted name → code table and its row count."""

    table: DataFrame
    size: int
    entity: str = C.ENTITY
    code: str = C.ENTITY_CODE

    @classmethod
    def fit(cls, readings: DataFrame, entity: str = C.ENTITY, code: str = C.ENTITY_CODE) -> "EntityDictionary":
        table = ordinal_dictionary(readings, entity, code)
        return cls(table, table.count(), entity, code)

    def _lookup(self) -> DataFrame:
        """The table as one side of a join; Spark itself cannot tell that a checkpointed table is small."""
        return F.broadcast(self.table) if self.size <= SENT_NAMES else self.table

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the code of each row's name; rows with unknown names are dropped (see ``unknown``)."""
        return df.join(self._lookup(), self.entity, "inner")

    def unknown(self, df: DataFrame) -> DataFrame:
        """Rows whose name is not in the dictionary."""
        return df.join(self._lookup(), self.entity, "left_anti")

    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, entity: str = C.ENTITY, code: str = C.ENTITY_CODE) -> "EntityDictionary":
        table = spark.read.parquet(path)
        return cls(table, table.count(), entity, code)
