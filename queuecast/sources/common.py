"""Helpers shared by the readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(c: Column) -> Column:
    """NaN read as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def normalise_missing(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column."""
    cols = float_columns(df)
    if not cols:
        return df
    return df.withColumns({c: nan_to_null(F.col(c)) for c in cols})


def read_table(spark, path: str) -> DataFrame:
    """Read a Parquet table (a file or a folder of files)."""
    return spark.read.parquet(path)
