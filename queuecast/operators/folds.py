"""Cross-validation folds and time-based hold-outs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast import config as C


def fold_of(key: list[str], k: int = 5, seed: int = 42) -> Column:
    """Fold 0..k-1 from a seeded 64-bit hash of the row's key.

    Depends only on the key and the seed, never on row order or partitioning,
    so reruns reproduce the folds, and rows of one cross-section scatter over
    folds like a shuffle.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(k)).cast("int")


def assign_folds(df: DataFrame, k: int = 5, seed: int = 42, cols: C.PanelColumns = C.DEFAULT_COLUMNS,
                 fold_col: str = "fold") -> DataFrame:
    return df.withColumn(fold_col, fold_of(cols.key, k, seed))


def holdout_dates(df: DataFrame, fraction_denominator: int = 5, time_col: str = C.TIME) -> DataFrame:
    """The latest ceil(D / denominator) of the D distinct dates in ``df``, as a one-column table.

    The distinct dates are few (one per day) whatever the row count, so
    ranking them in one window is cheap.
    """
    dates = df.select(F.to_date(F.col(time_col)).alias("_date")).distinct()
    w = Window.orderBy(F.col("_date").desc())
    total = Window.partitionBy()
    ranked = dates.withColumn("_r", F.row_number().over(w)).withColumn("_d", F.count(F.lit(1)).over(total))
    return ranked.filter(F.col("_r") <= F.ceil(F.col("_d") / F.lit(fraction_denominator))).select("_date")


def split_by_date(df: DataFrame, fraction_denominator: int = 5, time_col: str = C.TIME) -> tuple[DataFrame, DataFrame]:
    """(training rows, hold-out rows): the hold-out is the latest fifth of the dates."""
    marks = F.broadcast(holdout_dates(df, fraction_denominator, time_col).withColumn("_hold", F.lit(True)))
    tagged = df.withColumn("_date", F.to_date(F.col(time_col))).join(marks, "_date", "left")
    train = tagged.filter(F.col("_hold").isNull()).drop("_date", "_hold")
    hold = tagged.filter(F.col("_hold").isNotNull()).drop("_date", "_hold")
    return train, hold
