"""Median imputation fitted on training rows and reused on any other rows.

Fitting is an aggregate (``exact_medians`` or ``approx_medians``); applying
it is one projection of ``coalesce`` expressions with the fitted values as
literals, so scoring never refits and never shuffles.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast import config as C
from queuecast.operators.medians import DEFAULT_ACCURACY, approx_medians, exact_medians


@dataclass
class MedianImputer:
    """Fitted fill values: a median per column, and columns filled with 0."""

    medians: dict[str, float | None]
    counts: dict[str, int] = field(default_factory=dict)
    zero_fill: list[str] = field(default_factory=lambda: list(C.ZERO_FILL))

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str], zero_fill: list[str] | None = None, exact: bool = True,
            accuracy: int = DEFAULT_ACCURACY) -> "MedianImputer":
        zero_fill = list(C.ZERO_FILL if zero_fill is None else zero_fill)
        table = (exact_medians if exact else approx_medians)(df, columns, accuracy=accuracy)
        rows = table.collect()
        return cls({r["column_name"]: r["median"] for r in rows}, {r["column_name"]: r["n"] for r in rows}, zero_fill)

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(c, self.counts.get(c), m) for c, m in self.medians.items()]
        return spark.createDataFrame(rows, "column_name string, n bigint, median double")

    def fill_columns(self, df: DataFrame, columns: list[str] | None = None) -> dict:
        """``coalesce`` expressions for the columns of ``df`` that have a fill value."""
        dtypes = dict(df.dtypes)
        out = {}
        for c in columns if columns is not None else df.columns:
            if c not in dtypes:
                continue
            if c in self.zero_fill:
                out[c] = F.coalesce(F.col(c), F.lit(0.0).cast(dtypes[c]))
            elif c in self.medians and self.medians[c] is not None:
                out[c] = F.coalesce(F.col(c), F.lit(self.medians[c]).cast(dtypes[c]))
        return out

    def transform(self, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
        return df.withColumns(self.fill_columns(df, columns))

    def save(self, spark: SparkSession, path: str) -> None:
        state = {"medians": self.medians, "counts": self.counts, "zero_fill": self.zero_fill}
        spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MedianImputer":
        state = json.loads(spark.read.text(path).first()[0])
        return cls(state["medians"], state.get("counts", {}), state["zero_fill"])
