"""Simple panel projections and orderings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast import config as C


def drop_sparse_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop the listed sparse columns by name (absent names are ignored)."""
    return df.drop(*(columns if columns is not None else C.SPARSE_COLUMNS))



def sort_panel(df: DataFrame, cols: C.PanelColumns = C.DEFAULT_COLUMNS) -> DataFrame:
    """Order by time, site, then entity name (code-point order), nulls last.

    A global sort range-partitions the rows, so it is distributed; use it for
    output and inspection only, since no feature depends on order.
    """
    return df.orderBy(F.col(cols.time).asc_nulls_last(), F.col(cols.site).asc_nulls_last(), F.col(cols.entity).asc_nulls_last())
