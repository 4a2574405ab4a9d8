"""Cross-section ("peer") features: each reading against its site at the same instant.

A cross-section is every reading of one site at exactly one timestamp.  Its
size is bounded by the number of attractions of a site, however large the
panel grows, so window functions partitioned by (site, time) spread evenly
over many tasks and never gather an unbounded group.  All statistics skip
nulls and run before any imputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast import config as C
from queuecast.functions.calendar import flag


def _windows(cols: C.PanelColumns):
    # The ordered spec and the whole-partition frame share partitioning and
    # ordering, so Spark evaluates them in one Window operator after one sort.
    # The median cannot take an ordering; its window reuses that sort order.
    wo = Window.partitionBy(*cols.cross_section).orderBy(F.col(cols.wait).asc_nulls_last())
    w = wo.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return w, wo, Window.partitionBy(*cols.cross_section)


def peer_columns(cols: C.PanelColumns = C.DEFAULT_COLUMNS) -> dict[str, Column]:
    """Expressions for the ten peer features, in feature order."""
    w, wo, wu = _windows(cols)
    x = F.col(cols.wait)
    cap = F.col(cols.capacity)
    mean = F.avg(x).over(w)
    std = F.coalesce(F.stddev_samp(x).over(w), F.lit(0.0))
    n = F.count(x).over(w)
    # Ties share the mean of their lowest rank (rank) and highest rank (count
    # of non-null values up to and including the tie, default RANGE frame).
    pct_rank = F.when(x.isNotNull(), (F.rank().over(wo) + F.count(x).over(wo)) / (F.lit(2.0) * n))
    dev = x - mean
    cap_sum = F.coalesce(F.sum(cap).over(w), F.lit(0.0))
    return {
        "park_cwt_mean_t": mean,
        "park_cwt_median_t": F.median(x).over(wu),
        "park_cwt_std_t": std,
        "cwt_rank_within_time": pct_rank.cast("double"),
        "cwt_dev_from_mean": dev,
        "cwt_zscore_in_time": dev / (std + F.lit(C.EPSILON)),
        "park_capacity_sum_t": cap_sum,
        "ride_share_of_capacity_t": cap / (cap_sum + F.lit(C.EPSILON)),
        "cap_times_cwt": cap * x,
        "downtime_flag": flag(F.col(cols.downtime) > 0),
    }


def add_peer_features(df: DataFrame, cols: C.PanelColumns = C.DEFAULT_COLUMNS, only: list[str] | None = None) -> DataFrame:
    """Add peer features (all ten, or those named in ``only``) over complete cross-sections.

    Every row of ``df`` joins its cross-section, so filter rows (labels,
    folds, dates) only after calling this.
    """
    exprs = peer_columns(cols)
    if only is not None:
        exprs = {k: exprs[k] for k in only}
    return df.withColumns(exprs)


def cross_section_summary(readings: DataFrame, cols: C.PanelColumns = C.DEFAULT_COLUMNS) -> DataFrame:
    """One row per (site, time): reading count, wait count, mean/median/std of waits, capacity, outages."""
    x = F.col(cols.wait)
    return readings.groupBy(*cols.cross_section).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(x).alias("n_waits"),
        F.avg(x).alias("wait_mean"),
        F.median(x).alias("wait_median"),
        F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias("wait_std"),
        F.coalesce(F.sum(cols.capacity), F.lit(0.0)).alias("capacity_sum"),
        F.count_if(F.col(cols.downtime) > 0).alias("n_down"),
    )
