"""Exact and approximate column medians that scale to very large tables.

``F.median`` over a whole table keeps a count for every distinct value and
merges them in one task, which fails for continuous columns at scale.
``exact_medians`` instead narrows each column to a band around its middle
ranks, checks the band with exact counts over every row, and ranks only the
rows inside the band.  Where to look for the band is guessed from the quantiles
of some rows; a guess that the counts do not confirm is made again from other
rows, so it costs time but never changes an answer.  The band is bounded by
``max_band_rows`` per column before it is ranked, so no task ever holds more
than a bounded slice.  The answer is exact: the middle value for an odd
count, the mean of the two middle values for an even count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketch accuracy: rank error at most n / accuracy.  1,000 keeps sketches small and fast.
DEFAULT_ACCURACY = 1_000
# Bands up to this many rows per column are ranked directly, without sketch rounds.
DEFAULT_MAX_BAND_ROWS = 1_000_000
# Values of each band that a guess at a narrower one is made from, if there are as many.
GUESS_ROWS = 100_000
# So many times more may be taken where one guess then leads to a band that can be ranked.
MORE_GUESS_ROWS = 60


@dataclass
class _Column:
    name: str
    n: int
    lo: float | None = None  # None: unbounded below
    hi: float | None = None  # None: unbounded above
    below: int = 0  # values strictly below lo
    band: int = 0  # values in [lo, hi]
    settled: bool = False  # the band can shrink no further (ties)

    @property
    def k1(self) -> int:
        return (self.n + 1) // 2

    @property
    def k2(self) -> int:
        return self.n // 2 + 1


@dataclass
class _Ranked(_Column):
    """A column of which one given rank, counted from 1, is wanted instead of the middle."""

    rank: int = 1

    @property
    def k1(self) -> int:
        return self.rank

    k2 = k1


def _in_band(v, c: _Column):
    cond = v.isNotNull()
    if c.lo is not None:
        cond = cond & (v >= F.lit(c.lo))
    if c.hi is not None:
        cond = cond & (v <= F.lit(c.hi))
    return cond


def _guess_rows(widest: int, max_band_rows: int) -> int:
    """How many values to guess from: each further guess reads the whole table twice, more values cost little."""
    return int(min(max(GUESS_ROWS, (6 * widest / max_band_rows) ** 2), MORE_GUESS_ROWS * GUESS_ROWS))


def _refine(df: DataFrame, cols: list[_Column], accuracy: int, max_band_rows: int, attempt: int) -> None:
    """Guess a narrower band for each column from the quantiles of some rows, then verify it by counting all rows."""
    wanted = _guess_rows(max(c.band for c in cols), max_band_rows)
    accuracy *= 1 if wanted == GUESS_ROWS else 10
    share = min(1.0, wanted / min(c.band for c in cols))
    # Four standard deviations of a rank among so many values, besides the error of the sketch.
    margin = 3.0 / accuracy + (2.0 / wanted**0.5 if share < 1.0 else 0.0)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c.name).cast("double")
        p1 = min(max((c.k1 - c.below) / c.band - margin, 0.0), 1.0)
        p2 = min(max((c.k2 - c.below) / c.band + margin, 0.0), 1.0)
        aggs.append(F.percentile_approx(F.when(_in_band(v, c), v), [p1, p2], accuracy).alias(f"q{i}"))
    row = (df.sample(share, seed=attempt) if share < 1.0 else df).agg(*aggs).first()
    guesses = [(c, *row[f"q{i}"]) for i, c in enumerate(cols) if row[f"q{i}"]]
    if not guesses:
        return
    checks = []
    for i, (c, lo, hi) in enumerate(guesses):
        v = F.col(c.name).cast("double")
        checks.append(F.count_if(v < F.lit(lo)).alias(f"b{i}"))
        checks.append(F.count_if(v <= F.lit(hi)).alias(f"h{i}"))
    counts = df.agg(*checks).first()
    for i, (c, lo, hi) in enumerate(guesses):
        below, upto = counts[f"b{i}"], counts[f"h{i}"]
        if below < c.k1 and upto >= c.k2:
            c.settled = upto - below >= c.band or lo == hi
            if upto - below < c.band:
                c.lo, c.hi, c.below, c.band = lo, hi, below, upto - below
        elif share == 1.0:
            c.settled = True


def _counted_values(df: DataFrame, cols: list[_Column]) -> DataFrame:
    """(place of the column, value, count) of the distinct values in each column's band."""
    bands = [(-np.inf if c.lo is None else c.lo, np.nan if c.hi is None else c.hi) for c in cols]

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for column, (lo, hi) in zip(b.columns, bands):
                v = column.drop_null().to_numpy()
                # NaN counts as the largest number, as it does when Spark compares.
                v = v[((v >= lo) | np.isnan(v)) & ((v <= hi) | np.isnan(hi))]
                found.append(np.unique(v, return_counts=True))
            places = np.repeat(np.arange(len(found), dtype=np.int32), [len(v) for v, _ in found])
            parts = [places, np.concatenate([v for v, _ in found]), np.concatenate([n for _, n in found])]
            yield pa.RecordBatch.from_arrays([pa.array(p) for p in parts], names=["c", "v", "n"])

    wide = df.select(*[F.col(c.name).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    return wide.mapInArrow(distinct, "c int, v double, n long").groupBy("c", "v").agg(F.sum("n").alias("cnt"))


def _rank_bands(df: DataFrame, cols: list[_Column]) -> dict[str, float]:
    """Exact middle values from the rows inside each column's band."""
    counted = _counted_values(df, cols)
    below = F.element_at(F.array(*[F.lit(c.below) for c in cols]), F.col("c") + 1)
    k1 = F.element_at(F.array(*[F.lit(c.k1) for c in cols]), F.col("c") + 1)
    k2 = F.element_at(F.array(*[F.lit(c.k2) for c in cols]), F.col("c") + 1)
    w = Window.partitionBy("c").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("last", below + F.sum("cnt").over(w)).withColumn("first", F.col("last") - F.col("cnt") + 1)
    holds = lambda k: (F.col("first") <= k) & (k <= F.col("last"))
    picked = ranked.filter(holds(k1) | holds(k2)).select("c", "v", holds(k1).alias("is1"), holds(k2).alias("is2")).collect()
    lo_v: dict[int, float] = {}
    hi_v: dict[int, float] = {}
    for r in picked:
        if r["is1"]:
            lo_v[r["c"]] = r["v"]
        if r["is2"]:
            hi_v[r["c"]] = r["v"]
    return {c.name: (lo_v[i] + hi_v[i]) / 2.0 for i, c in enumerate(cols)}


def exact_medians(df: DataFrame, columns: list[str], accuracy: int = DEFAULT_ACCURACY,
                  max_band_rows: int = DEFAULT_MAX_BAND_ROWS, max_rounds: int = 8) -> DataFrame:
    """Exact median of each column (nulls skipped) as rows ``(column_name, n, median)``.

    ``median`` is null when a column has no values.  Integer columns are taken
    as doubles.  Cache ``df`` first when it is expensive to recompute: the
    method reads it a few times.
    """
    spark = df.sparkSession
    counts = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    cols = [_Column(c, counts[f"n{i}"]) for i, c in enumerate(columns)]
    medians = _values_at_ranks(df, cols, accuracy, max_band_rows, max_rounds)
    rows = [(c.name, c.n, medians.get(c.name)) for c in cols]
    return spark.createDataFrame(rows, "column_name string, n bigint, median double")


def _values_at_ranks(df: DataFrame, cols: list[_Column], accuracy: int, max_band_rows: int, max_rounds: int) -> dict[str, float]:
    for c in cols:
        c.band = c.n
    live = [c for c in cols if c.n > 0]
    rounds = 0
    def wide(c: _Column) -> bool:
        return c.band > max_band_rows and not c.settled

    while rounds < max_rounds and any(wide(c) for c in live):
        _refine(df, [c for c in live if wide(c)], accuracy, max_band_rows, rounds)
        rounds += 1
    # A band of one value has nothing left to rank; repetitive columns end here.
    found = {c.name: c.lo + 0.0 for c in live if c.lo is not None and c.lo == c.hi}
    rest = [c for c in live if c.name not in found]
    return found | (_rank_bands(df, rest) if rest else {})


def smallest_value(df: DataFrame, column: str, n: int, rank: int, accuracy: int = DEFAULT_ACCURACY,
                   max_band_rows: int = DEFAULT_MAX_BAND_ROWS, max_rounds: int = 8) -> float | None:
    """The exact ``rank``-th smallest of the ``n`` non-null values of a column; none if there is no value."""
    wanted = _Ranked(column, n, rank=rank)
    return _values_at_ranks(df, [wanted], accuracy, max_band_rows, max_rounds).get(column)


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate medians from mergeable quantile sketches: rank error at most n/accuracy.

    One aggregate pass; every sketch is bounded by ``accuracy``, so this suits
    tables of any size.  ``n`` is exact.
    """
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, 0.5, accuracy).alias(f"m{i}")]
    row = df.agg(*aggs).first()
    rows = [(c, row[f"n{i}"], row[f"m{i}"] if row[f"n{i}"] else None) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "column_name string, n bigint, median double")
