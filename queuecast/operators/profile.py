"""Data-quality profiles of the landed tables.

Each profile is a single aggregate (or two) whose output is a handful of
rows, so it scales with the input and returns only counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast import config as C


def column_null_ratios(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: row count, null count (NaN counted as null) and null ratio."""
    columns = columns or [c for c in readings.columns if c != C.INGESTED_AT]
    dtypes = dict(readings.dtypes)

    def missing(c):
        col = F.col(c)
        if dtypes[c] in ("double", "float"):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    counts = readings.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(missing(c)).alias(f"_n{i}") for i, c in enumerate(columns)])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(columns)]))
    return counts.select(F.col("_rows").alias("rows"), stacked.alias("_s")).select(
        "_s.column_name", "rows", "_s.nulls", F.try_divide(F.col("_s.nulls"), F.col("rows")).alias("null_ratio")
    )


def duplicate_key_profile(df: DataFrame, key: list[str], table_name: str, ignore: tuple[str, ...] = (C.INGESTED_AT,)) -> DataFrame:
    """Rows, distinct keys, repeated keys, exact copies and conflicting keys of one table.

    Values compare as stored: null equals null, NaN equals NaN but not null
    (Spark's grouping and equality semantics).  Conflicts compare every column
    except ``ignore``.  Three chained aggregates: distinct rows with their
    multiplicity, then per key, then the totals.  Rows are brought together by
    key first, which serves both groupings, so each crosses the network once.
    """
    rest = [c for c in df.columns if c not in key]
    compared = [c for c in rest if c not in ignore]
    copies = df.repartition(*key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    # Rows of a key agree in a column when its minimum equals its maximum and
    # the column is null in all of them or in none (NaN counts as a value).
    aggs = [F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")]
    for i, c in enumerate(compared):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"), F.count(c).alias(f"_n{i}")]
    per_key = copies.groupBy(*key).agg(*aggs)
    agree = F.lit(True)
    for i in range(len(compared)):
        all_or_none = (F.col(f"_n{i}") == 0) | (F.col(f"_n{i}") == F.col("_distinct_rows"))
        agree = agree & F.col(f"_lo{i}").eqNullSafe(F.col(f"_hi{i}")) & all_or_none
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_rows") >= 2).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_distinct_rows")), F.lit(0)).cast("bigint").alias("exact_copies"),
        F.count_if(~agree).alias("conflicting_keys"),
    )


def duplicate_key_report(readings_raw: DataFrame, weather_raw: DataFrame, cols: C.PanelColumns = C.DEFAULT_COLUMNS) -> DataFrame:
    """Duplicate profile of the landed readings and weather tables, one row each."""
    parts = [
        duplicate_key_profile(readings_raw, cols.key, "wait_readings"),
        duplicate_key_profile(weather_raw, cols.cross_section, "weather_readings"),
    ]
    return reduce(DataFrame.unionByName, parts)


def on_quarter_hour(t):
    """True when a timestamp sits exactly on a quarter hour (seconds and microseconds zero)."""
    return (F.minute(t) % 15 == 0) & (F.extract(F.lit("SECOND"), t) == 0)


def weather_match_report(readings: DataFrame, weather_clean: DataFrame, cols: C.PanelColumns = C.DEFAULT_COLUMNS) -> DataFrame:
    """Per site: readings, readings with weather at their exact slot, unmatched and off-grid stamps."""
    marks = weather_clean.select(*cols.cross_section, F.lit(True).alias("_has_weather"))
    joined = readings.select(*cols.key).join(marks, cols.cross_section, "left")
    t = F.col(cols.time)
    return joined.groupBy(cols.site).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("_has_weather").isNotNull()).alias("matched"),
        F.count_if(F.col("_has_weather").isNull()).alias("unmatched"),
        F.count_if(~on_quarter_hour(t)).alias("off_grid"),
    )
