"""What each of several filters removes, depending on the filters before it.

Every filter gets a table of the rows that fail it.  For each filter and each
set of filters that may have run before, an anti join against the rows these
have removed leaves what the filter itself removes, and a semi join finds what
it would have removed but came too late for.  All sets are compared in one join
each, with the set as part of the key.  An order of filters is then a walk
through these counts.
"""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast.llm.tables import DOC_ID, TEXT, landed, written
from queuecast.session import job_folder

COPIES = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions by filter letter: too short, repetitive, shouting, holding markup signs."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failing_rows(docs: DataFrame, labels: DataFrame, part_col: str, id_col: str = DOC_ID, text_col: str = TEXT) -> tuple[DataFrame, DataFrame]:
    """(rows of each part, rows that fail each filter as (filter, row, part, good, toxic)).

    The failing rows are stored as one table for each filter.  A row fails the
    copy filter if a row with a smaller id has the same text.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    failed = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), k) for k, c in text_failures(F.col("body")).items()]), lambda x: x.isNotNull())
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("body"))
    rows = written(rows.select("row", "id", "part", F.sha2("body", 256).alias("digest"), failed.alias("failed")), "filter-rows")
    first = rows.where("id is not null").groupBy("digest").agg(F.min("id").alias("id"))
    copies = rows.where("id is not null").join(first, ["digest", "id"], "left_anti")
    failing = rows.select("row", "id", "part", F.explode("failed").alias("filter")).unionByName(
        copies.select("row", "id", "part", F.lit(COPIES).alias("filter")))
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    marked = failing.join(marks, "id", "left").select("filter", "row", "part", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    path = job_folder(docs.sparkSession, "filter-failures")
    marked.write.partitionBy("filter").parquet(path)
    return rows.groupBy("part").agg(F.count(F.lit(1)).alias("total")), docs.sparkSession.read.schema(marked.schema).parquet(path)


def removal_counts(failing: DataFrame, letters: str) -> DataFrame:
    """(part, filter, before, removed, redundant, good_lost, toxic_lost) for each filter and each set ``before`` it."""
    sets = ["".join(s) for n in range(len(letters) + 1) for s in combinations(letters, n)]
    before = F.explode(F.filter(F.array(*map(F.lit, sets)), lambda s: ~F.contains(s, F.col("filter")))).alias("before")
    after = F.explode(F.filter(F.array(*map(F.lit, sets)), lambda s: F.contains(s, F.col("filter")))).alias("before")
    candidates = failing.select("row", "part", "filter", "good", "toxic", before)
    # A few stored bytes a row grow into many wide ones here, so the planner would take this side for small enough to broadcast.
    gone = failing.select("row", after).hint("merge")
    key = ["part", "filter", "before"]
    removed = candidates.join(gone, ["row", "before"], "left_anti").groupBy(*key).agg(
        F.count(F.lit(1)).alias("removed"), F.lit(0).cast("long").alias("redundant"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost"))
    late = candidates.join(gone, ["row", "before"], "left_semi").groupBy(*key).agg(
        F.lit(0).cast("long").alias("removed"), F.count(F.lit(1)).alias("redundant"), F.lit(0).cast("long").alias("good_lost"), F.lit(0).cast("long").alias("toxic_lost"))
    return removed.unionByName(late).groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("removed", "redundant", "good_lost", "toxic_lost")])


def audited_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """Counts of every part for each step of each order in which the five filters can run.

    ``kept`` rows are left after the step, ``removed`` ones go in it,
    ``redundant`` ones fail its filter but went earlier, and ``unique_fails``
    fail no other filter.  ``good_lost`` and ``toxic_lost`` are removed rows
    that the labels mark so.  ``shapley`` is what the filter removes, summed
    over all orders.

    Null texts count as empty and rows without a part form the part of the empty
    name.  Repeated rows count each, and are no copies of each other since none
    has a smaller id; rows with a null id are never copies.  Repeated labels
    count if any row says so, other columns are ignored, and an empty table
    gives an empty report.
    """
    letters = "".join([*text_failures(F.lit("")), COPIES])
    totals, failing = failing_rows(docs, labels, part_col, id_col, text_col)
    orders = F.explode(F.array(*[F.lit("".join(p)) for p in permutations(letters)])).alias("filter_order")
    steps = totals.select("part", "total", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    walk = steps.select(
        "*", F.expr("substring(filter_order, step, 1)").alias("filter"),
        F.expr("array_join(array_sort(split(substring(filter_order, 1, step - 1), '')), '')").alias("before"),
    )
    counts = removal_counts(failing, letters)
    found = walk.join(counts, ["part", "filter", "before"], "left").fillna(0, ["removed", "redundant", "good_lost", "toxic_lost"])
    so_far = Window.partitionBy("part", "filter_order").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_filter = Window.partitionBy("part", "filter")
    return found.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("removed").over(so_far)).alias("kept"), "removed", "redundant",
        F.max(F.when(F.col("step") == len(letters), F.col("removed"))).over(of_filter).alias("unique_fails"),
        "good_lost", "toxic_lost", F.sum("removed").over(of_filter).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the filters on all documents, source by source."""
    return audited_filters(landed(spark, folder, "documents"), landed(spark, folder, "labels"))
