"""Forecasts paired with their scoring lines and with the waits that came later."""

import datetime
import math

import pytest
from queuecast.storage import stored_by_key

KEY = ["PARK_ID", "ENTITY_DESCRIPTION_SHORT", "DATETIME"]


def exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning" in line for line in plan.splitlines())


def test_stored_forecasts_are_joined_in_place(spark, tmp_path):
    rows = spark.range(500).selectExpr("id % 7 a", "cast(id as string) b", "id v")
    stored = stored_by_key(rows, str(tmp_path / "kept"), ["a", "b"])
    assert sorted(stored.collect()) == sorted(rows.collect())
    joined = rows.withColumnRenamed("v", "w").hint("merge").join(stored, ["a", "b"], "left")
    assert exchanges(joined) == 1 and joined.where("v = w").count() == 500
