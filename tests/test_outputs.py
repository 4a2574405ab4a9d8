"""Submission files and the shape of the feature plan."""

from fixtures import readings_df, weather_df
from queuecast.operators.profile import duplicate_key_report
from queuecast.plans import features as FE
from queuecast.sources.readings import ingest_wait_readings
from queuecast.sources.weather import ingest_weather


def test_feature_plan_stays_in_the_jvm(spark):
    readings = ingest_wait_readings(readings_df(spark))
    weather = ingest_weather(weather_df(spark)).clean
    derived = FE.derive_features(readings, weather)
    plan = derived._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "Window" in plan


def test_key_profile_moves_each_row_once(spark):
    report = duplicate_key_report(readings_df(spark), weather_df(spark))
    plan = report._jdf.queryExecution().executedPlan().toString()
    # Either table is dealt out by its key, then only its totals move.
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("Exchange SinglePartition") == 2
