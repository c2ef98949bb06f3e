"""Plan shape: aggregation before shuffles and joins, pruned scans, and no
Python in batch plans."""

from paddock.plans import features, studies
from paddock.plans.build import EraBuild
from paddock.plans.eras import EARLY


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_audits_aggregate_before_joining(spark, sf001):
    plan = _plan(features.orphan_key_report(spark, sf001))
    assert "PythonUDF" not in plan
    assert plan.count("HashAggregate") >= 8


def test_lap_quantiles_use_a_partial_sketch(spark, sf001):
    plan = _plan(features.lap_time_quantiles_approx(spark, sf001))
    assert "partial_percentile_approx" in plan
    assert "ReadSchema: struct<raceId:bigint,milliseconds:string>" in plan


def test_encoding_is_one_projection_without_python(spark, sf001, workspace):
    build = EraBuild(spark, sf001, workspace)
    plan = _plan(build.table(EARLY))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_scoring_stays_in_the_jvm(spark, sf001, workspace):
    plan = _plan(studies.batch_predictions(spark, sf001, workspace))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
