"""Physical plans: where the shuffles are, and that no Python runs outside the lookup."""

import pytest

from linkharvest.plans import analytics, complementary, primary, service

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("query", [primary.frontier_incremental, complementary.harvest_frontier,
                                   analytics.video_mention_counts, analytics.keys_missed_by_primary,
                                   service.lookup_outcomes, primary.frontier_null_aware])
def test_no_python_and_no_nested_loops(spark, sf, static_plans, query):
    p = plan(query(spark, sf))
    assert not any(n in p for n in PYTHON_NODES)
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


@pytest.mark.parametrize("query", [primary.frontier_incremental, complementary.harvest_frontier])
def test_anti_join_sits_above_the_key_aggregation(spark, sf, static_plans, query):
    lines = plan(query(spark, sf)).splitlines()
    anti = next(i for i, line in enumerate(lines) if "LeftAnti" in line)
    first_agg = next(i for i, line in enumerate(lines) if "HashAggregate" in line)
    assert anti < first_agg, "the anti join was pushed beneath the aggregation"
    assert sum("LeftAnti" in line for line in lines) == 1


def test_replay_shuffles_twice(spark, sf, static_plans):
    p = plan(service.lookup_outcomes(spark, sf))
    assert p.count("Exchange hashpartitioning") == 2
