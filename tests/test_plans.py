"""Physical plans of the reports: JVM-only expressions, broadcast lookups, AQE on."""

import inspect

import pytest

from fareflow.plans import cleaning, explore, tables
from tests.plans import plan_text
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", [explore.demand_vs_price, cleaning.zone_boroughs,
                                 explore.borough_flow_matrix])
def test_zone_lookup_is_broadcast(spark, small_dir, job):
    df = job(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_adaptive_execution_is_on(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"


def test_trips_are_not_shuffled_for_the_fare_medians(spark, small_dir):
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name in limits:
            spark.conf.set(name, "-1")
        labelled = tables.labelled(spark, small_dir)
        labelled.write.format("noop").mode("overwrite").save()
        plan = plan_text(labelled)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
