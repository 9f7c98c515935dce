"""Physical plans: pushdown, top-k, group limits, no Python in the transform."""

import re

from terroir.operators import lookups as L
from terroir.operators.metrics import build_sensor_data
from terroir.plans import common, serve
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transform_stays_in_the_jvm(spark):
    plan = _plan(build_sensor_data(common.messages(spark, data_dir("sf0.001"))))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    # The lag is keyed by site and time bucket, not by the site alone.
    assert "__b" in plan


def test_lookup_pushes_filters_and_takes_top_k(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # or the plan's text cuts the filters short
    rows = common.sensor_rows(spark, data_dir("sf0.001"))
    df = L.by_site_probe_range(rows, "10001", "3000000", "2024-03-01", "2024-03-31")
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    assert re.search(r"PartitionFilters: \[[^\]]*date#\d+ >= 2024-03-01", plan)
    assert "EqualTo(site_id,10001)" in plan and "EqualTo(probe_id,3000000)" in plan


def test_per_site_top_k_limits_before_the_shuffle(spark):
    df = serve.latest_rows_per_site(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_request_answers_use_equi_joins_only(spark):
    plan = _plan(serve.answer_lookup_requests(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
