"""Physical plans: reports stay JVM-side, filters reach the scan, no nested-loop joins."""

import pytest

from logtally.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    "realtime_stats", "top_paths", "top_ips", "hourly_stats", "status_distribution", "top_countries",
    "suspicious_ips", "slow_paths", "path_detail", "visitor_trend", "visitor_summary", "path_latency_stats",
    "path_user_agents", "path_slow_requests", "path_correlations", "path_recommendations", "error_groups",
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_are_jvm_only_and_pruned(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    if name != "error_groups":
        assert "GreaterThanOrEqual(timestamp" in text
    assert "http_referer" not in text.split("ReadSchema:")[1].split("\n")[0] or name == "path_slow_requests"


def test_geo_lookup_is_an_equi_join(spark, sf001):
    text = plan(jobs.geo_lookup(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "HashJoin" in text or "SortMergeJoin" in text


def test_top_k_per_path_is_limited_before_the_shuffle(spark, sf001):
    text = plan(jobs.path_top_clients(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2
