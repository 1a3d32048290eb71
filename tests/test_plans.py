"""Plan checks: filters and projections reach the scan, small sides are broadcast, top-k stays partial."""

from __future__ import annotations

from skein.config import load
from skein.operators import relational, windows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_parquet_scan(spark, sf01):
    p = plan(relational.instruction_filter(spark, sf01))
    pushed = p[p.index("PushedFilters"):].split("]")[0]
    assert "IsNotNull(sent_at)" in pushed and "GreaterThanOrEqual(sent_at" in pushed
    scan = p[p.index("ReadSchema"):].split("\n")[0]
    assert "token" not in scan and "variables" not in scan


def test_registry_join_is_broadcast(spark, sf01):
    p = plan(relational.job_engine_broadcast_join(spark, sf01))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_top_k_is_taken_per_partition(spark, sf01):
    assert "TakeOrderedAndProject" in plan(windows.slowest_jobs_top(spark, sf01))
    per_engine = windows.slowest_jobs_per_engine(spark, sf01)
    per_engine.collect()
    assert "WindowGroupLimit" in plan(per_engine)


def test_pick_one_per_key_is_a_partial_aggregate(spark, sf01):
    p = plan(relational.request_dedup(spark, sf01))
    assert p.count("HashAggregate") + p.count("ObjectHashAggregate") + p.count("SortAggregate") >= 2
    assert "Window" not in p


def test_hot_user_windows_are_chunked(spark, sf01):
    p = plan(windows.user_running_job_count(spark, sf01))
    assert "user_name" in p and "_chunk" in p
