"""Test physical plan properties that determine scalability on a large cluster."""

import os
import re

import pytest

from ringledger.catalog import all_plans
from ringledger.definitions import load_definition
from ringledger.operators import intervals, joins
from tests.comparison import assert_matches_sql

PLANS = all_plans()
LAZY_PLANS = sorted(
    name
    for name, plan in PLANS.items()
    if not re.search("models|loads", plan.__module__)
)


@pytest.fixture
def explain(spark, awkward_dir, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def get_physical_plan(name):
        PLANS[name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", LAZY_PLANS)
def test_no_unconditional_broadcasts_cross_joins_or_python_udfs(
    explain, configure, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search("Broadcast|Cartesian|EvalPython", explain(name))


@pytest.mark.parametrize(
    "log, time", [("call_log", "call_date"), ("agent_log", "event_time")]
)
def test_report_scans_each_log_once_with_date_pushdown_and_column_pruning(
    explain, log, time
):
    [scan] = [
        line for line in explain("agent_performance").splitlines() if f"/{log}." in line
    ]
    assert (
        f"GreaterThanOrEqual({time},2024-01-15" in scan
        and f"LessThan({time},2024-01-16" in scan
    )
    assert "campaign_id" not in scan and "written_at" not in scan


@pytest.mark.parametrize(
    "name, log, scans",
    [
        ("metrics_left_join", "agent_log", 1),
        ("agent_status_breakdown", "agent_log", 1),
        ("agent_directory_join", "agent_log", 1),
        ("booked_event_details", "agent_log", 1),
        ("registry_coverage", "call_log", 1),
        ("disconnected_redials", "call_log", 2),
    ],
)
def test_log_scan_count(spark, explain, configure, name, log, scans):
    configure("spark.sql.adaptive.enabled", "false")
    assert sum(f"/{log}." in line for line in explain(name).splitlines()) == scans
    last_job_id = max(spark.sparkContext.statusTracker().getJobIdsForGroup())
    explain(name)
    assert max(spark.sparkContext.statusTracker().getJobIdsForGroup()) == last_job_id


def test_report_uses_partial_hash_aggregation_before_shuffle(explain):
    lines = explain("agent_performance").splitlines()
    partial_counts = [line for line in lines if "partial_count(1)" in line]
    assert len(partial_counts) == 2 and all(
        "HashAggregate" in line for line in partial_counts
    )


def test_status_lookups_use_broadcast_joins(explain, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert explain("agent_performance").count("BroadcastHashJoin") == 2


def test_single_metric_scans_only_its_source_log(explain):
    assert "agent_log" not in explain("drop_calls") and "call_log" not in explain(
        "booked_calls"
    )


@pytest.mark.parametrize("name", ["lead_attempt_funnel", "call_review_sample"])
def test_window_group_limit_is_applied_before_shuffle(explain, name):
    assert re.search("WindowGroupLimit.*Partial", explain(name))


def test_wait_window_partition_count_scales_with_log_size(
    spark, explain, awkward_dir, monkeypatch
):
    name = "drops_with_waiting_agents"
    min_partitions = 3 * spark.sparkContext.defaultParallelism
    bytes_per_task = (
        os.path.getsize(f"{awkward_dir}/agent_log.parquet") // min_partitions
    )
    monkeypatch.setattr(intervals, "TASK_BYTES", bytes_per_task, raising=False)
    window_shuffle_pattern = (
        r"Window .*\n(?:.*(?:Sort|Project) .*\n)+.*Exchange \w+\(.*, (\d+)\), "
    )
    partition_counts = re.findall(window_shuffle_pattern, explain(name))
    assert (
        len(partition_counts) == 2 and min(map(int, partition_counts)) >= min_partitions
    )
    assert_matches_sql(
        PLANS[name](spark, awkward_dir), awkward_dir, load_definition(name)
    )


def test_calls_are_rebalanced_by_block_before_endpoint_aggregation(explain):
    upstream_plan = explain("peak_concurrent_calls").partition("Generate stack")[2]
    upstream_node = re.search("(Exchange|Aggregate).*", upstream_plan)[0]
    assert re.match("Exchange.*block.*REBALANCE", upstream_node)
