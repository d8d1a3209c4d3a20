"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from lanemeter import catalog
from lanemeter.parsing.payloads import decode_payloads
from lanemeter.session import configured
from lanemeter.sources.tables import read_table

QUERIES = catalog.queries()

# Queries that use their input in two plan branches, mapped to the number of tables each reads.
EXPECTED_SCAN_COUNTS = {
    "backlog_timeline": 1,
    "consumer_sessions": 1,
    "error_entries": 2,
    "latency_percentiles": 1,
    "load_waves": 1,
    "open_sockets_peak": 1,
    "poll_batches": 1,
    "retry_funnel": 2,
}


def get_executed_plan(spark, query_name: str, data_dir: str) -> str:
    """Run the query with automatic broadcast joins disabled and return its final physical plan."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = QUERIES[query_name](spark, data_dir)
        result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("name", EXPECTED_SCAN_COUNTS)
def test_running_aggregates_scan_each_table_once(spark, awkward_dir, name):
    scans = re.findall(
        "FileScan|Scan ExistingRDD", get_executed_plan(spark, name, awkward_dir)
    )
    assert len(scans) == EXPECTED_SCAN_COUNTS[name]


@pytest.mark.parametrize(
    ("name", "costly_call"),
    [
        ("consumer_throughput", "split(regexp_extract("),
        ("consumer_throughput", "RLIKE("),
        ("mail_payload_parse", "parseJson("),
    ],
)
def test_parsing_runs_once_per_row_and_in_the_jvm(
    spark, awkward_dir, name, costly_call
):
    plan = get_executed_plan(spark, name, awkward_dir)
    assert plan.count(costly_call) == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["scenario_results", "idle_consumers", "scenario_frontier"]
)
def test_range_and_dominance_conditions_avoid_nested_loop_joins(
    spark, awkward_dir, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast", get_executed_plan(spark, name, awkward_dir)
    )


def test_decode_payloads_does_not_reduce_broadcast_size_estimate(spark, awkward_dir):
    def get_estimated_bytes(df) -> int:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))

    mails_df = read_table(spark, awkward_dir, "topic_mails")
    assert get_estimated_bytes(decode_payloads(mails_df)) >= get_estimated_bytes(
        mails_df
    )


def test_slowest_deliveries_applies_window_group_limit_before_shuffle(
    spark, awkward_dir
):
    plan = get_executed_plan(spark, "slowest_deliveries", awkward_dir)
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_deliveries_are_preaggregated_before_asof_join_to_settings(spark, awkward_dir):
    plan = get_executed_plan(spark, "subject_report_asof", awkward_dir)
    plan_above_scan, _ = plan.split("FileScan")
    assert (
        "partial_count(latency_ms"
        in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    )
