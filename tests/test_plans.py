"""Plan checks: native jobs stay in the JVM, scans read only what they need, no single-task steps."""

from __future__ import annotations

import pytest

from tableworks.plans import census, purchases, venues


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_scan_pruned_and_filtered(spark, sf001):
    plan = executed(census.institutions_by_county_job(spark, sf001))
    assert "ReadSchema: struct<LocationName:string,LocationType:string,Address:string>" in plan or (
        "LocationName" in plan and "GeneralPhone" not in plan)
    assert "EqualTo(LocationType,Institution)" in plan
    stats = executed(purchases.order_statistics_job(spark, sf001))
    assert "timestamp" not in stats.split("ReadSchema")[1].split("\n")[0]
    assert "partial_sum" in stats


def test_probe_times_do_not_join(spark, sf001):
    plan = executed(venues.venue_availability_job(spark, sf001))
    assert "Join" not in plan and "Exchange" not in plan and "Generate" in plan


def test_named_aggregate_runs_on_partition_sub_groups(spark, sf001):
    plan = executed(purchases.loyalty_points_by_name_job(spark, sf001))
    python_nodes = [line for line in plan.splitlines() if "ArrowAggregatePython" in line or "AggregateInPandas" in line]
    assert python_nodes and all("input_part" in line for line in python_nodes)
