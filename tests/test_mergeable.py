"""User aggregates in parts give what native aggregates give, and send one state per task for a hot key."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tableworks.operators.mergeable import aggregate_by_name, register_mergeable


def mean_aggregate():
    """A mean that counts how many states it merges; defined here so that it travels to the tasks by value."""

    class Mean:
        result = "struct<mean:double,states:int>"

        def start(self):
            return (0.0, 0, 0)

        def update(self, state, values: pa.Array):
            return (state[0] + (pc.sum(values).as_py() or 0), state[1] + len(values) - values.null_count, 1)

        def merge(self, state, other):
            return tuple(a + b for a, b in zip(state, other))

        def finish(self, state):
            return {"mean": state[0] / state[1] if state[1] else None, "states": state[2]}

    return Mean()


def test_one_state_per_task_for_a_hot_key(spark):
    register_mergeable("mean", mean_aggregate())
    rows = spark.range(0, 100_000, 1, 6).select(
        F.when(F.col("id") % 50 == 0, F.col("id") % 7).alias("key"), F.when(F.col("id") % 3 > 0, F.col("id") * 1.0).alias("value")
    )
    got = {r.key: r.m for r in aggregate_by_name(rows, ["key"], {"m": ("mean", "value")}).collect()}
    wanted = {r.key: r.m for r in rows.groupBy("key").agg(F.avg("value").alias("m")).collect()}
    assert {k: m.mean for k, m in got.items()} == pytest.approx(wanted)
    assert got[None].states == 6


def test_empty_and_missing(spark):
    register_mergeable("mean", mean_aggregate())
    empty = spark.createDataFrame([], "key string, value double")
    assert aggregate_by_name(empty, ["key"], {"m": ("mean", "value")}).collect() == []
    with pytest.raises(KeyError):
        aggregate_by_name(empty, ["key"], {"m": ("no such name", "value")})


def test_one_call_for_all_groups_of_a_batch(spark):
    class GroupsPerCall:
        """The most groups that one call handled; defined here so that it travels to the tasks by value."""

        result = state = "bigint"

        def start(self, groups):
            return pa.array([0] * groups, pa.int64())

        def update(self, states, group, values):
            return pc.max_element_wise(states, pa.scalar(len(set(group.tolist()))))

        def merge(self, states, group, others):
            most = states.to_pylist()
            for at, other in zip(group.tolist(), others.to_pylist()):
                most[at] = max(most[at], other)
            return pa.array(most, pa.int64())

        def finish(self, states):
            return states

    register_mergeable("groups_per_call", GroupsPerCall())
    rows = spark.range(0, 6_000, 1, 1).select((F.col("id") % 3_000).alias("key"), F.lit(1).alias("value"))
    got = aggregate_by_name(rows, ["key"], {"groups": ("groups_per_call", "value")}).collect()
    assert len(got) == 3_000 and min(r.groups for r in got) == 3_000
