"""Order statistics and loyalty points against reference SQL and hand-made edge cases."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tablerows import duck, rows_of, same_rows

from tableworks.plans import purchases as P
from tableworks.sources.files import read_table

SCHEMA = "firstName string, lastName string, state string, quantity int, revenue int, timestamp bigint"


@pytest.fixture(scope="module")
def edge(spark):
    # Made-up order lines covering the loyalty cap rules and name variants.
    rows = [
        ("Ana", "Lee", "CA", 1, 10, 1), ("Ana", "Lee", "CA", 2, 20, 2),
        ("Bo", "Ng", "NY", 6, 60, 3), ("Bo", "Ng", "NY", 4, 40, 4),
        ("Cy", "Ox", "TX", 1, 5, 5), ("Cy", "Ox", "TX", None, None, 6), ("Cy", "Ox", "TX", 9, 90, 7),
        ("Di", "Po", None, None, None, 8),
        ("Ed", "Qu", "WA", -2, -20, 9), ("Ed", "Qu", "WA", 5, 50, 10),
        ("ANA", "Lee", "CA", 2, 50, 11), ("Ana ", "Lee", "CA", 5, 25, 12),
        ("Ana", "Lee", "CA", 2, 20, 2),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_loyalty_points_edge_cases(edge):
    got = {(r.firstName, r.state): (r.total_quantity, r.points) for r in P.loyalty_points(edge).collect()}
    assert got[("Ana", "CA")] == (5, 5)
    assert got[("Bo", "NY")] == (10, 6)
    assert got[("Cy", "TX")] == (10, 4)
    assert got[("Di", None)] == (None, 0)
    assert got[("Ed", "WA")] == (3, 1)
    assert got[("ANA", "CA")] == (2, 2)
    assert got[("Ana ", "CA")] == (5, 3)


def test_loyalty_points_by_name_matches_native(spark, edge):
    native = rows_of(P.loyalty_points(edge))
    named = rows_of(P.loyalty_points_by_name(spark, edge, view="edge_lines"))
    assert same_rows(native, named)
    all_null = spark.sql("SELECT capped_sum(quantity) AS p FROM edge_lines WHERE quantity IS NULL").collect()
    assert [r.p for r in all_null] == [0]


def test_named_aggregate_gets_a_customer_in_one_call_unless_large(spark, monkeypatch):
    def one(values: pa.Array) -> int:
        return 1

    # In place of the points, count the calls.
    monkeypatch.setattr(P, "capped_sum_arrow", lambda cap: F.arrow_udf(one, "bigint"))
    monkeypatch.setattr(P, "LARGE_CUSTOMER_LINES", 500)
    # Made-up order lines in six partitions: one customer without a state has most of them.
    lines = spark.range(0, 6_000, 1, 6).selectExpr(
        "if(id % 4 = 0, string(id % 100), 'Ana') AS firstName", "'Lee' AS lastName", "if(id % 4 = 0, 'CA', null) AS state", "1 AS quantity"
    )
    calls = {r.firstName: r.points for r in P.loyalty_points_by_name(spark, lines, name="calls", view="spread_lines").collect()}
    assert len(calls) == 26 and calls.pop("Ana") == 6
    assert set(calls.values()) == {1}


def test_customers_that_share_a_slot_stay_apart(spark, edge, monkeypatch):
    monkeypatch.setattr(P, "CUSTOMER_SLOTS", 1)
    monkeypatch.setattr(P, "LARGE_CUSTOMER_LINES", 2)
    nameless = spark.createDataFrame([(None, None, None, 5, 1, 1), (None, None, None, 5, 1, 1), (None, "", None, None, 1, 1)], SCHEMA)
    lines = edge.union(nameless).repartition(3)
    assert same_rows(rows_of(P.loyalty_points_by_name(spark, lines, view="slot_lines")), rows_of(P.loyalty_points(lines)))


def test_named_aggregate_adds_one_full_shuffle(spark, sf001):
    """Customers are neither joined nor totalled twice, and the broadcast table holds slots, not customers."""
    plan = P.loyalty_points_by_name_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning(firstName") == 2
    assert "Exchange hashpartitioning(slot" in plan


def test_order_statistics_example(edge):
    got = {(r.firstName, r.state): r for r in P.order_statistics(edge).collect()}
    r = got[("Ana ", "CA")]
    assert (r.total_quantity, r.total_revenue, r.avg_revenue) == (5, 25, 25.0)
    assert got[("Di", None)].avg_revenue is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_order_statistics_oracle(spark, request, folder):
    path = request.getfixturevalue(folder)
    df = read_table(spark, path, "purchases")
    assert same_rows(rows_of(P.order_statistics(df)), duck(path, P.ORDER_STATISTICS_DUCKDB))
    assert same_rows(rows_of(P.order_statistics_sql(spark, df)), duck(path, P.ORDER_STATISTICS_DUCKDB))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loyalty_oracle(spark, request, folder):
    path = request.getfixturevalue(folder)
    df = read_table(spark, path, "purchases")
    expected = duck(path, P.LOYALTY_POINTS_DUCKDB)
    assert same_rows(rows_of(P.loyalty_points(df)), expected)
    assert same_rows(rows_of(P.loyalty_points_by_name(spark, df)), expected)


def test_distinct_and_share(spark, odd):
    df = read_table(spark, odd, "purchases")
    assert same_rows(rows_of(P.distinct_purchases(df)), duck(odd, P.DISTINCT_PURCHASES_DUCKDB))
    assert same_rows(rows_of(P.over_cap_share(df)), duck(odd, P.OVER_CAP_SHARE_DUCKDB))


def test_approx_customers_within_bounds(spark, sf001):
    df = read_table(spark, sf001, "purchases")
    exact = dict(duck(sf001, """SELECT state, count(DISTINCT (firstName, lastName)) FROM purchases
                                 WHERE firstName IS NOT NULL AND lastName IS NOT NULL GROUP BY state"""))
    got = {r.state: r.customers for r in P.approx_customers_per_state(df).collect()}
    assert set(got) >= set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.1 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_state_sales(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = P.state_sales(read_table(spark, path, "purchases"))
    assert same_rows(rows_of(got), duck(path, P.STATE_SALES_DUCKDB))
