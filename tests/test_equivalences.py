"""Same answers under skew, with adaptive execution or ANSI mode switched, and across partitionings."""

from __future__ import annotations

import pytest
from tablerows import rows_of, same_rows
from pyspark.sql import functions as F

from tableworks.plans import attendance, cities, purchases, venues
from tableworks.sources.files import read_table


@pytest.fixture()
def skewed(spark):
    # Made-up order lines: one customer holds a third of all rows, many copies included.
    base = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("Hot")).otherwise(F.concat(F.lit("C"), (F.col("id") % 997).cast("string"))).alias("firstName"),
        F.lit("Buyer").alias("lastName"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.lit("CA")).alias("state"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise((F.col("id") % 9 - 2).cast("int")).alias("quantity"),
        (F.col("id") % 50).cast("int").alias("revenue"),
        F.when(F.col("id") % 3 == 0, F.lit(1_600_000_000)).otherwise(F.col("id") + 1_600_000_000).cast("bigint").alias("timestamp"),
    )
    return base.repartition(6)


def _brute_points(rows):
    out = {}
    for r in rows:
        key = (r.firstName, r.lastName, r.state)
        tq, pts, seen = out.get(key, (0, 0, False))
        if r.quantity is not None:
            tq, pts, seen = tq + r.quantity, pts + min(r.quantity, 3), True
        out[key] = (tq, pts, seen)
    return [k + ((tq if seen else None), pts) for k, (tq, pts, seen) in out.items()]


def test_hot_customer(spark, skewed):
    raw = skewed.collect()
    expected = _brute_points(raw)
    assert sorted(rows_of(purchases.loyalty_points(skewed)), key=str) == sorted(expected, key=str)
    assert sorted(rows_of(purchases.loyalty_points_by_name(spark, skewed, view="skewed_lines")), key=str) == sorted(expected, key=str)
    assert purchases.distinct_purchases(skewed).count() == len(set(tuple(r) for r in raw))


@pytest.mark.parametrize("setting", [("spark.sql.adaptive.enabled", "false"), ("spark.sql.ansi.enabled", "false")])
def test_settings_do_not_change_answers(spark, sf001, setting):
    jobs = [purchases.order_statistics_job, attendance.absentee_ranking_job, cities.state_rankings_job,
            venues.venue_availability_job, attendance.enrollment_trend_job]
    before = [rows_of(j(spark, sf001)) for j in jobs]
    key, value = setting
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        after = [rows_of(j(spark, sf001)) for j in jobs]
    finally:
        spark.conf.set(key, old)
    for a, b in zip(before, after):
        assert same_rows(a, b)


def test_partitioning_does_not_change_answers(spark, sf001):
    raw = read_table(spark, sf001, "attendance")
    typed = attendance.load_attendance(raw)
    spread = attendance.load_attendance(raw.repartition(13))
    assert same_rows(rows_of(attendance.school_year_statistics(typed)), rows_of(attendance.school_year_statistics(spread)))
    assert same_rows(rows_of(attendance.absentee_ranking(typed)), rows_of(attendance.absentee_ranking(spread)))
