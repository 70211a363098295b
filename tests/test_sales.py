"""Segments, visits and unusual days of sales."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pytest
from tablerows import duck, rows_of, same_rows

from tableworks.plans import visits as V
from tableworks.plans.segments import customer_segments
from tableworks.sources.files import read_table

LINES = "firstName string, lastName string, state string, quantity int, revenue int, timestamp bigint"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_visits_and_days(spark, request, folder):
    path = request.getfixturevalue(folder)
    lines = read_table(spark, path, "purchases")
    assert same_rows(rows_of(V.shopping_visits(lines)), duck(path, V.SHOPPING_VISITS_DUCKDB))
    assert same_rows(rows_of(V.daily_sales_watch(lines)), duck(path, V.DAILY_SALES_WATCH_DUCKDB))


def test_visits_over_midnight(spark):
    """Made-up lines: pauses of exactly half an hour join, longer ones part, and a visit may last for days."""
    times = [0, 1800, 3601, *range(80_000, 270_000, 1800), 270_000 + 3600]
    got = V.shopping_visits(spark.createDataFrame([("A", "B", None, 1, None, t) for t in [*times, times[5]]], LINES)).collect()
    assert sum(r.lines for r in got) == len(times) + 1
    assert len(got) == 1 + sum(b - a > 1800 for a, b in pairwise(times)) and all(r.revenue is None for r in got)


def test_visits_of_odd_lines(spark):
    """Made-up lines without a time, a name or a revenue, repeated ones, and a pause of no length."""
    rows = [("A", "B", None, 1, r, t) for r, t in [(5, None), (None, None), (1, 7), (1, 7), (2, 8), (3, -1)]] + [(None, "B", None, 1, None, None)]
    lines = spark.createDataFrame(rows, LINES)
    found = [[(r.firstName, r.visit_start and r.visit_start.second, r.visit_end and r.visit_end.second, r.lines, r.revenue) for r in V.shopping_visits(lines, pause).collect()] for pause in (0, 1)]
    without_time = [("A", None, None, 2, 5), (None, None, None, 1, None)]
    assert same_rows(found[0], [*without_time, ("A", 59, 59, 1, 3), ("A", 7, 7, 2, 2), ("A", 8, 8, 1, 2)])
    assert same_rows(found[1], [*without_time, ("A", 59, 59, 1, 3), ("A", 7, 8, 3, 4)])


def features(rows):
    x = np.array([[np.log1p(r.recency_days), np.log1p(r.lines), np.log1p(max(r.revenue, 0))] for r in rows])
    spread = x.std(axis=0)
    return (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1)


def cost(x, segment):
    """Summed squared distance to the own centre, and the share of rows that no other centre is nearer to."""
    centres = np.array([x[segment == s].mean(axis=0) for s in np.unique(segment)])
    far = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
    own = far[np.arange(len(x)), np.searchsorted(np.unique(segment), segment)]
    return own.sum(), (own <= far.min(axis=1) + 1e-9).mean()


def best_division(x, k=5):
    """The lowest cost of many plain k-means runs."""
    rng, best = np.random.default_rng(2), np.inf
    for _ in range(60):
        centres = x[rng.choice(len(x), k, replace=False)]
        for _ in range(60):
            near = ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([x[near == s].mean(axis=0) if (near == s).any() else x[rng.integers(len(x))] for s in range(k)])
        best = min(best, cost(x, near)[0])
    return best


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_segments(spark, request, folder):
    rows = customer_segments(read_table(spark, request.getfixturevalue(folder), "purchases")).collect()
    x, segment = features(rows), np.array([r.segment for r in rows])
    assert set(segment) == set(range(5))
    total, nearest = cost(x, segment)
    assert nearest >= 0.99
    assert total <= 1.2 * best_division(x[:: max(1, len(x) // 3000)]) * len(x) / len(x[:: max(1, len(x) // 3000)]) * 1.02
    alike = {}
    for r in rows:
        assert alike.setdefault((r.recency_days, r.lines, max(r.revenue, 0)), r.segment) == r.segment


def test_few_customers(spark):
    """Made-up customers with three different habits get a segment for each."""
    lines = spark.createDataFrame([("A", str(i % 6), "CA", 1, 10 ** (i % 3), 0) for i in range(12)], LINES)
    got = {r.lastName: r.segment for r in customer_segments(lines).collect()}
    assert len(set(got.values())) == 3 and all(got[str(i)] == got[str(i + 3)] for i in range(3))
    assert customer_segments(lines.limit(0)).count() == 0
