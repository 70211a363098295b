"""Forecasts are as good as simple ones at least, and know nothing of what comes after."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableworks.plans.forecast import likely_buyers
from tableworks.sources.files import read_table


def area(score: np.ndarray, happened: np.ndarray) -> float:
    """Area under the ROC curve, ties counting half."""
    yes, no = score[happened][:, None], score[~happened][None]
    return ((yes > no).mean() + (yes == no).mean() / 2).item()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_against_what_happened(spark, sf001, folder):
    lines = read_table(spark, sf001.replace("sf0.01", folder), "purchases")
    cut = lines.agg(F.max("timestamp")).first()[0] - 30 * 86_400
    after = {tuple(r) for r in lines.filter(F.col("timestamp") > cut).select("firstName", "lastName").distinct().collect()}
    rows = likely_buyers(lines).collect()
    assert len(rows) == lines.filter(F.col("timestamp") <= cut).select("firstName", "lastName").distinct().count()
    p, n = np.array([r.probability for r in rows]), np.array([r.lines for r in rows])
    happened = np.array([(r.firstName, r.lastName) in after for r in rows])
    assert ((p >= 0) & (p <= 1)).all()
    share = happened.mean()
    if min(happened.sum(), (~happened).sum()) >= 50:
        assert area(p, happened) >= area(n, happened) - 0.02
        assert ((p - happened) ** 2).mean() <= share * (1 - share)


def test_later_lines_change_nothing(spark, odd):
    lines = read_table(spark, odd, "purchases")
    newest = lines.agg(F.max("timestamp")).first()[0]
    fewer = lines.filter((F.col("timestamp") <= newest - 30 * 86_400) | (F.col("timestamp") == newest))

    def chances(rows):
        return {tuple(r)[:3]: r.probability for r in likely_buyers(rows).collect()}

    assert chances(lines) == pytest.approx(chances(fewer))
    assert likely_buyers(lines.limit(0)).count() == 0


def test_short_history(spark):
    """Made-up lines of one period: there is nothing to learn from, so more lines mean a higher chance."""
    lines = spark.createDataFrame([("A", "A", 0), ("B", "B", 0), ("B", "B", 5), ("C", "C", 2_592_005)], "firstName string, lastName string, timestamp bigint")
    assert {r.firstName: r.probability for r in likely_buyers(lines).collect()} == {"A": 1 / 2, "B": 2 / 3}
