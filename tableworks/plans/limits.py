"""Confidence limits: stack copies of a table, rename the limits, add their midpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.functions.columns import midpoint
from tableworks.operators.combine import replicate

LIMIT_NAMES = {"Lower Confidence Limit": "lcl", "Upper Confidence Limit": "ucl"}


def interval_midpoints(rates: DataFrame, copies: int = 61, mode: str = "noop") -> DataFrame:
    """``copies`` copies of every row with the limits renamed ``lcl`` and ``ucl``.

    ``mode`` (any letter case): ``noop`` stops after renaming; any other mode
    adds ``avg = (lcl + ucl) / 2`` read as numbers and the copies ``lcl2`` and
    ``ucl2``; ``full`` then drops those three again, which Catalyst removes
    from the plan entirely.  Copies come from a generator over each row, so
    the input is scanned once.
    """
    out = replicate(rates, copies).withColumnsRenamed(LIMIT_NAMES)
    key = mode.lower()
    if key == "noop":
        return out
    out = out.withColumns(
        {"avg": midpoint("lcl", "ucl"), "lcl2": F.col("lcl"), "ucl2": F.col("ucl")}
    )
    if key == "full":
        out = out.drop("avg", "lcl2", "ucl2")
    return out
