"""Unions, and rows paired with short lists or repeated."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Positional union that keeps duplicates."""
    return reduce(lambda a, b: a.union(b), dfs)


def union_by_name(dfs: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union aligned by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), dfs)


def pair_with_values(df: DataFrame, name: str, values: Sequence[Column]) -> DataFrame:
    """Every row paired with every value of a short literal list, as column ``name``.

    This is the cross product with a small probe list, written as a generator
    over each row: the table is read once, nothing is shuffled or broadcast,
    and the output grows only by the length of ``values``.
    """
    if not values:
        return df.withColumn(name, F.lit(None)).limit(0)
    return df.withColumn(name, F.explode(F.array(*values)))


def replicate(df: DataFrame, copies: int) -> DataFrame:
    """``copies`` copies of every row from a single scan.

    A generator expands each row in place, so the source is read once and no
    shuffle or union of ``copies`` scans is needed.
    """
    if copies < 0:
        raise ValueError("copies must not be negative")
    marker = "__copy"
    return df.withColumn(marker, F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop(marker) if copies else df.limit(0)
