"""Grouped statistics.

All aggregates here are Spark built-ins, so they run as a partial aggregate on
each input partition before the shuffle (map-side combine).  A group that
holds a third of all rows therefore sends one partial row per partition, not
its rows, across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableworks.functions.columns import ColumnOrName, _col


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def best_of_group(value: ColumnOrName, rank_key: ColumnOrName, tiebreak: ColumnOrName) -> Column:
    """Aggregate: ``value`` from the row with the highest ``rank_key``.

    Null rank keys count lowest; ties go to the smallest ``tiebreak``.  This is
    a single ``min_by`` over a struct, so it needs no sort of the group.
    """
    key = _col(rank_key)
    order = F.struct(
        F.when(key.isNull(), F.lit(1)).otherwise(F.lit(0)).alias("missing"),
        (-key.cast("double")).alias("rank"),
        _col(tiebreak).alias("tiebreak"),
    )
    return F.min_by(_col(value), order)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication; nulls equal nulls."""
    return df.distinct()


def capped_sum(c: ColumnOrName, cap: int = 3) -> Column:
    """Aggregate: the sum of ``least(value, cap)`` per row.

    The cap applies to each row, not to the total; nulls earn nothing,
    negative values count as they are, and a group without a non-null value
    gives 0.
    """
    col = _col(c)
    capped = F.when(col.isNotNull(), F.least(col, F.lit(cap)))
    return F.coalesce(F.sum(capped), F.lit(0)).cast("bigint")


def hit_ratio(df: DataFrame, predicate: Column, scale: float = 1.0) -> DataFrame:
    """One row: ``hits`` (rows where the predicate is true), ``total`` and ``scale * hits / total``.

    A null predicate is not a hit but still counts in the total.
    """
    counted = df.agg(
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("hits"),
        F.count(F.lit(1)).alias("total"),
    )
    return counted.withColumn(
        "ratio", F.try_divide(F.col("hits").cast("double"), F.col("total").cast("double")) * F.lit(float(scale))
    )


def gap_to_max(df: DataFrame, column: str, name: str = "delta", peak_name: str | None = None) -> DataFrame:
    """Add ``max(column) - column`` over the whole table.

    The maximum is a scalar subquery: Spark computes it once as its own small
    job and hands the single value to every task, so no row moves to a
    single partition and no join is needed.
    """
    peak = df.agg(F.max(column)).scalar()
    out = df.withColumn(name, peak - F.col(column))
    if peak_name:
        out = out.withColumn(peak_name, F.col(column) == peak)
    return out
