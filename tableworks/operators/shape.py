"""Filters, samples, top-k and previews."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.functions.columns import shorten, unit_hash


def quote(name: str) -> str:
    """Backtick-quote a column name that may hold dots, spaces or symbols."""
    return "`" + name.replace("`", "``") + "`"


def exclude_values(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Remove rows whose key is null or exactly one of ``values``; the source is unchanged."""
    c = F.col(quote(column))
    return df.filter(c.isNotNull() & ~c.isin(list(values)))


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str | None = None) -> DataFrame:
    """Bernoulli sample without replacement.

    With ``key``, a row is kept when ``unit_hash(key, seed) < fraction``: the
    same rows come out whatever the partitioning, and a smaller fraction gives
    a subset.  Without it, Spark's seeded sampler is used.
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.filter(unit_hash(F.col(quote(key)), seed) < F.lit(float(fraction)))


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    ``orderBy`` next to ``limit`` plans as a per-partition top-k followed by a
    merge of ``k`` rows per partition, never a full sort.  Give a unique
    tiebreak in ``order`` for a deterministic result.
    """
    return df.orderBy(*order).limit(k)


def peak_row(df: DataFrame, column: str, tiebreak: Sequence[Column | str]) -> DataFrame:
    """The single row holding the maximum of ``column``."""
    return top_k(df, [F.col(quote(column)).desc_nulls_last(), *tiebreak], 1)


def preview(df: DataFrame, n: int = 20, truncate: int = 20, order: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows (in ``order`` when given) with long text cells shortened.

    Text longer than ``truncate`` characters keeps its first ``truncate - 3``
    characters followed by ``...``; other types are unchanged.
    """
    rows = top_k(df, order, n) if order else df.limit(n)
    cols = []
    for field in df.schema.fields:
        c = F.col(quote(field.name))
        if isinstance(field.dataType, T.StringType):
            c = shorten(c, truncate)
        cols.append(c.alias(field.name))
    return rows.select(*cols)
