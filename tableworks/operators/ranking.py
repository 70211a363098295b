"""Global ranks without moving every row into one partition.

``rank() OVER (ORDER BY x)`` without a partition key makes Spark gather the
whole table into a single task.  Here the rank of a value is computed as one
plus the number of rows ordered strictly before it:

1. Cut each ranked column's range into buckets at approximate quantiles (one
   job for all columns).  Only the ``buckets - 1`` cut points per column reach
   the driver, never the rows.
2. Count rows per bucket (one more job for all columns, partial aggregation),
   giving each bucket's offset: the rows in earlier buckets.
3. Count rows per distinct value (one aggregate for all columns); within each
   bucket, a window partitioned by column and bucket sums the counts of
   smaller values.  Rank = 1 + offset + that sum.
4. Join the rank of each distinct value back to the rows.

The rows are written to shared storage once, before anything else.  All steps
read the same values from there, so a value that depends on the order of
summing cannot differ between them, and its source is computed only once.

Ties share the smaller rank and nulls rank after every value, as in
``rank()`` with ``NULLS LAST``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableworks.session import durable

# Ranges that a ranked column is cut into; each row is compared with every cut.
BUCKETS = 256


def _bucket(value: Column, cuts: list[float], descending: bool) -> Column:
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(c) for c in cuts])
    if descending:
        return F.size(F.filter(arr, lambda c: c > value))
    return F.size(F.filter(arr, lambda c: c < value))


def rank_columns(
    df: DataFrame,
    specs: Sequence[tuple[str, str, bool]],
    buckets: int = BUCKETS,
) -> DataFrame:
    """Add one rank column per ``(column, name, descending)`` spec (1 = first)."""
    if not specs:
        return df
    df = durable(df)
    buckets = max(1, buckets)
    probs = [i / buckets for i in range(1, buckets)]
    doubles = [F.col(f"`{c}`").cast("double") for c, _, _ in specs]

    if probs:
        numeric = df.select(*[d.alias(f"__q{i}") for i, d in enumerate(doubles)])
        found = numeric.approxQuantile([f"__q{i}" for i in range(len(specs))], probs, 0.001)
    else:
        found = [[] for _ in specs]
    cuts = []
    for (_, _, desc), cut in zip(specs, found):
        unique = sorted(set(cut), reverse=desc)
        cuts.append(unique)

    tags = F.array(
        *[
            F.struct(F.lit(i).alias("c"), _bucket(d, cuts[i], specs[i][2]).alias("b"), d.isNotNull().alias("ok"))
            for i, d in enumerate(doubles)
        ]
    )
    per_bucket = (
        df.select(F.explode(tags).alias("t"))
        .filter(F.col("t.ok"))
        .groupBy(F.col("t.c").alias("c"), F.col("t.b").alias("b"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    totals = {(r["c"], r["b"]): r["n"] for r in per_bucket}

    # One aggregate and one window serve every spec: each row contributes one
    # element per spec, carrying that spec's value in its own typed field.
    fields = [f"__v{i}" for i in range(len(specs))]
    types = [df.select(F.col(f"`{c}`")).schema.fields[0].dataType for c, _, _ in specs]
    elements = []
    for i, (column, _, desc) in enumerate(specs):
        values = [
            (F.col(f"`{column}`") if j == i else F.lit(None).cast(types[j])).alias(fields[j])
            for j in range(len(specs))
        ]
        elements.append(F.struct(F.lit(i).alias("__c"), _bucket(doubles[i], cuts[i], desc).alias("__b"), *values))
    present = F.col(fields[0]).isNotNull()
    for f in fields[1:]:
        present = present | F.col(f).isNotNull()
    counts = (
        df.select(F.explode(F.array(*elements)).alias("__t"))
        .select("__t.*")
        .filter(present)
        .groupBy("__c", "__b", *fields)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    offsets, null_ranks = [], []
    for i in range(len(specs)):
        per_bucket, running = [], 0
        for b in range(len(cuts[i]) + 1):
            per_bucket.append(running)
            running += totals.get((i, b), 0)
        offsets.append(per_bucket)
        null_ranks.append(running + 1)
    order = [F.col(f).desc() if specs[j][2] else F.col(f).asc() for j, f in enumerate(fields)]
    before = Window.partitionBy("__c", "__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.get(F.get(F.array(*[F.array(*[F.lit(o) for o in per]) for per in offsets]), F.col("__c")), F.col("__b"))
    ranks = counts.select(
        "__c", *fields, (F.lit(1) + offset + F.coalesce(F.sum("__n").over(before), F.lit(0))).cast("int").alias("__r")
    )

    out = df
    for i, (column, name, _) in enumerate(specs):
        value = F.col(f"`{column}`")
        mine = ranks.filter(F.col("__c") == i).select(F.col(fields[i]).alias("__v"), "__r")
        out = (
            out.join(mine, value == F.col("__v"), "left")
            .withColumn(name, F.when(value.isNull(), F.lit(null_ranks[i]).cast("int")).otherwise(F.col("__r")))
            .drop("__v", "__r")
        )
    return out


def rank_column(
    df: DataFrame, column: str, name: str, descending: bool = False, buckets: int = BUCKETS
) -> DataFrame:
    """Add ``name``: the rank of ``column`` over the whole table (1 = first)."""
    return rank_columns(df, [(column, name, descending)], buckets)
