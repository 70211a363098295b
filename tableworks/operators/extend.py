"""User code: named aggregates and per-row mappers.

These are the slow path.  Prefer the native helpers in
``tableworks.functions``; reach for these only when logic has no built-in
expression or must be callable by name from SQL text.  Python code runs in
Arrow batches, never one row per call across the JVM boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def capped_sum_arrow(cap: int = 3):
    """A vectorised aggregate: the sum of ``least(value, cap)`` per row, 0 when no value is present."""

    def capped(values: pa.Array) -> int:
        if len(values) == 0:
            return 0
        capped_values = pc.min_element_wise(values, pa.scalar(cap, values.type), skip_nulls=False)
        total = pc.sum(capped_values).as_py()
        return int(total or 0)

    return F.arrow_udf(capped, T.LongType())


def register_aggregate(spark: SparkSession, name: str, fn) -> object:
    """Register a grouped aggregate UDF (``arrow_udf``/``pandas_udf``) under ``name``.

    A Python aggregate receives each group whole and cannot pre-aggregate
    before the shuffle, so callers should feed it bounded sub-groups and
    combine the partial results with a native ``sum`` (see
    ``tableworks.plans.purchases.loyalty_points_by_name``).
    """
    return spark.udf.register(name, fn)


def map_records(
    df: DataFrame,
    fn: Callable[[dict], dict | tuple | None],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply ``fn`` to every row and declare the output type.

    ``fn`` receives a row as a dict and returns a dict (or tuple in schema
    order); returning None drops the row.  Rows travel to Python in Arrow
    batches per partition (``mapInArrow``), with exact values and nulls, so the work is spread over all
    tasks; only the per-row call itself is Python.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = to_arrow_schema(out_schema)
        for batch in batches:
            results = [out for out in map(fn, batch.to_pylist()) if out is not None]
            yield pa.RecordBatch.from_pylist([out if isinstance(out, dict) else dict(zip(names, out)) for out in results], schema=kind)

    return df.mapInArrow(run, out_schema)
