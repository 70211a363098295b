"""Tables on shared storage whose partitions can be loaded again one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_partitioned(rows: DataFrame, path: str, column: str, files_each: int = 8) -> None:
    """Write ``rows`` as a new Parquet table at ``path``, divided by the values of ``column``.

    Each value's rows are dealt over up to ``files_each`` tasks, so a value
    that most rows share is no hot spot and a rare one makes few files.
    """
    rows.repartition(column, F.floor(F.rand(1) * files_each)).write.partitionBy(column).parquet(path)


def replace_partition(rows: DataFrame, path: str, column: str, value: object) -> None:
    """Make ``rows`` the whole content of the partition where ``column`` is ``value``.

    ``rows`` has the table's columns and only that value in ``column``.  New
    files are complete before the old ones go; other partitions aren't
    touched.  Doing it again changes nothing.  No rows empty the partition.
    """
    if rows.filter(~F.col(column).eqNullSafe(F.lit(value))).limit(1).count():
        raise ValueError(f"rows outside the partition {column}={value}")
    if rows.isEmpty():
        rows.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")
    else:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, its columns in the order of ``schema``."""
    return spark.read.schema(schema).parquet(path).select([F.col(f"`{c}`") for c in schema.names])
