"""Where jobs may write intermediate files.

Jobs that cut lineage or keep streaming progress must write to storage that
every executor can reach.  The cluster names that place in
``spark.checkpoint.dir``; this module reads it from the session and never
invents a machine-local folder.  A session that names none uses a folder in its
warehouse, which all executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; where the session names none, one in its warehouse, set from now on."""
    root = checkpoint_root(spark)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and written as a table under the shared checkpoint folder.

    Later steps read its files, so they neither repeat the work nor depend on
    the executors that did it.  Columnar files take far less room than a
    checkpoint of rows.  Like checkpoints, they stay until that folder is
    cleaned, because results may still be read from them.
    """
    path = shared_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
