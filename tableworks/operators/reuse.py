"""Reuse of an intermediate result by several consumers, and partition profiles.

``reuse(df, mode)`` covers the four ways a result can feed later steps:

* ``None`` - recompute from the sources for each consumer;
* ``"cache"`` - keep it in executor memory (spilling to disk), lineage kept;
* ``"checkpoint"`` - write it now to the session's shared checkpoint folder
  and cut the lineage, so a lost executor does not recompute the whole chain;
* ``"lazy"`` - as ``"checkpoint"``, but written on the first action.

Checkpoints go to the folder the cluster names in ``spark.checkpoint.dir``
(or ``SparkContext.setCheckpointDir``); never to a machine-local folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.session import checkpoint_root

REUSE_MODES = (None, "cache", "checkpoint", "lazy")


def reuse_cached(df: DataFrame) -> DataFrame:
    """Mark ``df`` for caching; the caller unpersists it when done."""
    return df.cache()


def _require_checkpoint_dir(df: DataFrame) -> None:
    if not checkpoint_root(df.sparkSession):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")


def reuse_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` now to the shared checkpoint folder and cut its lineage."""
    _require_checkpoint_dir(df)
    return df.checkpoint(eager=True)


def reuse_checkpoint_lazy(df: DataFrame) -> DataFrame:
    """As ``reuse_checkpoint``, written on the first action."""
    _require_checkpoint_dir(df)
    return df.checkpoint(eager=False)


def reuse(df: DataFrame, mode: str | None) -> DataFrame:
    """Apply one of the reuse modes in ``REUSE_MODES`` (case-insensitive)."""
    key = mode.lower() if isinstance(mode, str) else mode
    if key in (None, "none", "noop"):
        return df
    if key == "cache":
        return reuse_cached(df)
    if key in ("checkpoint", "eager"):
        return reuse_checkpoint(df)
    if key in ("lazy", "lazy_checkpoint"):
        return reuse_checkpoint_lazy(df)
    raise ValueError(f"unknown reuse mode: {mode!r}")


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition of ``df`` as read: ``partition_id``, ``rows``.

    Counting is a partial aggregate inside each partition, so only one row per
    partition is shuffled.  Empty partitions do not appear.
    """
    return (
        df.select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
