"""Exactly-once sinks for continuous jobs.

Two patterns, both safe to stop and restart from the checkpoint (the
de-duplication job in ``streaming.purchases`` uses the per-batch folders of
the second one for the lines first seen in each batch):

* ``append_files`` - rows that never change once emitted (parsed records,
  first copies of rows) go to Parquet files through Spark's file sink, whose
  commit log makes each micro-batch visible exactly once.
* ``upsert_batches`` - running aggregates in ``update`` mode.  Each
  micro-batch writes the rows whose value changed into its own folder
  ``batch_id=<n>``, replacing that folder if the batch is replayed after a
  failure, so a replay never double counts.  ``latest_rows`` reads the
  current value of every key: the row from the highest batch.  Only changed
  keys are written per batch, so the cost of a batch follows the data that
  arrived, not the size of the result table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the stored rows would look up every key a second time when it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _trigger(writer, trigger: str | None):
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_query(spark: SparkSession, writer, state_partitions: int | None = None, path: str | None = None) -> StreamingQuery:
    """Start ``writer``; a new checkpoint gets ``state_partitions`` state-store partitions.

    State lives in RocksDB, on the executors' disks, so it may outgrow their
    memory.  Its rows aren't counted, so progress reports give no total.  A
    streaming query copies the session's settings when it starts and a
    checkpoint keeps its store and partition count for every restart, so all
    are set only around ``start`` and the session is left as it was.  Size the
    partitions to the state (distinct keys), not to the session's batch-job
    default.
    """
    settings = dict(STATE_SETTINGS)
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start(path) if path else writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def append_files(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: str | None = "availableNow",
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append the stream's rows to Parquet files at ``sink``, exactly once."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    return start_query(stream.sparkSession, _trigger(writer, trigger), state_partitions, sink)


def upsert_batches(
    aggregate: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: str | None = "availableNow",
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in update mode; each batch's changed rows land in ``sink/batch_id=<n>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    writer = (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if name:
        writer = writer.queryName(name)
    return start_query(aggregate.sparkSession, _trigger(writer, trigger), state_partitions)


def _newest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    newest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values], F.col(BATCH_COLUMN)), F.col(BATCH_COLUMN)).alias("__row")
    )
    return newest.select(*keys, *[F.col("__row").getField(c).alias(c) for c in [*values, BATCH_COLUMN]])


def latest_rows(
    spark: SparkSession, sink: str, keys: Sequence[str], schema=None, snapshot: str | None = None
) -> DataFrame:
    """The current row of every key in an ``upsert_batches`` sink (from its highest batch).

    With ``snapshot`` (written by ``snapshot_latest``), only batches newer
    than the snapshot are read from the sink and combined with it, so the read
    cost follows the data since the snapshot, not the whole history.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    rows = reader.parquet(sink)
    if snapshot:
        snap = spark.read.parquet(snapshot)
        covered = snap.agg(F.max(BATCH_COLUMN)).scalar()
        rows = rows.filter(F.col(BATCH_COLUMN) > covered).unionByName(snap.select(*rows.columns))
    return _newest_per_key(rows, keys).drop(BATCH_COLUMN)


def snapshot_latest(spark: SparkSession, sink: str, keys: Sequence[str], target: str, snapshot: str | None = None) -> None:
    """Write the current row of every key to a new folder ``target``.

    Each row keeps the batch it came from, so later reads combine the snapshot
    with newer batches only (``latest_rows(..., snapshot=target)``).  A
    previous snapshot can be folded in the same way.  Old batch folders are
    left in place; retiring them is a storage policy of the deployment.
    """
    reader_rows = spark.read.parquet(sink)
    if snapshot:
        snap = spark.read.parquet(snapshot)
        covered = snap.agg(F.max(BATCH_COLUMN)).scalar()
        reader_rows = reader_rows.filter(F.col(BATCH_COLUMN) > covered).unionByName(snap.select(*reader_rows.columns))
    _newest_per_key(reader_rows, keys).write.mode("errorifexists").parquet(target)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with the ``availableNow`` trigger and surface its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
