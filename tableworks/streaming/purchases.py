"""Continuous purchase jobs: order lines arrive as files; results stay current.

The same DataFrame functions as the batch jobs run on the stream, so batch
and streaming answers agree by construction.  Progress and state live in the
checkpoint folder given by the caller, which must be shared storage.

Lateness: rows may arrive days behind the newest row seen.  No row is ever
dropped for being late.  De-duplication can bound its state with a watermark
(``lateness``), which is only safe above the lateness the feed can show
(``SUGGESTED_LATENESS``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tableworks.functions.columns import epoch_to_wallclock
from tableworks.plans.purchases import COLUMNS, CUSTOMER, loyalty_points, order_statistics
from tableworks.streaming.sinks import BATCH_COLUMN, append_files, latest_rows, start_query, upsert_batches

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("revenue", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
    ]
)
# A watermark delay above the few days of lateness order feeds show.
SUGGESTED_LATENESS = "7 days"


def purchase_stream(
    spark: SparkSession, landing: str, files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Order lines read continuously from files landing in ``landing``, oldest file first."""
    reader = spark.readStream.schema(PURCHASE_SCHEMA).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing)


def start_order_statistics(
    lines: DataFrame, sink: str, checkpoint: str, trigger: str | None = "availableNow", state_partitions: int | None = None
) -> StreamingQuery:
    """Keep per-customer order statistics current in ``sink``."""
    return upsert_batches(order_statistics(lines), sink, checkpoint, trigger, state_partitions=state_partitions)


def start_loyalty_points(
    lines: DataFrame, sink: str, checkpoint: str, trigger: str | None = "availableNow", state_partitions: int | None = None
) -> StreamingQuery:
    """Keep per-customer loyalty points current in ``sink``."""
    return upsert_batches(loyalty_points(lines), sink, checkpoint, trigger, state_partitions=state_partitions)


def customer_results(spark: SparkSession, sink: str, snapshot: str | None = None) -> DataFrame:
    """Current per-customer rows of an order-statistics or loyalty sink (optionally past a snapshot)."""
    return latest_rows(spark, sink, CUSTOMER, snapshot=snapshot)


def hourly_revenue(lines: DataFrame) -> DataFrame:
    """Lines and revenue per UTC hour of event time (``timestamp`` in epoch seconds).

    No row is ever too late: every hour stays in the state, which grows with
    the time span of the feed (24 rows a day), not with its volume.  A
    watermark would let Spark forget old hours, but an update for a forgotten
    hour would then carry only the late rows, so none is set.
    """
    timed = lines.withColumn("event_time", F.timestamp_seconds(F.col("timestamp")))
    counted = timed.groupBy(F.window("event_time", "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast("bigint").alias("revenue")
    )
    return counted.select(
        epoch_to_wallclock(F.unix_seconds(F.col("hour.start"))).alias("hour_start"), "lines", "revenue"
    )


def start_hourly_revenue(
    lines: DataFrame, sink: str, checkpoint: str, trigger: str | None = "availableNow", state_partitions: int | None = None
) -> StreamingQuery:
    """Keep hourly line counts and revenue current in ``sink``."""
    return upsert_batches(hourly_revenue(lines), sink, checkpoint, trigger, state_partitions=state_partitions)


def hourly_results(spark: SparkSession, sink: str) -> DataFrame:
    """Current per-hour rows of an hourly-revenue sink."""
    return latest_rows(spark, sink, ["hour_start"])


def first_copies(lines: DataFrame, lateness: str) -> DataFrame:
    """Each distinct order line once, the first time it arrives, with state bounded by a watermark.

    Repeats carry the same timestamp as their first copy, so keying the
    de-duplication state on event time lets the watermark expire lines older
    than ``lateness``.  A line arriving more than ``lateness`` behind the
    newest event is no longer guaranteed to be handled exactly once, so set it
    only above the lateness the feed can show.
    """
    return (
        lines.withColumn("event_time", F.timestamp_seconds(F.col("timestamp")))
        .withWatermark("event_time", lateness)
        .dropDuplicates([*COLUMNS, "event_time"])
        .select(*COLUMNS)
    )


def line_sightings(lines: DataFrame) -> DataFrame:
    """Per distinct order line, the first and last micro-batch time it was seen.

    A grouped aggregate, so copies of a line are merged inside each task before
    the shuffle: a line repeated by the million costs one partial row per task.
    ``current_timestamp()`` is the micro-batch time, kept in the checkpoint, so
    a replayed batch sees the same value.
    """
    stamped = lines.withColumn("seen", F.current_timestamp())
    return stamped.groupBy(*COLUMNS).agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))


def start_distinct_purchases(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    lateness: str | None = None,
    trigger: str | None = "availableNow",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write each distinct order line once to Parquet files under ``sink``.

    By default every distinct line stays in the state, so a repeat is caught
    however late it comes.  Each micro-batch writes the lines first seen in it
    (first and last sighting in this batch) to ``sink/batch_id=<n>``, replaced
    on replay, so no line is written twice.  With ``lateness`` the watermark
    version (``first_copies``) appends through the file sink instead.
    """
    if lateness:
        return append_files(first_copies(lines, lateness), sink, checkpoint, trigger, state_partitions=state_partitions)

    def write_new(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.filter(F.col("first_seen") == F.col("last_seen")).select(*COLUMNS)
        fresh.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    writer = (
        line_sightings(lines).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_new)
    )
    if trigger in (None, "availableNow"):
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return start_query(lines.sparkSession, writer, state_partitions)


def distinct_results(spark: SparkSession, sink: str) -> DataFrame:
    """The distinct order lines written so far to a ``start_distinct_purchases`` sink."""
    return spark.read.schema(PURCHASE_SCHEMA).parquet(sink).select(*COLUMNS)
