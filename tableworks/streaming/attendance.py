"""Continuous attendance load: raw files of the three layouts become typed rows as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tableworks.plans.attendance import LAYOUT_FIXED_YEAR, load_attendance
from tableworks.sources.files import DISTINCT_EMPTY
from tableworks.streaming.sinks import append_files

RAW_ATTENDANCE_SCHEMA = T.StructType(
    [
        T.StructField("schoolId", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("schoolYear", T.StringType()),
        T.StructField("enrolled", T.IntegerType()),
        T.StructField("present", T.IntegerType()),
        T.StructField("absent", T.IntegerType()),
        T.StructField("released", T.IntegerType()),
        T.StructField("layout", T.StringType()),
    ]
)


def layout_csv_stream(
    spark: SparkSession, layout_folders: dict[str, str], files_per_trigger: int | None = None
) -> DataFrame:
    """Raw attendance rows from header CSV files landing in one folder per layout.

    Each layout's files have their own columns (the newest lacks
    ``schoolYear``); dates stay text here and are parsed per layout by
    ``load_attendance``.
    """
    parts = []
    for layout, folder in layout_folders.items():
        fields = [f for f in RAW_ATTENDANCE_SCHEMA.fields if f.name != "layout"]
        if layout in LAYOUT_FIXED_YEAR:
            fields = [f for f in fields if f.name != "schoolYear"]
        reader = (
            spark.readStream.schema(T.StructType(fields))
            .option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .options(**DISTINCT_EMPTY)
        )
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        df = reader.csv(folder).withColumn("layout", F.lit(layout))
        if layout in LAYOUT_FIXED_YEAR:
            df = df.withColumn("schoolYear", F.lit(None).cast("string"))
        parts.append(df.select(*[f.name for f in RAW_ATTENDANCE_SCHEMA.fields]))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def start_attendance_load(raw: DataFrame, sink: str, checkpoint: str, trigger: str | None = "availableNow") -> StreamingQuery:
    """Append typed attendance rows to Parquet files at ``sink``, exactly once (no state is kept)."""
    return append_files(load_attendance(raw), sink, checkpoint, trigger)


def loaded_attendance(spark: SparkSession, sink: str) -> DataFrame:
    """The typed rows committed so far."""
    return spark.read.parquet(sink)
