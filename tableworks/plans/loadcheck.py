"""Load check: the row count of every raw table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.combine import union_all
from tableworks.sources.files import read_table

RAW_TABLES = (
    "purchases", "attendance", "cities", "books", "authors", "venue_hours", "venues_flat",
    "venues_nested", "campuses", "census", "zip_county", "population",
)


def table_row_counts(spark: SparkSession, folder: str, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """One row per table: ``table_name`` (lower case) and ``rows``, every row counted.

    Each count reads only Parquet footers where it can; the counts run as one
    job over the union of per-table aggregates.
    """
    counts = [
        read_table(spark, folder, t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t.lower()).alias("table_name"), F.col("rows")
        )
        for t in tables
    ]
    return union_all(counts)


def table_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw tables in ``folder``."""
    return table_row_counts(spark, folder)


# Reference SQL (DuckDB) over the raw tables, for tests.
TABLE_ROW_COUNTS_DUCKDB = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in RAW_TABLES
)
