"""Jobs that keep published tables up to date and can be run again at any time.

``publish_daily_orders`` keeps order lines by day and reloads single days.
``publish_book_catalog`` publishes sound books and sets faulty ones aside.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.columns import concat_fields, epoch_to_wallclock, parse_short_date
from tableworks.session import shared_folder
from tableworks.sources.files import read_table
from tableworks.sources.partitioned import read_partitioned, replace_partition, write_partitioned

# ---------------------------------------------------------------- orders by day


def with_order_date(purchases: DataFrame) -> DataFrame:
    """Order lines with the UTC day of their own timestamp as ``order_date``, however late they arrive."""
    return purchases.withColumn("order_date", epoch_to_wallclock("timestamp").cast("date"))


def load_all_days(purchases: DataFrame, path: str) -> None:
    """Write all order lines as a new table at ``path``, divided by day."""
    write_partitioned(with_order_date(purchases), path, "order_date")


def load_day(purchases: DataFrame, path: str, day: dt.date) -> None:
    """Replace one day of the table at ``path`` by that day's lines in ``purchases``; other days stay as they are."""
    replace_partition(with_order_date(purchases).filter(F.col("order_date") == day), path, "order_date", day)


def publish_daily_orders(purchases: DataFrame, path: str) -> DataFrame:
    """Publish all days at ``path``, load the newest again as after a correction, and return the table."""
    load_all_days(purchases, path)
    newest = with_order_date(purchases).agg(F.max("order_date")).first()[0]
    if newest is not None:
        load_day(purchases, path, newest)
    return read_partitioned(purchases.sparkSession, path, with_order_date(purchases).schema)


def publish_daily_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines of ``<folder>/purchases.parquet`` as a table by day under the shared checkpoint folder."""
    return publish_daily_orders(read_table(spark, folder, "purchases"), shared_folder(spark, "daily-orders"))


# ---------------------------------------------------------------- book catalogue


class Catalogue(NamedTuple):
    """The published books and the faulty ones, each in a table of its own."""

    published: DataFrame
    quarantine: DataFrame


def publish_book_catalog(books: DataFrame, authors: DataFrame, path: str) -> Catalogue:
    """Publish one row per sound book under ``path``, and keep each faulty one once in a quarantine table.

    A book is faulty if its release date is no real date or if its author
    isn't in ``authors``; a missing date or author is no fault.  Faulty books
    keep their stored values, with ``faults`` naming what is wrong.  Rows with
    the same ``id`` are copies.  Both tables are replaced whole, so another run
    leaves the same rows.
    """
    single = books.groupBy("id").agg(F.min(F.struct("authorId", "title", "releaseDate", "link")).alias("b")).select("id", "b.*")
    known = authors.select(F.col("id").alias("authorId"), F.lit(True).alias("known"), concat_fields(F.col("lname"), F.lit(", "), F.col("fname")).alias("author"))
    released = parse_short_date("releaseDate")
    faults = F.array_compact(
        F.array(
            F.when(F.col("releaseDate").isNotNull() & released.isNull(), F.lit("releaseDate")),
            F.when(F.col("authorId").isNotNull() & F.col("known").isNull(), F.lit("authorId")),
        )
    )
    checked = single.join(known, "authorId", "left").withColumn("faults", faults)
    sound, faulty = F.size("faults") == 0, F.size("faults") > 0
    checked.filter(sound).select("id", "title", released.alias("releaseDate"), "link", "author").write.mode("overwrite").parquet(f"{path}/published")
    checked.filter(faulty).select(*books.columns, "faults").write.mode("overwrite").parquet(f"{path}/quarantine")
    read = books.sparkSession.read.parquet
    return Catalogue(read(f"{path}/published"), read(f"{path}/quarantine"))


def publish_book_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue of ``<folder>/books.parquet``, published under the shared checkpoint folder."""
    path = shared_folder(spark, "book-catalogue")
    return publish_book_catalog(read_table(spark, folder, "books"), read_table(spark, folder, "authors"), path).published


# Reference SQL (DuckDB) over tables named purchases, books and authors, for tests.
DAILY_ORDERS_DUCKDB = "SELECT *, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS order_date FROM purchases"

_CHECKED_BOOKS_DUCKDB = r"""
WITH single AS (SELECT DISTINCT ON (id) * FROM books),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(releaseDate, '([0-9]{1,2})/([0-9]{1,2})/([0-9]+)') THEN string_split(releaseDate, '/') END AS d FROM single),
typed AS (
  SELECT *, try(make_date(
    CASE WHEN length(d[3]) = 2 THEN 1950 + ((CAST(d[3] AS BIGINT) - 1950) % 100 + 100) % 100 ELSE CAST(d[3] AS BIGINT) END,
    CAST(d[1] AS BIGINT), CAST(d[2] AS BIGINT))) AS released FROM dated),
checked AS (
  SELECT t.id, title, t.releaseDate, released, link, t.authorId, lname || ', ' || fname AS author,
         (releaseDate IS NOT NULL AND released IS NULL) OR (t.authorId IS NOT NULL AND a.id IS NULL) AS faulty
  FROM typed t LEFT JOIN authors a ON t.authorId = a.id)
"""
BOOK_CATALOG_DUCKDB = _CHECKED_BOOKS_DUCKDB + "SELECT id, title, released AS releaseDate, link, author FROM checked WHERE NOT faulty"
BOOK_QUARANTINE_DUCKDB = _CHECKED_BOOKS_DUCKDB + "SELECT id, authorId, title, releaseDate, link FROM checked WHERE faulty"
