"""Top-rated books broken down by language and by year, with a reusable filtered input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.aggregate import group_count
from tableworks.operators.reuse import reuse
from tableworks.sources.files import read_table


def top_rated_breakdown(books: DataFrame, rating: int = 5, reuse_mode: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Filter books with ``rating`` once, then count them by language and by year.

    Returns ``(by_lang, by_year)``, sorted by language ascending and by year
    descending.  ``reuse_mode`` (``cache``, ``checkpoint``, ``lazy``) keeps the
    filtered rows for both counts instead of filtering twice.
    """
    top = reuse(books.filter(F.col("rating") == F.lit(rating)), reuse_mode)
    by_lang = group_count(top, ["lang"]).orderBy(F.col("lang").asc())
    by_year = group_count(top, ["year"]).orderBy(F.col("year").desc())
    return by_lang, by_year


def top_rated_breakdown_job(spark: SparkSession, folder: str, reuse_mode: str | None = None) -> DataFrame:
    """Both counts of ``<folder>/rated_books.parquet`` in one table; ``breakdown`` says which a row belongs to."""
    by_lang, by_year = top_rated_breakdown(read_table(spark, folder, "rated_books"), reuse_mode=reuse_mode)
    return by_lang.selectExpr("'lang' as breakdown", "lang", "cast(null as int) as year", "count").unionByName(
        by_year.selectExpr("'year' as breakdown", "cast(null as string) as lang", "year", "count")
    )


# Reference SQL (DuckDB) over a table named rated_books, for tests.
TOP_RATED_BREAKDOWN_DUCKDB = """
SELECT 'lang' AS breakdown, lang, CAST(NULL AS INTEGER) AS year, count(*) AS count FROM rated_books WHERE rating = 5 GROUP BY lang
UNION ALL
SELECT 'year', NULL, year, count(*) FROM rated_books WHERE rating = 5 GROUP BY year
"""
