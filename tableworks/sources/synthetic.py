"""Small inline tables and a distributed generator of rated book records.

``generate_books`` builds every field from a hash of ``(seed, row id,
field)``, so each partition of ``spark.range`` generates its own rows: the
output does not depend on the partitioning and nothing is built on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Word lists for generated titles and author names (our own).
ARTICLES = ("The", "A", "One", "Our", "That")
ADJECTIVES = ("Silent", "Golden", "Hidden", "Last", "Winter", "Broken", "Bright", "Northern", "Quiet", "Lost")
NOUNS = ("River", "Garden", "Letter", "Harbor", "Mountain", "Clock", "Voyage", "Lantern", "Orchard", "Bridge", "Island", "Song")
FIRST_NAMES = ("Alex", "Maria", "Jonas", "Lea", "Omar", "Ines", "Kai", "Nora", "Tomas", "Yara", "Sven", "Lucia")
LAST_NAMES = ("Berg", "Costa", "Duval", "Engel", "Ferreira", "Greco", "Hansen", "Ibarra", "Keller", "Moreau", "Novak", "Rossi")
# Language codes of generated books.
LANGUAGES = ("fr", "en", "es", "de", "it", "pt")

RATED_BOOK_SCHEMA = "name string, title string, rating int, year int, lang string"


def from_values(spark: SparkSession, rows: Iterable, schema: T.StructType | str) -> DataFrame:
    """A small lookup or probe table from literal rows and a declared schema."""
    return spark.createDataFrame(list(rows), schema)


def _draw(seed: int, field: str, size: int) -> Column:
    """A reproducible integer in [0, size) for each row id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)), F.lit(size)).cast("int")


def _pick(words: tuple[str, ...], seed: int, field: str) -> Column:
    return F.get(F.array(*[F.lit(w) for w in words]), _draw(seed, field, len(words)))


def generate_books(spark: SparkSession, n: int, seed: int = 0, base_year: int = 2024, partitions: int | None = None) -> DataFrame:
    """``n`` rated book records: ``name, title, rating, year, lang``.

    Rating is uniform on 3..5, year on ``base_year - 24 .. base_year``, language
    on six codes; the title is an article, an optional adjective and a noun.
    """
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    adjective = F.when(_draw(seed, "has_adj", 2) == 1, F.concat(_pick(ADJECTIVES, seed, "adj"), F.lit(" "))).otherwise(F.lit(""))
    return ids.select(
        F.concat(_pick(FIRST_NAMES, seed, "first"), F.lit(" "), _pick(LAST_NAMES, seed, "last")).alias("name"),
        F.concat(_pick(ARTICLES, seed, "article"), F.lit(" "), adjective, _pick(NOUNS, seed, "noun")).alias("title"),
        (F.lit(3) + _draw(seed, "rating", 3)).alias("rating"),
        (F.lit(base_year - 24) + _draw(seed, "year", 25)).alias("year"),
        _pick(LANGUAGES, seed, "lang").alias("lang"),
    )
