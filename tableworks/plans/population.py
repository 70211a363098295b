"""Population by country (in millions): thresholds, change from 1980 to 2010, clean-up.

Input columns: ``geo`` and one double column per year, ``yr1980`` ...
``yr2010``.  Year columns are picked by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.columns import scaled_change
from tableworks.operators.shape import exclude_values, top_k
from tableworks.operators.views import share_view
from tableworks.sources.files import read_table

# Rows of the population table that are regional totals, not countries.
REGIONAL_TOTALS = (
    "World",
    "Africa",
    "North America",
    "Central & South America",
    "Europe",
    "Eurasia",
    "Middle East",
    "Asia & Oceania",
)

THRESHOLD_COLUMNS = ("geo", "yr1980", "yr1981", "yr2010")
CHANGE_COLUMNS = ("geo", "yr1980", "yr2010", "evolution")


def smallest_populations(pop: DataFrame, threshold: float = 1, above: bool = False, k: int = 5) -> DataFrame:
    """The ``k`` smallest 1980 populations strictly below (or above) ``threshold``.

    Ties are broken by ``geo`` with null first; a null ``yr1980`` never qualifies.
    """
    y = F.col("yr1980")
    cond = (y > F.lit(float(threshold))) if above else (y < F.lit(float(threshold)))
    return top_k(
        pop.filter(cond).select(*THRESHOLD_COLUMNS),
        [y.asc(), F.col("geo").asc_nulls_first()],
        k,
    )


# The query a second session runs against the shared view {view}.
SMALLEST_ABOVE_SPARK_SQL = """
SELECT geo, yr1980, yr1981, yr2010 FROM {view}
WHERE yr1980 > {threshold}
ORDER BY yr1980 ASC, geo ASC NULLS FIRST
LIMIT {k}
"""


def smallest_populations_shared(
    spark: SparkSession, pop: DataFrame, threshold: float = 1, k: int = 5, view: str = "population"
) -> DataFrame:
    """Publish ``pop`` application-wide, then query it from a new session by its global name.

    The second session shares the cluster and cached data but none of the
    first session's local views or settings.
    """
    qualified = share_view(pop, view)
    other = spark.newSession()
    return other.sql(SMALLEST_ABOVE_SPARK_SQL.format(view=qualified, threshold=float(threshold), k=int(k)))


def with_evolution(pop: DataFrame) -> DataFrame:
    """Add ``evolution = round((yr2010 - yr1980) * 1e6)``, halves away from zero."""
    return pop.withColumn("evolution", scaled_change("yr2010", "yr1980", 1_000_000, rounded=True))


def population_change(pop: DataFrame, direction: str, k: int = 25) -> DataFrame:
    """The ``k`` rows that shrank most (``"shrinking"``) or grew most (``"growing"``).

    Shrinking keeps ``evolution <= 0``, smallest first; growing keeps
    ``evolution > 999,999``, largest first.  Ties go by ``geo``; rows with a
    null ``geo`` or ``evolution`` never qualify.
    """
    ev = with_evolution(pop).filter(F.col("geo").isNotNull())
    evo = F.col("evolution")
    if direction == "shrinking":
        kept, order = ev.filter(evo <= 0), [evo.asc(), F.col("geo").asc()]
    elif direction == "growing":
        kept, order = ev.filter(evo > 999_999), [evo.desc(), F.col("geo").asc()]
    else:
        raise ValueError("direction must be 'shrinking' or 'growing'")
    return top_k(kept.select(*CHANGE_COLUMNS), order, k)


def countries_only(pop: DataFrame, aggregates=REGIONAL_TOTALS) -> DataFrame:
    """Rows with a name that is not a regional total, by 2010 population descending.

    The comparison is exact (``world`` stays); the source is not changed.
    """
    return exclude_values(pop, "geo", aggregates).orderBy(F.col("yr2010").desc_nulls_last())


def _pop(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "population")


def smallest_populations_below_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five smallest 1980 populations below one million."""
    return smallest_populations(_pop(spark, folder), 1, above=False, k=5)


def smallest_populations_above_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five smallest 1980 populations above one million, from a second session."""
    return smallest_populations_shared(spark, _pop(spark, folder), 1, k=5)


def population_shrinking_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 rows that shrank most or did not grow."""
    return population_change(_pop(spark, folder), "shrinking", 25)


def population_growing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 rows that grew most, by more than 999,999 people."""
    return population_change(_pop(spark, folder), "growing", 25)


def countries_only_job(spark: SparkSession, folder: str) -> DataFrame:
    """Countries only, by 2010 population."""
    return countries_only(_pop(spark, folder))


# Reference SQL (DuckDB) over a table named population, for tests.
SMALLEST_BELOW_DUCKDB = """
SELECT geo, yr1980, yr1981, yr2010 FROM population WHERE yr1980 < 1
ORDER BY yr1980, geo NULLS FIRST LIMIT 5
"""
SMALLEST_ABOVE_DUCKDB = """
SELECT geo, yr1980, yr1981, yr2010 FROM population WHERE yr1980 > 1
ORDER BY yr1980, geo NULLS FIRST LIMIT 5
"""
_EVOLUTION_DUCKDB = """
SELECT geo, yr1980, yr2010,
       CAST(sign((yr2010 - yr1980) * 1000000) * floor(abs((yr2010 - yr1980) * 1000000) + 0.5) AS DOUBLE) AS evolution
FROM population WHERE geo IS NOT NULL
"""
POPULATION_SHRINKING_DUCKDB = f"""
SELECT * FROM ({_EVOLUTION_DUCKDB}) WHERE evolution <= 0 ORDER BY evolution, geo LIMIT 25
"""
POPULATION_GROWING_DUCKDB = f"""
SELECT * FROM ({_EVOLUTION_DUCKDB}) WHERE evolution > 999999 ORDER BY evolution DESC, geo LIMIT 25
"""
COUNTRIES_ONLY_DUCKDB = """
SELECT * FROM population WHERE geo IS NOT NULL AND geo NOT IN
  ('World', 'Africa', 'North America', 'Central & South America', 'Europe', 'Eurasia',
   'Middle East', 'Asia & Oceania')
"""
