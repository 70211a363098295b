"""County population estimates, and higher-education institutions by county.

Census input: ``geo_id``, ``geo_id2`` (state code * 1000 + county code),
``geo_display_label`` (``County, State``), ``rescen42010`` (the 2010 count),
``resbase42010`` and the yearly estimates ``respop72010`` ... ``respop72017``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.columns import last_token, ratio, split_code, split_item
from tableworks.operators.shape import top_k
from tableworks.sources.files import read_table

GROWTH_COLUMNS = ("stateId", "countyId", "county", "state", "diff", "growth")


def county_growth(census: DataFrame) -> DataFrame:
    """One row per county: ids split from the code, names split from the label, 2010 gap, growth.

    ``diff`` is the 2010 estimate minus the count; ``growth`` the 2017 minus
    the 2010 estimate; each is null when an operand is null.
    """
    code = split_code("geo_id2", 1000)
    return census.select(
        code.getField("quotient").alias("stateId"),
        code.getField("remainder").alias("countyId"),
        split_item("geo_display_label", ", ", 0).alias("county"),
        split_item("geo_display_label", ", ", 1).alias("state"),
        (F.col("respop72010") - F.col("rescen42010")).alias("diff"),
        (F.col("respop72017") - F.col("respop72010")).alias("growth"),
    )


def county_growth_ranked(census: DataFrame, descending: bool = True) -> DataFrame:
    """``county_growth`` sorted by growth (nulls last), ties by state and county id."""
    g = F.col("growth")
    return county_growth(census).orderBy(
        g.desc_nulls_last() if descending else g.asc_nulls_last(), "stateId", "countyId"
    )


def county_growth_extremes(census: DataFrame, k: int = 5, largest: bool = True) -> DataFrame:
    """The ``k`` counties with the largest (or smallest) growth; null growth left out."""
    g = F.col("growth")
    rows = county_growth(census).filter(g.isNotNull())
    return top_k(rows, [g.desc() if largest else g.asc(), F.col("stateId"), F.col("countyId")], k)


def zip_of_address(address) -> F.Column:
    """The ZIP code ending an address: last blank-separated word, cut at ``-``, as an integer.

    ``02139-4307`` gives 2139; a word that is not a number gives null.
    """
    word = last_token(address, " ")
    return F.split_part(word, F.lit("-"), F.lit(1)).try_cast("int")


def institutions_by_county(campuses: DataFrame, crosswalk: DataFrame, census: DataFrame) -> DataFrame:
    """Institutions with the counties of their ZIP code and those counties' 2017 population.

    Campuses with ``LocationType = 'Institution'`` pair with every crosswalk row
    of their ZIP (inner), then look up the census county (left, so a county
    missing from the census gives nulls).  The result lists distinct
    ``(location, zip, county, pop2017)`` rows.  The crosswalk and the census
    are reference tables; Spark broadcasts them when their real sizes allow.
    """
    inst = campuses.filter(F.col("LocationType") == "Institution").select(
        F.col("LocationName").alias("location"), zip_of_address(F.col("Address")).alias("zip")
    )
    zips = crosswalk.select(F.col("zip"), F.col("county").alias("county_code"))
    paired = inst.filter(F.col("zip").isNotNull()).join(zips, "zip")
    counties = census.select(
        F.col("geo_id2").alias("county_code"),
        F.col("geo_display_label").alias("county"),
        F.col("respop72017").alias("pop2017"),
    )
    full = paired.join(counties, "county_code", "left")
    return full.select("location", "zip", "county", "pop2017").distinct()


def institutions_per_county(campuses: DataFrame, crosswalk: DataFrame, census: DataFrame) -> DataFrame:
    """Per census county: distinct institutions whose ZIP lies in it, and institutions per 100,000 people.

    Built on ``institutions_by_county``; campuses whose county is missing from
    the census are left out.  The distinct count runs as two partial
    aggregates, so a county holding most campuses is still combined per task.
    """
    listed = institutions_by_county(campuses, crosswalk, census).filter(F.col("county").isNotNull())
    counted = listed.groupBy("county", "pop2017").agg(F.count_distinct("location").alias("institutions"))
    return counted.withColumn("per_100k", ratio("institutions", "pop2017", 100_000))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def county_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-county growth, presented by growth descending."""
    return county_growth_ranked(_table(spark, folder, "census"), descending=True)


def county_growth_top_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five counties that grew most."""
    return county_growth_extremes(_table(spark, folder, "census"), 5, largest=True)


def county_growth_bottom_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five counties that shrank most or grew least."""
    return county_growth_extremes(_table(spark, folder, "census"), 5, largest=False)


def institutions_per_county_job(spark: SparkSession, folder: str) -> DataFrame:
    """Institutions per county and per 100,000 people."""
    return institutions_per_county(
        _table(spark, folder, "campuses"), _table(spark, folder, "zip_county"), _table(spark, folder, "census")
    )


def institutions_by_county_job(spark: SparkSession, folder: str) -> DataFrame:
    """Institutions by county with 2017 population."""
    return institutions_by_county(
        _table(spark, folder, "campuses"), _table(spark, folder, "zip_county"), _table(spark, folder, "census")
    )


# Reference SQL (DuckDB) over tables named as in the folder, for tests.
COUNTY_GROWTH_DUCKDB = """
SELECT CAST(trunc(geo_id2 / 1000) AS INTEGER) AS stateId, CAST(geo_id2 % 1000 AS INTEGER) AS countyId,
       string_split(geo_display_label, ', ')[1] AS county,
       string_split(geo_display_label, ', ')[2] AS state,
       respop72010 - rescen42010 AS diff, respop72017 - respop72010 AS growth
FROM census
"""
COUNTY_GROWTH_TOP_DUCKDB = f"""
SELECT * FROM ({COUNTY_GROWTH_DUCKDB}) WHERE growth IS NOT NULL
ORDER BY growth DESC, stateId, countyId LIMIT 5
"""
COUNTY_GROWTH_BOTTOM_DUCKDB = f"""
SELECT * FROM ({COUNTY_GROWTH_DUCKDB}) WHERE growth IS NOT NULL
ORDER BY growth ASC, stateId, countyId LIMIT 5
"""
INSTITUTIONS_BY_COUNTY_DUCKDB = """
WITH inst AS (
  SELECT LocationName AS location,
         TRY_CAST(split_part(string_split(Address, ' ')[-1], '-', 1) AS INTEGER) AS zip
  FROM campuses WHERE LocationType = 'Institution')
SELECT DISTINCT i.location, z.zip, c.geo_display_label AS county, c.respop72017 AS pop2017
FROM inst i JOIN zip_county z ON i.zip = z.zip
LEFT JOIN census c ON c.geo_id2 = z.county
"""

INSTITUTIONS_PER_COUNTY_DUCKDB = f"""
SELECT county, pop2017, CAST(count(DISTINCT location) AS BIGINT) AS institutions,
       CASE WHEN pop2017 IS NULL OR pop2017 = 0 THEN NULL
            ELSE CAST(count(DISTINCT location) AS DOUBLE) / pop2017 * 100000 END AS per_100k
FROM ({INSTITUTIONS_BY_COUNTY_DUCKDB}) WHERE county IS NOT NULL
GROUP BY county, pop2017
"""
