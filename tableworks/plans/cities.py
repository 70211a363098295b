"""Municipal statistics totalled per state, and state rankings by density of services.

City rows hold counts as integers, ``GDP`` and ``AREA`` as text with a
decimal comma, and a ``CAPITAL`` flag.  States are few, but cities are many
and one state may hold a large share of them: the totals are one native
aggregate with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.functions.columns import fill_null, parse_decimal_comma, ratio, truncated_rate
from tableworks.operators.aggregate import best_of_group
from tableworks.operators.ranking import rank_columns
from tableworks.operators.reuse import reuse
from tableworks.sources.files import read_table

ECONOMY_COLUMNS = (
    "STATE", "capital", "pop_brazil", "pop_foreign", "pop_2016", "gdp_2016", "area",
    "post_offices_ct", "wal_mart_ct", "mc_donalds_ct", "cars_ct", "moto_ct", "agr_area",
    "agr_prod", "hotels_ct", "beds_ct", "gdp_capita",
)


def state_economy(cities: DataFrame, reuse_mode: str | None = None) -> DataFrame:
    """Clean city rows and total them per state, with the capital and GDP per capita.

    ``GDP`` and ``AREA`` become numbers after replacing ``,`` with ``.`` (text
    still not a number is null).  Sums skip nulls, except the store counts,
    where null counts as 0.  ``capital`` is the city with the highest
    ``CAPITAL`` flag (null lowest, ties by smallest name).  ``reuse_mode``
    materialises the result (``cache``, ``checkpoint`` or ``lazy``) for
    several consumers.
    """
    totals = cities.groupBy("STATE").agg(
        best_of_group("CITY", "CAPITAL", "CITY").alias("capital"),
        F.sum("IBGE_RES_POP_BRAS").cast("bigint").alias("pop_brazil"),
        F.sum("IBGE_RES_POP_ESTR").cast("bigint").alias("pop_foreign"),
        F.sum("POP_GDP").cast("bigint").alias("pop_2016"),
        F.sum(parse_decimal_comma("GDP")).alias("gdp_2016"),
        F.sum(parse_decimal_comma("AREA")).alias("area"),
        F.sum("POST_OFFICES").cast("bigint").alias("post_offices_ct"),
        F.sum(fill_null("WAL_MART", 0)).cast("bigint").alias("wal_mart_ct"),
        F.sum(fill_null("MAC", 0)).cast("bigint").alias("mc_donalds_ct"),
        F.sum("Cars").cast("bigint").alias("cars_ct"),
        F.sum("Motorcycles").cast("bigint").alias("moto_ct"),
        (F.sum("IBGE_PLANTED_AREA") / F.lit(100.0)).alias("agr_area"),
        F.sum("IBGE_CROP_PRODUCTION").cast("bigint").alias("agr_prod"),
        F.sum("HOTELS").cast("bigint").alias("hotels_ct"),
        F.sum("BEDS").cast("bigint").alias("beds_ct"),
    )
    out = totals.withColumn("gdp_capita", ratio("gdp_2016", "pop_2016", 1000)).select(*ECONOMY_COLUMNS)
    return reuse(out, reuse_mode)


def state_rankings_by_year(city_years: DataFrame) -> DataFrame:
    """Rank the states of each year as ``state_rankings`` does, from city rows that carry a ``YEAR``.

    Only totals, one row per state and year, reach the windows.
    """
    totals = city_years.groupBy("YEAR", "STATE").agg(
        F.sum("POP_GDP").cast("bigint").alias("population"),
        F.sum(fill_null("WAL_MART", 0)).cast("bigint").alias("stores"),
        F.sum("POST_OFFICES").cast("bigint").alias("offices"),
        F.sum(parse_decimal_comma("AREA")).alias("area"),
    )
    states = totals.select(
        "YEAR",
        "STATE",
        "population",
        truncated_rate("stores", "population", 1_000_000).alias("walmart_1m_inh"),
        truncated_rate("offices", "population", 1_000_000).alias("post_office_1m_inh"),
        truncated_rate("offices", "area", 100_000).alias("post_office_100k_km2"),
    )
    ranks = {
        "rank_pop": "population",
        "rank_walmart": "walmart_1m_inh",
        "rank_post_pop": "post_office_1m_inh",
        "rank_post_area": "post_office_100k_km2",
    }
    return states.withColumns(
        {name: F.rank().over(Window.partitionBy("YEAR").orderBy(F.desc_nulls_last(value))) for name, value in ranks.items()}
    )


def state_rankings(states: DataFrame) -> DataFrame:
    """Rank states by population and by three service rates, all descending.

    ``states`` comes from ``state_economy``.  Rates are truncated to two
    decimals: Walmart stores and post offices per million people, post offices
    per 100,000 km².  Rank 1 is the largest; ties share a rank; nulls rank last.
    """
    states = states.select(
        "STATE",
        "pop_2016",
        truncated_rate("wal_mart_ct", "pop_2016", 1_000_000).alias("walmart_1m_inh"),
        truncated_rate("post_offices_ct", "pop_2016", 1_000_000).alias("post_office_1m_inh"),
        truncated_rate("post_offices_ct", "area", 100_000).alias("post_office_100k_km2"),
    )
    return rank_columns(
        states,
        [
            ("pop_2016", "rank_pop", True),
            ("walmart_1m_inh", "rank_walmart", True),
            ("post_office_1m_inh", "rank_post_pop", True),
            ("post_office_100k_km2", "rank_post_area", True),
        ],
    )


def _cities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cities")


def state_economy_job(spark: SparkSession, folder: str) -> DataFrame:
    """State totals of ``<folder>/cities.parquet``."""
    return state_economy(_cities(spark, folder))


def state_rankings_job(spark: SparkSession, folder: str) -> DataFrame:
    """State rankings of ``<folder>/cities.parquet``."""
    return state_rankings(state_economy(_cities(spark, folder)))


def state_rankings_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """State rankings within each year of ``<folder>/city_years.parquet``."""
    return state_rankings_by_year(read_table(spark, folder, "city_years"))


# Reference SQL (DuckDB) over the tables cities and city_years, for tests.
STATE_RANKINGS_BY_YEAR_DUCKDB = """
WITH t AS (
  SELECT YEAR, STATE, CAST(sum(POP_GDP) AS BIGINT) AS population, sum(coalesce(WAL_MART, 0)) AS stores,
         sum(POST_OFFICES) AS offices, sum(TRY_CAST(replace(AREA, ',', '.') AS DOUBLE)) AS area
  FROM city_years GROUP BY ALL),
r AS (
  SELECT YEAR, STATE, population,
         trunc(stores / nullif(population, 0) * 100000000) / 100 AS walmart_1m_inh,
         trunc(offices / nullif(population, 0) * 100000000) / 100 AS post_office_1m_inh,
         trunc(offices / nullif(area, 0) * 10000000) / 100 AS post_office_100k_km2
  FROM t)
SELECT *,
  CAST(rank() OVER (PARTITION BY YEAR ORDER BY population DESC NULLS LAST) AS INTEGER) AS rank_pop,
  CAST(rank() OVER (PARTITION BY YEAR ORDER BY walmart_1m_inh DESC NULLS LAST) AS INTEGER) AS rank_walmart,
  CAST(rank() OVER (PARTITION BY YEAR ORDER BY post_office_1m_inh DESC NULLS LAST) AS INTEGER) AS rank_post_pop,
  CAST(rank() OVER (PARTITION BY YEAR ORDER BY post_office_100k_km2 DESC NULLS LAST) AS INTEGER) AS rank_post_area
FROM r
"""

STATE_ECONOMY_DUCKDB = """
SELECT STATE,
       arg_min(CITY, (CASE WHEN CAPITAL IS NULL THEN 1 ELSE 0 END, -CAPITAL, CITY)) AS capital,
       CAST(sum(IBGE_RES_POP_BRAS) AS BIGINT) AS pop_brazil,
       CAST(sum(IBGE_RES_POP_ESTR) AS BIGINT) AS pop_foreign,
       CAST(sum(POP_GDP) AS BIGINT) AS pop_2016,
       sum(TRY_CAST(replace(GDP, ',', '.') AS DOUBLE)) AS gdp_2016,
       sum(TRY_CAST(replace(AREA, ',', '.') AS DOUBLE)) AS area,
       CAST(sum(POST_OFFICES) AS BIGINT) AS post_offices_ct,
       CAST(sum(coalesce(WAL_MART, 0)) AS BIGINT) AS wal_mart_ct,
       CAST(sum(coalesce(MAC, 0)) AS BIGINT) AS mc_donalds_ct,
       CAST(sum(Cars) AS BIGINT) AS cars_ct,
       CAST(sum(Motorcycles) AS BIGINT) AS moto_ct,
       sum(IBGE_PLANTED_AREA) / 100.0 AS agr_area,
       CAST(sum(IBGE_CROP_PRODUCTION) AS BIGINT) AS agr_prod,
       CAST(sum(HOTELS) AS BIGINT) AS hotels_ct,
       CAST(sum(BEDS) AS BIGINT) AS beds_ct,
       CASE WHEN sum(POP_GDP) = 0 THEN NULL
            ELSE sum(TRY_CAST(replace(GDP, ',', '.') AS DOUBLE)) / sum(POP_GDP) * 1000 END AS gdp_capita
FROM cities GROUP BY STATE
"""

STATE_RANKINGS_DUCKDB = f"""
WITH e AS ({STATE_ECONOMY_DUCKDB}),
r AS (
  SELECT STATE, pop_2016,
         CASE WHEN pop_2016 = 0 THEN NULL ELSE trunc(wal_mart_ct / pop_2016 * 100000000) / 100 END AS walmart_1m_inh,
         CASE WHEN pop_2016 = 0 THEN NULL ELSE trunc(post_offices_ct / pop_2016 * 100000000) / 100 END AS post_office_1m_inh,
         CASE WHEN area = 0 THEN NULL ELSE trunc(post_offices_ct / area * 10000000) / 100 END AS post_office_100k_km2
  FROM e)
SELECT *,
  CAST(rank() OVER (ORDER BY pop_2016 DESC NULLS LAST) AS INTEGER) AS rank_pop,
  CAST(rank() OVER (ORDER BY walmart_1m_inh DESC NULLS LAST) AS INTEGER) AS rank_walmart,
  CAST(rank() OVER (ORDER BY post_office_1m_inh DESC NULLS LAST) AS INTEGER) AS rank_post_pop,
  CAST(rank() OVER (ORDER BY post_office_100k_km2 DESC NULLS LAST) AS INTEGER) AS rank_post_area
FROM r
"""
