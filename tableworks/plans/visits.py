"""Sales over time: visits of customers, and days on which a state's revenue stands out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.functions.columns import epoch_to_wallclock
from tableworks.plans.customers import NAME
from tableworks.sources.files import read_table

PAUSE_SECONDS = 1800
USUAL_DAYS = 28
UNUSUAL = 5


def shopping_visits(purchases: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """One row per visit: lines of a customer with at most ``pause`` seconds from each to the next.

    A customer is a pair of names as stored.  Lines of the same second are
    added up inside each task before the shuffle.  Visits are found within
    each day first and then joined over midnight, so no task sorts all lines
    of one customer.
    """
    seconds = purchases.groupBy(*NAME, "timestamp").agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))

    def joined(parts: DataFrame, keys: list) -> DataFrame:
        """Neighbouring parts (``first`` to ``last``) of the same keys put together where no pause lies between them."""
        order = Window.partitionBy(*keys).orderBy("first")
        opens = F.coalesce(F.col("first") - F.lag("last").over(order) > pause, F.lit(True))
        numbered = parts.withColumn("opens", opens.cast("int")).withColumn("visit", F.sum("opens").over(order))
        return numbered.groupBy(*keys, "visit").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
        )

    moments = seconds.select(*NAME, F.floor(F.col("timestamp") / 86_400).alias("day"), F.col("timestamp").alias("first"), F.col("timestamp").alias("last"), "lines", "revenue")
    visits = joined(joined(moments, [*NAME, "day"]).drop("visit", "day"), list(NAME))
    return visits.select(*NAME, epoch_to_wallclock("first").alias("visit_start"), epoch_to_wallclock("last").alias("visit_end"), "lines", "revenue")


def _median(values: Column) -> Column:
    """Median of an array with an even number of values."""
    ordered, half = F.sort_array(values), F.size(values) / 2
    return (F.get(ordered, half.cast("int") - 1) + F.get(ordered, half.cast("int"))) / 2


def daily_sales_watch(purchases: DataFrame, days: int = USUAL_DAYS, factor: float = UNUSUAL) -> DataFrame:
    """Revenue of every state and day beside the median of the ``days`` (an even number) before.

    ``spread`` is the median distance from that median, and a day is
    ``unusual`` if its revenue is more than ``factor`` spreads away.  Days
    without sales count as 0.  The first days have nothing to compare with.
    """
    day = epoch_to_wallclock("timestamp").cast("date")
    sales = purchases.filter("state is not null").groupBy("state", day.alias("day")).agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    first, last = purchases.agg(F.min(day), F.max(day)).first()
    calendar = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    full = sales.select("state").distinct().select("state", calendar.alias("day")).join(sales, ["state", "day"], "left").fillna(0, ["revenue"])
    before = F.collect_list("revenue").over(Window.partitionBy("state").orderBy("day").rowsBetween(-days, -1))
    usual = F.when(F.size("before") == days, _median(F.col("before")))
    spread = _median(F.transform("before", lambda r: F.abs(r - F.col("usual"))))
    return (
        full.withColumn("before", before)
        .withColumn("usual", usual)
        .withColumn("spread", F.when(F.col("usual").isNotNull(), spread))
        .withColumn("unusual", (F.col("spread") > 0) & (F.abs(F.col("revenue") - F.col("usual")) > factor * F.col("spread")))
        .select("state", "day", "revenue", "usual", "spread", "unusual")
    )


def shopping_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of the customers in ``<folder>/purchases.parquet``."""
    return shopping_visits(read_table(spark, folder, "purchases"))


def daily_sales_watch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per state and day of ``<folder>/purchases.parquet``, with what was usual."""
    return daily_sales_watch(read_table(spark, folder, "purchases"))


# Reference SQL (DuckDB) over a table named purchases, for tests.
SHOPPING_VISITS_DUCKDB = """
WITH marked AS (
  SELECT *, CASE WHEN timestamp - lag(timestamp) OVER w <= 1800 THEN 0 ELSE 1 END AS opens
  FROM purchases WINDOW w AS (PARTITION BY firstName, lastName ORDER BY timestamp)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY firstName, lastName ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT firstName, lastName, make_timestamp(min(timestamp) * 1000000) AS visit_start, make_timestamp(max(timestamp) * 1000000) AS visit_end,
       count(*) AS lines, CAST(sum(revenue) AS BIGINT) AS revenue
FROM numbered GROUP BY firstName, lastName, visit
"""

DAILY_SALES_WATCH_DUCKDB = """
WITH dated AS (SELECT *, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day FROM purchases),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM dated),
sales AS (
  SELECT s.state, c.day, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
  FROM (SELECT DISTINCT state FROM purchases WHERE state IS NOT NULL) s CROSS JOIN calendar c
  LEFT JOIN dated d ON d.state = s.state AND d.day = c.day GROUP BY ALL),
before AS (
  SELECT *, list(revenue) OVER w AS past, median(revenue) OVER w AS middle
  FROM sales WINDOW w AS (PARTITION BY state ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
measured AS (
  SELECT state, day, revenue, CASE WHEN len(past) = 28 THEN middle END AS usual,
         CASE WHEN len(past) = 28 THEN list_aggregate(list_transform(past, lambda x: abs(x - middle)), 'median') END AS spread FROM before)
SELECT state, day, revenue, usual, spread, spread > 0 AND abs(revenue - usual) > 5 * spread AS unusual FROM measured
"""
