"""Order statistics and loyalty points over shop order lines.

Input: order lines with ``firstName``, ``lastName``, ``state``, ``quantity``,
``revenue`` and ``timestamp`` (epoch seconds).  A customer is the exact
``(firstName, lastName, state)`` triple as stored: case, blanks and Unicode
form all matter, and a null state is its own group.

Customer sizes are very skewed (one customer may hold a large share of all
lines).  Every native aggregate below is combined inside each input partition
before the shuffle, so a hot customer costs one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.columns import epoch_to_wallclock
from tableworks.operators.aggregate import capped_sum, distinct_rows, hit_ratio
from tableworks.operators.extend import capped_sum_arrow, register_aggregate
from tableworks.operators.views import run_sql
from tableworks.sources.files import read_csv_inferred, read_table

CUSTOMER = ("firstName", "lastName", "state")
COLUMNS = ("firstName", "lastName", "state", "quantity", "revenue", "timestamp")
LOYALTY_CAP = 3


def order_statistics(purchases: DataFrame) -> DataFrame:
    """Per customer: total quantity, total revenue (64-bit) and mean revenue.

    Nulls are skipped; a sum or mean over no value is null.
    """
    return purchases.groupBy(*CUSTOMER).agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("revenue").cast("bigint").alias("total_revenue"),
        F.avg("revenue").alias("avg_revenue"),
    )


# The same statistics as SQL text over a view named {view}.
ORDER_STATISTICS_SPARK_SQL = """
SELECT firstName, lastName, state,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(revenue) AS BIGINT) AS total_revenue,
       avg(revenue) AS avg_revenue
FROM {view}
GROUP BY firstName, lastName, state
"""


def order_statistics_sql(spark: SparkSession, purchases: DataFrame, view: str = "purchases") -> DataFrame:
    """``order_statistics`` written as SQL text over a session view; same plan, same rows."""
    return run_sql(spark, ORDER_STATISTICS_SPARK_SQL.format(view=view), {view: purchases})


def loyalty_points(purchases: DataFrame, cap: int = LOYALTY_CAP) -> DataFrame:
    """Per customer: total quantity and points, each line earning at most ``cap`` points.

    Points are the sum of ``least(quantity, cap)`` per line: nulls earn
    nothing, negative quantities (returns) count as they are, and a customer
    without any quantity has 0 points.
    """
    return purchases.groupBy(*CUSTOMER).agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        capped_sum("quantity", cap).alias("points"),
    )


# Loyalty points through a named aggregate {name}.  A Python aggregate cannot
# combine partial results before the shuffle, nor share a grouping with native
# aggregates, and each group costs it a call.  So it gets a customer's lines as
# one group, and only customers with more than {most} lines in sub-groups, one
# for each input partition (bounded by the split size however large the
# customer is).  Lines are counted by slots that customers share, because a
# table of {slots} slots stays small enough to broadcast however many customers
# there are; the few customers that share a slot with a large one are divided
# too.  One native grouping adds up quantities and the sub-groups' points.
LOYALTY_POINTS_BY_NAME_SPARK_SQL = """
WITH large AS (
  SELECT slot, true AS is_large
  FROM (SELECT pmod(xxhash64(firstName, lastName, state), {slots}) AS slot FROM {view})
  GROUP BY slot HAVING count(*) > {most}
),
sub_points AS (
  SELECT firstName, lastName, state, {name}(quantity) AS part_points
  FROM (
    SELECT /*+ BROADCAST(l) */ v.firstName, v.lastName, v.state, v.quantity, IF(l.is_large, v.part, -1) AS input_part
    FROM (
      SELECT firstName, lastName, state, quantity, spark_partition_id() AS part,
             pmod(xxhash64(firstName, lastName, state), {slots}) AS slot
      FROM {view}
    ) v
    LEFT JOIN large l ON v.slot = l.slot
  )
  GROUP BY firstName, lastName, state, input_part
)
SELECT firstName, lastName, state, CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(part_points) AS BIGINT) AS points
FROM (
  SELECT firstName, lastName, state, quantity, NULL AS part_points FROM {view}
  UNION ALL
  SELECT firstName, lastName, state, NULL AS quantity, part_points FROM sub_points
)
GROUP BY firstName, lastName, state
"""
LARGE_CUSTOMER_LINES = 100_000
CUSTOMER_SLOTS = 1 << 18


def register_capped_sum(spark: SparkSession, name: str = "capped_sum", cap: int = LOYALTY_CAP) -> str:
    """Register the capped sum as a session aggregate called ``name``."""
    if not name.isidentifier():
        raise ValueError(f"not a function name: {name!r}")
    register_aggregate(spark, name, capped_sum_arrow(cap))
    return name


def loyalty_points_by_name(
    spark: SparkSession,
    purchases: DataFrame,
    name: str = "capped_sum",
    cap: int = LOYALTY_CAP,
    view: str = "purchases",
) -> DataFrame:
    """``loyalty_points`` computed by SQL text that calls the registered aggregate ``name``."""
    register_capped_sum(spark, name, cap)
    sql = LOYALTY_POINTS_BY_NAME_SPARK_SQL.format(name=name, view=view, most=LARGE_CUSTOMER_LINES, slots=CUSTOMER_SLOTS)
    return run_sql(spark, sql, {view: purchases})


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """Each distinct order line once, comparing all six columns (nulls equal nulls)."""
    return distinct_rows(purchases.select(*COLUMNS))


def over_cap_share(purchases: DataFrame, cap: int = LOYALTY_CAP, scale: float = 1.0) -> DataFrame:
    """One row: lines whose quantity exceeds ``cap`` (``hits``), all lines (``total``), ``ratio``."""
    return hit_ratio(purchases, F.col("quantity") > F.lit(cap), scale)


def approx_customers_per_state(purchases: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct ``(firstName, lastName)`` pairs per state (HyperLogLog++).

    Each partition builds a small sketch per state and only sketches are
    shuffled and merged.  Lines with a null name are not counted.
    """
    first, last = F.col("firstName"), F.col("lastName")
    person = F.when(first.isNotNull() & last.isNotNull(), F.struct(first, last))
    return purchases.groupBy("state").agg(
        F.approx_count_distinct(person, rsd).cast("bigint").alias("customers")
    )


def state_sales(purchases: DataFrame) -> DataFrame:
    """Per state (a null state is its own row): lines, total quantity and revenue, and exact customers.

    ``customers`` counts distinct ``(firstName, lastName)`` pairs with both
    names present; Spark runs the distinct count as two partial aggregates,
    so a state holding most lines is still combined inside each task.  It is
    the exact counterpart of ``approx_customers_per_state``.
    """
    first, last = F.col("firstName"), F.col("lastName")
    person = F.when(first.isNotNull() & last.isNotNull(), F.struct(first, last))
    return purchases.groupBy("state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("revenue").cast("bigint").alias("total_revenue"),
        F.count_distinct(person).alias("customers"),
    )


def hourly_revenue(purchases: DataFrame) -> DataFrame:
    """Lines and revenue per UTC hour of ``timestamp`` (epoch seconds), as wall-clock ``hour_start``.

    The batch counterpart of the continuous hourly job: one row per hour with
    at least one line; ``revenue`` sums non-null revenue (null if none).
    """
    ts = F.col("timestamp")
    hour = epoch_to_wallclock(ts - F.pmod(ts, F.lit(3600))).alias("hour_start")
    return purchases.groupBy(hour).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast("bigint").alias("revenue")
    )


# Reference SQL (DuckDB) over a table named purchases, for tests.
ORDER_STATISTICS_DUCKDB = """
SELECT firstName, lastName, state,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(revenue) AS BIGINT) AS total_revenue,
       avg(revenue) AS avg_revenue
FROM purchases GROUP BY firstName, lastName, state
"""

LOYALTY_POINTS_DUCKDB = """
SELECT firstName, lastName, state,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(CASE WHEN quantity IS NOT NULL THEN least(quantity, 3) END), 0) AS BIGINT) AS points
FROM purchases GROUP BY firstName, lastName, state
"""

DISTINCT_PURCHASES_DUCKDB = """
SELECT DISTINCT firstName, lastName, state, quantity, revenue, "timestamp" FROM purchases
"""

STATE_SALES_DUCKDB = """
SELECT state, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(revenue) AS BIGINT) AS total_revenue,
       CAST(count(DISTINCT CASE WHEN firstName IS NOT NULL AND lastName IS NOT NULL
                                THEN (firstName, lastName) END) AS BIGINT) AS customers
FROM purchases GROUP BY state
"""

HOURLY_REVENUE_DUCKDB = """
SELECT CAST(make_timestamp(("timestamp" - ("timestamp" % 3600)) * 1000000) AS TIMESTAMP) AS hour_start,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(revenue) AS BIGINT) AS revenue
FROM purchases GROUP BY 1
"""

OVER_CAP_SHARE_DUCKDB = """
SELECT CAST(count(*) FILTER (WHERE quantity > 3) AS BIGINT) AS hits,
       CAST(count(*) AS BIGINT) AS total,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE quantity > 3) AS DOUBLE) / count(*) END AS ratio
FROM purchases
"""


# Jobs over a folder of Parquet tables: each reads the ``purchases`` table.


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchases")


def order_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order statistics of ``<folder>/purchases.parquet``, by SQL text over a view."""
    return order_statistics_sql(spark, _lines(spark, folder))


def loyalty_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty points of ``<folder>/purchases.parquet``."""
    return loyalty_points(_lines(spark, folder))


def loyalty_points_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty points through the registered ``capped_sum`` aggregate."""
    return loyalty_points_by_name(spark, _lines(spark, folder))


def distinct_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order lines of ``<folder>/purchases.parquet``."""
    return distinct_purchases(_lines(spark, folder))


def over_cap_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of order lines above the loyalty cap."""
    return over_cap_share(_lines(spark, folder))


def state_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-state lines, quantity, revenue and exact customers of ``<folder>/purchases.parquet``."""
    return state_sales(_lines(spark, folder))


def hourly_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and revenue per UTC hour of ``<folder>/purchases.parquet``."""
    return hourly_revenue(_lines(spark, folder))


def approx_customers_per_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate customers per state."""
    return approx_customers_per_state(_lines(spark, folder))


def read_purchases_csv(spark: SparkSession, paths) -> DataFrame:
    """Order lines from header CSV files with inferred types.

    Inference gives ``int`` for epoch seconds that still fit in 32 bits, so
    ``timestamp`` is widened to 64 bits, as the table declares it.
    """
    df = read_csv_inferred(spark, paths)
    return df.withColumn("timestamp", F.col("timestamp").cast("bigint"))
