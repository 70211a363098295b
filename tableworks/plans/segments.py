"""Customers divided by how recently, how often and for how much they order."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.plans.customers import NAME
from tableworks.session import durable
from tableworks.sources.files import read_table

SEGMENTS = 5
STARTS = 6  # k-means runs from different centres; the closest fit is kept
DAY_SECONDS = 86_400


def order_habits(purchases: DataFrame) -> DataFrame:
    """Per customer, a pair of names as stored: ``recency_days``, ``lines`` and ``revenue``.

    Recency is the time from the customer's newest line to the table's newest.
    """
    own = purchases.groupBy(*NAME).agg(
        F.max("timestamp").alias("newest"), F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")
    )
    newest = purchases.agg(F.max("timestamp")).first()[0]
    return own.select(*NAME, ((F.lit(newest) - F.col("newest")) / DAY_SECONDS).alias("recency_days"), "lines", "revenue")


def _scaled(habits: DataFrame) -> DataFrame:
    """``habits`` with ``features``: logarithms in standard units, 0 where all customers are alike."""
    logs = {"recency_days": F.log1p("recency_days"), "lines": F.log1p("lines"), "revenue": F.log1p(F.greatest("revenue", F.lit(0)))}
    spread = habits.agg(*(f(v).alias(f"{f.__name__}_{k}") for k, v in logs.items() for f in (F.avg, F.stddev_pop))).first()
    units = [(v - spread[f"avg_{k}"]) / spread[f"stddev_pop_{k}"] if spread[f"stddev_pop_{k}"] else F.lit(0.0) for k, v in logs.items()]
    return habits.withColumn("features", F.array(*units))


def _clusters(triples: DataFrame, segments: int) -> KMeansModel:
    """The closest of several fits that leave no segment empty; ``triples`` has ``vector`` and ``weight``."""
    fits = (KMeans(k=segments, seed=s, maxIter=100, tol=1e-6, featuresCol="vector", weightCol="weight", predictionCol="segment").fit(triples) for s in range(1, STARTS + 1))
    return min(fits, key=lambda m: (min([*m.summary.clusterSizes, len(m.clusterCenters()) - segments + 1]) <= 0, m.summary.trainingCost))


def customer_segments(purchases: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Each customer's habits and ``segment``, from 0 to ``segments`` - 1; the numbers carry no order.

    Customers with equal habits share a segment.  With no more different
    habits than segments, each has its own.
    """
    habits = order_habits(purchases)
    if habits.isEmpty():
        return habits.withColumn("segment", F.lit(0))
    customers = durable(_scaled(habits))
    alike = durable(customers.groupBy("features").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    few = alike.limit(segments + 1).collect()
    columns = [*NAME, "recency_days", "lines", "revenue", "segment"]
    if len(few) <= segments:
        number = F.array_position(F.array(*(F.array(*map(F.lit, r["features"])) for r in few)), F.col("features"))
        return customers.withColumn("segment", (number - 1).cast("int")).select(columns)
    model = _clusters(alike.withColumn("vector", array_to_vector("features")).cache(), segments)
    return model.transform(customers.withColumn("vector", array_to_vector("features"))).select(columns)


def customer_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five segments of the customers in ``<folder>/purchases.parquet``."""
    return customer_segments(read_table(spark, folder, "purchases"))
