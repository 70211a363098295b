"""How likely each customer is to order again soon."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.plans.customers import NAME
from tableworks.session import durable
from tableworks.sources.files import read_table

DAY_SECONDS = 86_400
PERIOD_DAYS = 30
PAST_PERIODS = 3  # earlier periods to learn from


def _habits(at: Column, period: int) -> list[Column]:
    """What a customer's lines up to the moment ``at`` say, and whether a line follows within ``period`` seconds."""
    time = F.col("timestamp")
    past = time <= at
    recent = [F.count_if(past & (time > at - n * period)).alias(f"recent_{n}") for n in (1, 3)]
    return [
        F.count_if(past).alias("lines"),
        *recent,
        ((F.any_value(at) - F.max(F.when(past, time))) / DAY_SECONDS).alias("since_last"),
        ((F.any_value(at) - F.min(F.when(past, time))) / DAY_SECONDS).alias("since_first"),
        F.max(((time > at) & (time <= at + period)).cast("double")).alias("ordered"),
    ]


def _vector() -> Column:
    rate = F.col("lines") / (F.col("since_first") + PERIOD_DAYS)
    parts = [F.log1p(c) for c in ("lines", "recent_1", "recent_3", "since_last", "since_first")]
    return array_to_vector(F.array(*parts, F.log(rate), F.log1p("since_last") * F.log(rate)))


def likely_buyers(purchases: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """``lines`` so far and the ``probability`` of ordering within the next ``period_days``, per customer.

    "So far" ends ``period_days`` before the table's newest line, so that the
    forecast can be compared with what came after.  A regression learns from
    what customers did in earlier periods, given their lines before.  If the
    table reaches back too little to learn, the probability only grows with
    the number of lines.
    """
    newest = purchases.agg(F.max("timestamp")).first()[0]
    if newest is None:
        return purchases.select(*NAME, F.lit(0).cast("long").alias("lines"), F.lit(0.0).alias("probability")).limit(0)
    period = period_days * DAY_SECONDS
    cut = newest - period
    known = purchases.filter(F.col("timestamp") <= cut).select(*NAME, "timestamp")
    moments = F.explode(F.array(*(F.lit(cut - i * period) for i in range(1, PAST_PERIODS + 1))))
    past = known.withColumn("at", moments).groupBy(*NAME, "at").agg(*_habits(F.col("at"), period)).filter("lines > 0")
    examples = durable(past.select(_vector().alias("features"), "ordered"))
    now = known.groupBy(*NAME).agg(*_habits(F.lit(cut), period)).withColumn("features", _vector())
    if examples.select("ordered").distinct().count() < 2:
        return now.select(*NAME, "lines", (F.col("lines") / (F.col("lines") + 1)).alias("probability"))
    model = LogisticRegression(labelCol="ordered", regParam=1e-4, maxIter=100).fit(examples)
    return model.transform(now).select(*NAME, "lines", vector_to_array("probability")[1].alias("probability"))


def likely_buyers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast for the customers in ``<folder>/purchases.parquet``."""
    return likely_buyers(read_table(spark, folder, "purchases"))
