"""SQL views: name tables for SQL text, within a session or across sessions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, sql: str, views: Mapping[str, DataFrame]) -> DataFrame:
    """Register each DataFrame as a session view under its name, then run ``sql``.

    A view stores the plan, not the data, so the SQL and DataFrame APIs mix
    freely and Catalyst optimises the query as one plan.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def share_view(df: DataFrame, name: str) -> str:
    """Publish ``df`` as an application-wide view; other sessions read ``global_temp.<name>``."""
    df.createOrReplaceGlobalTempView(name)
    database = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return f"{database}.{name}"
