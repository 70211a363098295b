"""tableworks: batch analytics on Spark DataFrames.

Readers for CSV, JSON, XML, text, Avro, ORC, Parquet and JDBC sources; column
helpers that clean raw feeds; joins, aggregations, rankings and reuse helpers;
and ready-made jobs (``tableworks.plans``) for purchases, attendance, census,
population, cities, books and venue feeds, plus continuous versions of the
purchase and attendance jobs (``tableworks.streaming``).

Every function takes and returns ``DataFrame`` objects (or ``Column``
expressions) and stays lazy: nothing is collected to the driver, so the same
code runs on a laptop and on a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
