"""Venue feeds: one layout for two restaurant feeds, and opening-hours checks.

``harmonize_venues`` maps a flat feed (every column text) and a nested feed
(``fields`` struct, coordinates as arrays) onto one fifteen-column layout.
``venue_availability`` tests weekly opening hours at probe times; probe
times are expanded per venue by a generator, not a join, so the venue table
is scanned once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.columns import array_item, concat_fields, parse_timestamp, ratio, split_item
from tableworks.functions.hours import is_open, open_minutes, register_is_open
from tableworks.operators.combine import pair_with_values, union_by_name
from tableworks.operators.nearest import nearest_places
from tableworks.operators.views import run_sql
from tableworks.sources.files import read_table

VENUE_COLUMNS = (
    "datasetId", "name", "address1", "address2", "city", "state", "zip", "tel",
    "dateStart", "dateEnd", "type", "geoX", "geoY", "county", "id",
)

# Probe times used by the availability reports: a Monday, a Saturday and a Sunday.
PROBE_TIMES = ("2019-03-11 14:30:00", "2019-04-27 16:00:00", "2020-01-26 05:00:00")
WEEKDAY_COLUMNS = tuple(
    f"Opening_Hours_{d}" for d in ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
)
# Hours text used for Sunday, which the feed does not carry.
SUNDAY_HOURS = "Closed"


def _venue_id(county: str, sep: str) -> Column:
    return concat_fields(F.col("state"), F.lit("_"), F.lit(county), F.lit(sep), F.col("datasetId"))


def flat_venues(flat: DataFrame, county: str = "Wake", id_separator: str = "_") -> DataFrame:
    """The flat feed in the common layout."""
    out = flat.select(
        F.col("HSISID").alias("datasetId"),
        F.col("NAME").alias("name"),
        F.col("ADDRESS1").alias("address1"),
        F.col("ADDRESS2").alias("address2"),
        F.col("CITY").alias("city"),
        F.col("STATE").alias("state"),
        F.col("POSTALCODE").alias("zip"),
        F.col("PHONENUMBER").alias("tel"),
        F.col("RESTAURANTOPENDATE").alias("dateStart"),
        F.lit(None).cast("string").alias("dateEnd"),
        F.col("FACILITYTYPE").alias("type"),
        F.col("X").try_cast("double").alias("geoX"),
        F.col("Y").try_cast("double").alias("geoY"),
        F.lit(county).alias("county"),
    )
    return out.withColumn("id", _venue_id(county, id_separator))


def nested_venues(nested: DataFrame, county: str = "Durham", id_separator: str = "-") -> DataFrame:
    """The nested feed in the common layout; ``type`` is the text after `` - ``."""
    f = F.col("fields")
    out = nested.select(
        f.getField("id").alias("datasetId"),
        f.getField("premise_name").alias("name"),
        f.getField("premise_address1").alias("address1"),
        f.getField("premise_address2").alias("address2"),
        f.getField("premise_city").alias("city"),
        f.getField("premise_state").alias("state"),
        f.getField("premise_zip").alias("zip"),
        f.getField("premise_phone").alias("tel"),
        f.getField("opening_date").alias("dateStart"),
        f.getField("closing_date").alias("dateEnd"),
        split_item(f.getField("type_description"), " - ", 1).alias("type"),
        array_item(f.getField("geolocation"), 0).cast("double").alias("geoX"),
        array_item(f.getField("geolocation"), 1).cast("double").alias("geoY"),
        F.lit(county).alias("county"),
    )
    return out.withColumn("id", _venue_id(county, id_separator))


def harmonize_venues(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Both feeds in one fifteen-column layout, tagged with their county, united."""
    return union_by_name([flat_venues(flat).select(*VENUE_COLUMNS), nested_venues(nested).select(*VENUE_COLUMNS)])


def _with_probes(venues: DataFrame, probes: Sequence[str]) -> DataFrame:
    return pair_with_values(venues, "date", [parse_timestamp(F.lit(p)) for p in probes])


def venue_availability(hours: DataFrame, probes: Sequence[str] = PROBE_TIMES) -> DataFrame:
    """One row per venue and probe time with an ``open`` flag; Sunday is always closed."""
    probed = _with_probes(hours, probes)
    days = [F.col(c) for c in WEEKDAY_COLUMNS] + [F.lit(SUNDAY_HOURS)]
    return probed.select(
        "Council_ID", "Name", "date", is_open(*days, F.col("date")).alias("open")
    )


# The opening-hours test called by name from SQL text over a view {view}.
IS_OPEN_BY_NAME_SPARK_SQL = """
SELECT Council_ID, Name, date,
       {name}(Opening_Hours_Monday, Opening_Hours_Tuesday, Opening_Hours_Wednesday,
              Opening_Hours_Thursday, Opening_Hours_Friday, Opening_Hours_Saturday,
              '{sunday}', date) AS open
FROM {view}
"""


def is_open_by_name(
    spark: SparkSession,
    hours: DataFrame,
    probes: Sequence[str] = PROBE_TIMES,
    name: str = "is_open",
    view: str = "venue_probes",
) -> DataFrame:
    """``venue_availability`` through the opening-hours test registered as SQL function ``name``."""
    register_is_open(spark, name)
    return run_sql(
        spark,
        IS_OPEN_BY_NAME_SPARK_SQL.format(name=name, view=view, sunday=SUNDAY_HOURS),
        {view: _with_probes(hours, probes)},
    )


def open_venue_share(hours: DataFrame, probes: Sequence[str] = PROBE_TIMES) -> DataFrame:
    """Per probe time: venues open, all venues, and the share open (null/false are not open)."""
    flags = venue_availability(hours, probes)
    return flags.groupBy("date").agg(
        F.count_if(F.coalesce(F.col("open"), F.lit(False))).alias("open_venues"),
        F.count(F.lit(1)).alias("venues"),
    ).withColumn("share", ratio("open_venues", "venues"))


def weekly_open_minutes(hours: DataFrame) -> DataFrame:
    """Per venue: open minutes over the six days with hours, and how many days could not be read.

    ``weekly_minutes`` sums the days whose hours are readable (Sunday has no
    column and counts as closed); ``unknown_days`` counts null or malformed days.
    """
    days = [open_minutes(c) for c in WEEKDAY_COLUMNS]
    known = F.aggregate(F.array(*days), F.lit(0), lambda total, m: total + F.coalesce(m, F.lit(0)))
    unknown = F.aggregate(F.array(*days), F.lit(0), lambda total, m: total + F.when(m.isNull(), 1).otherwise(0))
    return hours.select("Council_ID", "Name", known.alias("weekly_minutes"), unknown.alias("unknown_days"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def nearest_venue(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """For each venue of the nested feed, the nearest one of the flat feed and its distance in metres.

    Venues without readable coordinates are left out on both sides.
    """
    at = F.col("geometry.coordinates")
    points = nested.select(F.col("recordid").alias("point"), F.get(at, 0).alias("longitude"), F.get(at, 1).alias("latitude"))
    places = flat.select(F.col("OBJECTID").alias("place"), F.col("X").try_cast("double").alias("longitude"), F.col("Y").try_cast("double").alias("latitude"))
    return nearest_places(points, places).select(F.col("point").alias("recordid"), F.col("place").alias("OBJECTID"), "distance_m")


def nearest_venue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest venue of the other feed for every venue of ``<folder>/venues_nested.parquet``."""
    return nearest_venue(_table(spark, folder, "venues_flat"), _table(spark, folder, "venues_nested"))


def harmonize_venues_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both restaurant feeds of ``folder`` in one layout."""
    return harmonize_venues(_table(spark, folder, "venues_flat"), _table(spark, folder, "venues_nested"))


def venue_availability_job(spark: SparkSession, folder: str) -> DataFrame:
    """Open flags of every venue at the three probe times."""
    return venue_availability(_table(spark, folder, "venue_hours"))


def is_open_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """Open flags through the named SQL function."""
    return is_open_by_name(spark, _table(spark, folder, "venue_hours"))


def weekly_open_minutes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly open minutes of every venue."""
    return weekly_open_minutes(_table(spark, folder, "venue_hours"))


def open_venue_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of venues open at each probe time."""
    return open_venue_share(_table(spark, folder, "venue_hours"))


# Reference SQL (DuckDB) over tables venues_flat and venues_nested, for tests.
HARMONIZE_VENUES_DUCKDB = """
SELECT HSISID AS datasetId, NAME AS name, ADDRESS1 AS address1, ADDRESS2 AS address2, CITY AS city,
       STATE AS state, POSTALCODE AS zip, PHONENUMBER AS tel, RESTAURANTOPENDATE AS dateStart,
       CAST(NULL AS VARCHAR) AS dateEnd, FACILITYTYPE AS type, TRY_CAST(X AS DOUBLE) AS geoX,
       TRY_CAST(Y AS DOUBLE) AS geoY, 'Wake' AS county, STATE || '_Wake_' || HSISID AS id
FROM venues_flat
UNION ALL
SELECT fields.id, fields.premise_name, fields.premise_address1, fields.premise_address2,
       fields.premise_city, fields.premise_state, fields.premise_zip, fields.premise_phone,
       fields.opening_date, fields.closing_date,
       CASE WHEN len(string_split(fields.type_description, ' - ')) >= 2
            THEN string_split(fields.type_description, ' - ')[2] END,
       fields.geolocation[1], fields.geolocation[2], 'Durham',
       fields.premise_state || '_Durham-' || fields.id
FROM venues_nested
"""
