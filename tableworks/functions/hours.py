"""Weekly opening hours: is a venue open at a given wall-clock time?

Hours are text such as ``09:45-13:00 and 14:00-17:00``.  The rules:

1. Take the value for the timestamp's weekday (Monday first, Sunday last).
2. A value equal to ``closed`` in any letter case, untrimmed, means closed.
3. Otherwise split on `` and `` into ranges, and each range on ``-``; the
   first two pieces are the bounds.  Characters 1-2 of a bound are the hour and
   4-5 the minute; the third character and anything after the fifth are
   ignored (``09.45-17.00 - lunch`` is the range 09:45 to 17:00).
4. Open when some range holds the time, both ends inclusive, to the second.
   A range never wraps past midnight, so ``22:00-02:00`` matches nothing.
5. When no range matches, the answer is false if every range is well formed,
   and null if the value is null or some range is malformed (``9:45-17:00``).

The test is a native expression (higher-order ``exists`` over the split
ranges), so it is vectorised and code-generated; ``IS_OPEN_FUNCTION_SQL``
registers the same test as a named SQL function.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.columns import ColumnOrName, _col, seconds_of_day

# A bound: two digits, any character, two digits, then anything.
_BOUND = r"^[0-9]{2}.[0-9]{2}"


def _bound_seconds(bound: Column) -> Column:
    hours = F.substring(bound, 1, 2).try_cast("int")
    minutes = F.substring(bound, 4, 2).try_cast("int")
    return hours * 3600 + minutes * 60


def _well_formed(rng: Column) -> Column:
    pieces = F.split(rng, "-")
    lo, hi = F.get(pieces, 0), F.get(pieces, 1)
    return F.coalesce(lo.rlike(_BOUND) & hi.rlike(_BOUND), F.lit(False))


def _holds(rng: Column, now: Column) -> Column:
    pieces = F.split(rng, "-")
    lo, hi = F.get(pieces, 0), F.get(pieces, 1)
    return _well_formed(rng) & (_bound_seconds(lo) <= now) & (now <= _bound_seconds(hi))


def hours_open(hours: ColumnOrName, ts: ColumnOrName) -> Column:
    """Whether one day's hours text holds the time of day of ``ts``."""
    h = _col(hours)
    now = seconds_of_day(_col(ts))
    ranges = F.split(h, " and ")
    matched = F.exists(ranges, lambda r: _holds(r, now))
    malformed = F.exists(ranges, lambda r: ~_well_formed(r))
    return (
        F.when(h.isNull() | _col(ts).isNull(), F.lit(None).cast("boolean"))
        .when(F.lower(h) == "closed", F.lit(False))
        .when(matched, F.lit(True))
        .when(malformed, F.lit(None).cast("boolean"))
        .otherwise(F.lit(False))
    )


def is_open(
    mon: ColumnOrName,
    tue: ColumnOrName,
    wed: ColumnOrName,
    thu: ColumnOrName,
    fri: ColumnOrName,
    sat: ColumnOrName,
    sun: ColumnOrName,
    ts: ColumnOrName,
) -> Column:
    """Whether the weekly hours hold the wall-clock time ``ts``."""
    week = F.array(*[_col(d).cast("string") for d in (mon, tue, wed, thu, fri, sat, sun)])
    t = _col(ts)
    return hours_open(F.get(week, F.weekday(t)), t)


def open_minutes(hours: ColumnOrName) -> Column:
    """Minutes one day's hours text is open: the length that its ranges cover.

    ``closed`` (any letter case) is 0; a range that would wrap past midnight
    counts 0; null text, or any malformed range, gives null.
    """
    h = _col(hours)
    ranges = F.split(h, " and ")
    malformed = F.exists(ranges, lambda r: ~_well_formed(r))

    def bounds(r: Column) -> Column:
        pieces = F.split(r, "-")
        return F.struct(_bound_seconds(F.get(pieces, 0)).alias("start"), _bound_seconds(F.get(pieces, 1)).alias("stop"))

    def add(done: Column, r: Column) -> Column:
        """Count only what lies after all earlier ranges."""
        more = F.greatest(r["stop"] - F.greatest(r["start"], done["until"]), F.lit(0))
        return F.struct((done["total"] + more).alias("total"), F.greatest(done["until"], r["stop"]).alias("until"))

    nothing = F.struct(F.lit(0).alias("total"), F.lit(0).alias("until"))
    seconds = F.aggregate(F.array_sort(F.transform(ranges, bounds)), nothing, add, lambda done: done["total"])
    return (
        F.when(h.isNull(), F.lit(None).cast("int"))
        .when(F.lower(h) == "closed", F.lit(0))
        .when(malformed, F.lit(None).cast("int"))
        .otherwise((seconds / F.lit(60)).cast("int"))
    )


# The same test as a SQL function body over parameters mon..sun and ts.
IS_OPEN_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(
  mon STRING, tue STRING, wed STRING, thu STRING, fri STRING, sat STRING, sun STRING,
  ts TIMESTAMP_NTZ)
RETURNS BOOLEAN
RETURN (
  CASE
    WHEN ts IS NULL OR get(array(mon, tue, wed, thu, fri, sat, sun), weekday(ts)) IS NULL THEN NULL
    WHEN lower(get(array(mon, tue, wed, thu, fri, sat, sun), weekday(ts))) = 'closed' THEN false
    WHEN exists(
      split(get(array(mon, tue, wed, thu, fri, sat, sun), weekday(ts)), ' and '),
      r -> coalesce(
             get(split(r, '-'), 0) RLIKE '^[0-9]{{2}}.[0-9]{{2}}'
             AND get(split(r, '-'), 1) RLIKE '^[0-9]{{2}}.[0-9]{{2}}', false)
           AND try_cast(substring(get(split(r, '-'), 0), 1, 2) AS INT) * 3600
               + try_cast(substring(get(split(r, '-'), 0), 4, 2) AS INT) * 60
               <= hour(ts) * 3600 + minute(ts) * 60 + second(ts)
           AND hour(ts) * 3600 + minute(ts) * 60 + second(ts)
               <= try_cast(substring(get(split(r, '-'), 1), 1, 2) AS INT) * 3600
                  + try_cast(substring(get(split(r, '-'), 1), 4, 2) AS INT) * 60) THEN true
    WHEN exists(
      split(get(array(mon, tue, wed, thu, fri, sat, sun), weekday(ts)), ' and '),
      r -> NOT coalesce(
             get(split(r, '-'), 0) RLIKE '^[0-9]{{2}}.[0-9]{{2}}'
             AND get(split(r, '-'), 1) RLIKE '^[0-9]{{2}}.[0-9]{{2}}', false)) THEN NULL
    ELSE false
  END)
"""


def register_is_open(spark: SparkSession, name: str = "is_open") -> str:
    """Register the opening-hours test in the session as a SQL function named ``name``."""
    if not name.isidentifier():
        raise ValueError(f"not a function name: {name!r}")
    spark.sql(IS_OPEN_FUNCTION_SQL.format(name=name))
    return name
