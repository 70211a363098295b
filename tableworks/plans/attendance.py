"""School attendance: unify three file layouts, then yearly statistics and rankings.

Raw rows carry ``schoolId``, ``date`` (text), ``schoolYear`` (text such as
``20152016``, missing in the newest layout), the counts ``enrolled``,
``present``, ``absent`` and ``released``, and ``layout`` (``2006``, ``2015``
or ``2018``), which fixes how the date is written.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.functions.columns import floor_to_long, prefix, ratio
from tableworks.operators.aggregate import gap_to_max
from tableworks.operators.combine import union_all
from tableworks.operators.ranking import rank_columns
from tableworks.operators.shape import peak_row
from tableworks.operators.reuse import partition_profile
from tableworks.session import durable
from tableworks.sources.files import Paths, read_csv, read_csv_globs, read_table

# Date pattern of each file layout.
LAYOUT_DATE_FORMATS = {"2006": "yyyyMMdd", "2015": "MM/dd/yyyy", "2018": "yyyyMMdd"}
# Layouts whose files lack a school year, and the year that stands in for it.
LAYOUT_FIXED_YEAR = {"2018": "2018"}

ATTENDANCE_COLUMNS = ("schoolId", "date", "schoolYear", "enrolled", "present", "absent", "released")

# Declared schemas of the CSV generations; the newest lacks schoolYear.
ATTENDANCE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("schoolId", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("schoolYear", T.StringType()),
        T.StructField("enrolled", T.IntegerType()),
        T.StructField("present", T.IntegerType()),
        T.StructField("absent", T.IntegerType()),
        T.StructField("released", T.IntegerType()),
    ]
)
ATTENDANCE_FILE_SCHEMA_NO_YEAR = T.StructType(
    [f for f in ATTENDANCE_FILE_SCHEMA.fields if f.name != "schoolYear"]
)


def _date_by_layout(date_text, layout):
    out = None
    for code, fmt in LAYOUT_DATE_FORMATS.items():
        parsed = F.try_to_date(date_text, fmt)
        out = F.when(layout == code, parsed) if out is None else out.when(layout == code, parsed)
    return out


class CheckedLoad(NamedTuple):
    """Lines whose cells all fit their types, and the others with what is wrong."""

    typed: DataFrame
    rejects: DataFrame


# Counts are whole numbers; a date has exactly the digits of its pattern, so that 2013023 isn't read as one.
_WHOLE = r"^[+-]?[0-9]+\z"


def load_checked_files(spark: SparkSession, files: Mapping[str, Paths], path: str) -> CheckedLoad:
    """Load attendance files of each layout into a typed table under ``path``, setting unreadable lines aside.

    ``rejects`` keeps ``layout``, ``file``, ``schoolId`` and ``date`` as they
    stand in the file, and ``bad_columns``, the unreadable columns in file
    order.  Every line is in exactly one of the two tables.  An empty unquoted
    cell is a missing value, not an unreadable one.
    """
    checked = []
    for layout, paths in files.items():
        pattern = LAYOUT_DATE_FORMATS[layout]
        lines = read_csv(spark, paths).select("*", F.col("_metadata.file_path").alias("file"))
        digits = F.col("date").rlike("^" + re.sub("[a-zA-Z]", "[0-9]", pattern) + r"\z")
        typed = {"date": F.when(digits, F.try_to_date("date", pattern))}
        for name in ("enrolled", "present", "absent", "released"):
            typed[name] = F.when(F.col(name).rlike(_WHOLE), F.col(name).try_cast("int"))
        bad = [F.when(F.col(c).isNotNull() & typed[c].isNull(), F.lit(c)) for c in lines.columns if c in typed]
        year = F.col("schoolYear") if "schoolYear" in lines.columns else F.lit(None).cast("string")
        checked.append(
            lines.select(
                F.lit(layout).alias("layout"), "file", "schoolId", F.col("date").alias("text"), F.concat_ws(",", *bad).alias("bad_columns"),
                year.alias("schoolYear"), *(c.alias(n) for n, c in typed.items()),
            )
        )
    lines = durable(union_all(checked))
    sound = F.col("bad_columns") == ""
    lines.filter(sound).select(*ATTENDANCE_COLUMNS, "layout").write.mode("overwrite").parquet(f"{path}/typed")
    lines.filter(~sound).select("layout", "file", "schoolId", F.col("text").alias("date"), "bad_columns").write.mode("overwrite").parquet(f"{path}/rejects")
    return CheckedLoad(spark.read.parquet(f"{path}/typed"), spark.read.parquet(f"{path}/rejects"))


def load_attendance(raw: DataFrame) -> DataFrame:
    """One typed row per raw row: a real date and a four-character school year.

    Empty, malformed or impossible dates become null and the row is kept;
    repeated rows are kept; the ``layout`` column is dropped.
    """
    layout = F.col("layout")
    year = prefix("schoolYear", 4)
    for code, fixed in LAYOUT_FIXED_YEAR.items():
        year = F.when(layout == code, F.lit(fixed)).otherwise(year)
    return raw.select(
        F.col("schoolId"),
        _date_by_layout(F.col("date"), layout).alias("date"),
        year.alias("schoolYear"),
        F.col("enrolled").cast("int"),
        F.col("present").cast("int"),
        F.col("absent").cast("int"),
        F.col("released").cast("int"),
    )


# Means are summed as decimals, whose sum does not depend on the order of the rows.
EXACT = "decimal(38,12)"


def school_year_statistics(attendance: DataFrame) -> DataFrame:
    """Per school and year: mean enrolled, present and absent; max enrolled; min absent."""
    return attendance.groupBy("schoolId", "schoolYear").agg(
        F.avg("enrolled").alias("avg_enrolled"),
        F.avg("present").alias("avg_present"),
        F.avg("absent").alias("avg_absent"),
        F.max("enrolled").alias("max_enrolled"),
        F.min("absent").alias("min_absent"),
    )


def attendance_rate(attendance: DataFrame) -> DataFrame:
    """Per school and year: days recorded, total enrolled and present, and the share present.

    ``rate`` is total present over total enrolled (days with both counts
    present), null when nobody was enrolled; rows with a null count still count
    as recorded days.
    """
    both = F.col("enrolled").isNotNull() & F.col("present").isNotNull()
    return attendance.groupBy("schoolId", "schoolYear").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.when(both, F.col("enrolled"))).cast("bigint").alias("enrolled"),
        F.sum(F.when(both, F.col("present"))).cast("bigint").alias("present"),
    ).withColumn("rate", ratio("present", "enrolled"))


def enrollment_trend(attendance: DataFrame) -> DataFrame:
    """Per school year: students as the floor of the sum of school means, gap to the peak year.

    ``enrolled`` floors after summing (means 10.5 and 20.75 give 31);
    ``delta`` is the peak minus this year; ``is_peak`` marks every year equal
    to the peak.  The peak is a scalar subquery, so no row leaves its partition.
    """
    school_means = attendance.groupBy("schoolId", "schoolYear").agg(F.avg("enrolled").alias("m"))
    yearly = school_means.groupBy("schoolYear").agg(floor_to_long(F.sum(F.col("m").cast(EXACT))).alias("enrolled"))
    return gap_to_max(yearly, "enrolled", name="delta", peak_name="is_peak").select(
        "schoolYear", "enrolled", F.col("delta").cast("bigint"), "is_peak"
    )


def peak_school_year(attendance: DataFrame) -> DataFrame:
    """The school year with the most students; the earliest of equal ones, no row if nobody was ever counted."""
    years = enrollment_trend(attendance).select("schoolYear", "enrolled").filter("enrolled is not null")
    return peak_row(years, "enrolled", [F.col("schoolYear").asc_nulls_last()])


def absentee_ranking(attendance: DataFrame, min_enrolled: float = 10) -> DataFrame:
    """Per school: absence as a percentage of typical enrolment, ranked both ways.

    Per year, the maximum enrolled and the mean absent; per school, the
    unweighted means of those.  Schools with ``avg_enrolled`` strictly above
    ``min_enrolled`` are kept.  ``rank_low`` is 1 for the lowest percentage and
    ``rank_high`` 1 for the highest; ties share a rank, nulls rank last.
    """
    yearly = attendance.groupBy("schoolId", "schoolYear").agg(
        F.max("enrolled").alias("year_max"), F.avg("absent").alias("year_absent")
    )
    schools = (
        yearly.groupBy("schoolId")
        .agg(F.avg("year_max").alias("avg_enrolled"), (F.sum(F.col("year_absent").cast(EXACT)).cast("double") / F.count("year_absent")).alias("avg_absent"))
        .filter(F.col("avg_enrolled") > F.lit(float(min_enrolled)))
        .withColumn("absent_pct", ratio("avg_absent", "avg_enrolled", 100))
    )
    ranked = rank_columns(schools, [("absent_pct", "rank_low", False), ("absent_pct", "rank_high", True)])
    return ranked.select("schoolId", "avg_enrolled", "avg_absent", "absent_pct", "rank_low", "rank_high")


def absence_watch(attendance: DataFrame) -> DataFrame:
    """Per school and day, the share absent over the last 28 calendar days and over the 28 before.

    Rows without a date or without either count are left out.  A share is null
    where nobody was enrolled in its days.  A school has one row a day before
    the windows, however many rows it reports.
    """
    days = (
        attendance.filter("date is not null and enrolled is not null and absent is not null")
        .groupBy("schoolId", "date")
        .agg(F.sum("enrolled").alias("enrolled"), F.sum("absent").alias("absent"))
    )

    def share(first: int, last: int):
        window = Window.partitionBy("schoolId").orderBy(F.unix_date("date")).rangeBetween(first, last)
        return F.try_divide(F.sum("absent").over(window), F.sum("enrolled").over(window))

    return days.select("schoolId", "date", share(-27, 0).alias("absence_rate"), share(-55, -28).alias("previous_rate"))


def enrollment_quantiles(attendance: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per school year, approximate median and 90th percentile of daily enrolment.

    ``percentile_approx`` keeps a mergeable quantile sketch per partition, so
    a year holding most rows is still summarised without a sort.  Answers are
    values from the data with rank error about ``1 / accuracy``.
    """
    return attendance.groupBy("schoolYear").agg(
        F.percentile_approx("enrolled", 0.5, accuracy).cast("int").alias("median_enrolled"),
        F.percentile_approx("enrolled", 0.9, accuracy).cast("int").alias("p90_enrolled"),
    )


def layout_files_schema(layout: str) -> T.StructType:
    """Declared CSV schema of one attendance file layout."""
    return ATTENDANCE_FILE_SCHEMA_NO_YEAR if layout in LAYOUT_FIXED_YEAR else ATTENDANCE_FILE_SCHEMA


def attendance_from_files(spark, layout_globs: dict[str, list[str] | str]) -> DataFrame:
    """Read attendance CSV generations, each chosen by glob patterns, into one typed table.

    ``layout_globs`` maps a layout code to its glob patterns.  Each layout is
    read with its declared schema and date pattern; the school year is cut to
    four characters (or fixed for layouts without one) and the generations are
    united by name.
    """
    parts = []
    for layout, globs in layout_globs.items():
        df = read_csv_globs(spark, globs, layout_files_schema(layout), date_format=LAYOUT_DATE_FORMATS[layout])
        if layout in LAYOUT_FIXED_YEAR:
            df = df.withColumn("schoolYear", F.lit(LAYOUT_FIXED_YEAR[layout]))
        else:
            df = df.withColumn("schoolYear", prefix("schoolYear", 4))
        parts.append(df.select(*ATTENDANCE_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) over a table named attendance, for tests.
LOAD_ATTENDANCE_DUCKDB = """
SELECT schoolId,
       CASE layout WHEN '2015' THEN try_strptime(date, '%m/%d/%Y')::DATE
                   WHEN '2006' THEN try_strptime(date, '%Y%m%d')::DATE
                   WHEN '2018' THEN try_strptime(date, '%Y%m%d')::DATE END AS date,
       CASE WHEN layout = '2018' THEN '2018' ELSE substr(schoolYear, 1, 4) END AS schoolYear,
       enrolled, present, absent, released
FROM attendance
"""

SCHOOL_YEAR_STATISTICS_DUCKDB = f"""
SELECT schoolId, schoolYear, avg(enrolled) AS avg_enrolled, avg(present) AS avg_present,
       avg(absent) AS avg_absent, max(enrolled) AS max_enrolled, min(absent) AS min_absent
FROM ({LOAD_ATTENDANCE_DUCKDB}) GROUP BY schoolId, schoolYear
"""

ATTENDANCE_RATE_DUCKDB = f"""
SELECT schoolId, schoolYear, CAST(count(*) AS BIGINT) AS days,
       CAST(sum(CASE WHEN enrolled IS NOT NULL AND present IS NOT NULL THEN enrolled END) AS BIGINT) AS enrolled,
       CAST(sum(CASE WHEN enrolled IS NOT NULL AND present IS NOT NULL THEN present END) AS BIGINT) AS present,
       CASE WHEN sum(CASE WHEN enrolled IS NOT NULL AND present IS NOT NULL THEN enrolled END) = 0 THEN NULL
            ELSE CAST(sum(CASE WHEN enrolled IS NOT NULL AND present IS NOT NULL THEN present END) AS DOUBLE)
                 / sum(CASE WHEN enrolled IS NOT NULL AND present IS NOT NULL THEN enrolled END) END AS rate
FROM ({LOAD_ATTENDANCE_DUCKDB}) GROUP BY schoolId, schoolYear
"""

ENROLLMENT_TREND_DUCKDB = f"""
WITH m AS (SELECT schoolId, schoolYear, avg(enrolled) AS m FROM ({LOAD_ATTENDANCE_DUCKDB})
           GROUP BY schoolId, schoolYear),
     y AS (SELECT schoolYear, CAST(floor(sum(m)) AS BIGINT) AS enrolled FROM m GROUP BY schoolYear)
SELECT schoolYear, enrolled, (SELECT max(enrolled) FROM y) - enrolled AS delta,
       enrolled = (SELECT max(enrolled) FROM y) AS is_peak
FROM y
"""

ABSENTEE_RANKING_DUCKDB = f"""
WITH y AS (SELECT schoolId, schoolYear, max(enrolled) AS mx, avg(absent) AS ab
           FROM ({LOAD_ATTENDANCE_DUCKDB}) GROUP BY schoolId, schoolYear),
     s AS (SELECT schoolId, avg(mx) AS avg_enrolled, avg(ab) AS avg_absent FROM y GROUP BY schoolId),
     k AS (SELECT *, avg_absent / avg_enrolled * 100 AS absent_pct FROM s WHERE avg_enrolled > 10)
SELECT schoolId, avg_enrolled, avg_absent, absent_pct,
       CAST(rank() OVER (ORDER BY absent_pct ASC NULLS LAST) AS INTEGER) AS rank_low,
       CAST(rank() OVER (ORDER BY absent_pct DESC NULLS LAST) AS INTEGER) AS rank_high
FROM k
"""


# Jobs over a folder of Parquet tables: each reads the raw ``attendance`` table.


def _typed(spark, folder: str) -> DataFrame:
    return load_attendance(read_table(spark, folder, "attendance"))


def load_attendance_job(spark, folder: str) -> DataFrame:
    """Typed attendance rows of ``<folder>/attendance.parquet``."""
    return _typed(spark, folder)


def school_year_statistics_job(spark, folder: str) -> DataFrame:
    """Per school and year statistics."""
    return school_year_statistics(_typed(spark, folder))


def attendance_rate_job(spark, folder: str) -> DataFrame:
    """Share of enrolled students present, per school and year."""
    return attendance_rate(_typed(spark, folder))


def enrollment_trend_job(spark, folder: str) -> DataFrame:
    """Students per school year and the gap to the peak year."""
    return enrollment_trend(_typed(spark, folder))


def peak_school_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """The school year with the most students."""
    return peak_school_year(load_attendance_job(spark, folder))


def absentee_ranking_job(spark, folder: str) -> DataFrame:
    """Absence percentage per school, ranked both ways."""
    return absentee_ranking(_typed(spark, folder))


def approx_enrollment_quantiles_job(spark, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of daily enrolment per year."""
    return enrollment_quantiles(_typed(spark, folder))


def attendance_partition_profile_job(spark, folder: str) -> DataFrame:
    """Rows per partition of the attendance table as read."""
    return partition_profile(read_table(spark, folder, "attendance"))


def absence_watch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recent and earlier absence per school and day."""
    return absence_watch(load_attendance_job(spark, folder))


ABSENCE_WATCH_DUCKDB = f"""
WITH d AS (
  SELECT schoolId, date, sum(enrolled) AS e, sum(absent) AS a FROM ({LOAD_ATTENDANCE_DUCKDB})
  WHERE date IS NOT NULL AND enrolled IS NOT NULL AND absent IS NOT NULL GROUP BY ALL)
SELECT schoolId, date, sum(a) OVER recent / nullif(sum(e) OVER recent, 0) AS absence_rate,
       sum(a) OVER earlier / nullif(sum(e) OVER earlier, 0) AS previous_rate
FROM d
WINDOW recent AS (PARTITION BY schoolId ORDER BY date RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW),
       earlier AS (PARTITION BY schoolId ORDER BY date
                   RANGE BETWEEN INTERVAL 55 DAYS PRECEDING AND INTERVAL 28 DAYS PRECEDING)
"""

PEAK_SCHOOL_YEAR_DUCKDB = f"""
SELECT schoolYear, enrolled FROM ({ENROLLMENT_TREND_DUCKDB})
WHERE enrolled IS NOT NULL ORDER BY enrolled DESC, schoolYear ASC NULLS LAST LIMIT 1
"""
